usable_rates AS (
  SELECT year, month, max(rate) AS rate
  FROM exchange_rates WHERE rate > 0 GROUP BY year, month
),
ledger AS (
  SELECT d.id, d.date, d.tipo, d.punto_venta, d.numero, d.customer_id,
         d.raw_customer_name, d.raw_cuit, d.amount_ars, d.is_refund, d.source_file,
         CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
         c.canonical_name AS customer_name, d.raw_cuit AS cuit, c.category_id,
         k.name AS category_name, k.color AS category_color,
         -- amount / rate, rounded half up to 6 decimals with integer arithmetic
         CASE WHEN r.rate IS NOT NULL THEN
           CAST(CAST(CAST(sign(d.amount_ars) AS HUGEINT)
                     * ((abs(CAST(d.amount_ars * 100 AS HUGEINT)) * 20000000000
                         + CAST(r.rate * 1000000 AS HUGEINT))
                        // (2 * CAST(r.rate * 1000000 AS HUGEINT))) AS DECIMAL(24,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6))
         END AS amount_usd
  FROM fiscal_docs d
  LEFT JOIN customers c ON c.id = d.customer_id
  LEFT JOIN categories k ON k.id = c.category_id
  LEFT JOIN usable_rates r ON r.year = year(d.date) AND r.month = month(d.date)
),
summary_all AS (
  SELECT customer_id, customer_name, cuit, category_id, category_name, category_color,
         CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
         CAST(sum(amount_usd) AS DECIMAL(34,6)) AS net_usd,
         CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
         CAST(sum(amount_usd) FILTER (WHERE NOT is_refund) AS DECIMAL(34,6)) AS gross_usd,
         count(*) FILTER (WHERE NOT is_refund) AS invoices,
         count(*) FILTER (WHERE is_refund) AS credit_notes,
         min(date) AS first_date, max(date) AS last_date
  FROM ledger
  GROUP BY customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
)
