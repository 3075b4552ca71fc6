WITH /*LEDGER*/,
groups AS (
  SELECT customer_id, customer_name, cuit, category_id,
         CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
         CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
         count(*) FILTER (WHERE NOT is_refund) AS invoices,
         count(*) FILTER (WHERE is_refund) AS credit_notes,
         min(date) AS first_date, max(date) AS last_date
  FROM ledger
  WHERE year = 2025 AND category_id = 3 AND customer_name ILIKE '%rio%'
  GROUP BY customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
)
SELECT CAST(row_number() OVER (ORDER BY net_ars DESC, customer_id ASC NULLS LAST,
                                        cuit ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, customer_name, cuit, category_id, net_ars, gross_ars, invoices,
       credit_notes, first_date, last_date
FROM groups
