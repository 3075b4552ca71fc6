WITH /*LEDGER*/,
months AS (
  SELECT month,
         coalesce(sum(amount_ars) FILTER (WHERE NOT is_refund), 0) AS gross,
         sum(amount_ars) AS net
  FROM ledger WHERE year = 2025 GROUP BY month
),
groups AS (
  SELECT customer_id, cuit FROM ledger WHERE year = 2025
  GROUP BY customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
)
SELECT CAST(coalesce((SELECT sum(gross) FROM months), 0) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce((SELECT sum(greatest(gross - net, 0)) FROM months), 0) AS DECIMAL(28,2)) AS credit,
       CAST(coalesce((SELECT sum(net) FROM months), 0) AS DECIMAL(28,2)) AS net,
       (SELECT count(*) FROM groups) AS active_customers
