WITH /*LEDGER*/,
scoped AS (
  SELECT year, customer_id, cuit, sum(amount_ars) AS net_ars
  FROM ledger WHERE year IN (2024, 2025)
  GROUP BY year, customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
),
ranked AS (
  SELECT customer_id, row_number() OVER (PARTITION BY year ORDER BY net_ars DESC,
         customer_id ASC NULLS LAST, cuit ASC NULLS LAST) AS pos
  FROM scoped
)
SELECT DISTINCT customer_id FROM ranked WHERE pos <= 8
