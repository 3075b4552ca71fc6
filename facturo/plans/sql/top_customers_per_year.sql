WITH /*LEDGER*/,
scoped AS (
  SELECT year, customer_id, customer_name, cuit, CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars
  FROM ledger
  GROUP BY year, customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY net_ars DESC,
         customer_id ASC NULLS LAST, cuit ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, customer_name, cuit, net_ars
  FROM scoped
)
SELECT * FROM ranked WHERE rank <= 5
