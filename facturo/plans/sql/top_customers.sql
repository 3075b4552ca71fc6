WITH /*LEDGER*/,
scoped AS (
  SELECT 'all' AS scope, customer_id, customer_name, cuit, net_ars, net_usd FROM summary_all
  UNION ALL
  SELECT '2025', customer_id, customer_name, cuit,
         CAST(sum(amount_ars) AS DECIMAL(28,2)), CAST(sum(amount_usd) AS DECIMAL(34,6))
  FROM ledger WHERE year = 2025
  GROUP BY customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
),
ranked AS (
  SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY net_ars DESC,
         customer_id ASC NULLS LAST, cuit ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, customer_name, cuit, net_ars, net_usd
  FROM scoped
)
SELECT * FROM ranked WHERE rank <= 5
