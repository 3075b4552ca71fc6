WITH /*LEDGER*/,
scoped AS (
  SELECT year, customer_id, customer_name, cuit, sum(amount_ars) AS net_ars
  FROM ledger WHERE year IN (2024, 2025)
  GROUP BY year, customer_id, customer_name, cuit, category_id, category_name, category_color
  HAVING sum(amount_ars) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY net_ars DESC,
         customer_id ASC NULLS LAST, cuit ASC NULLS LAST) AS pos
  FROM scoped
),
cands AS (SELECT DISTINCT customer_id FROM ranked WHERE pos <= 8 AND customer_id IS NOT NULL),
both_years AS (
  SELECT c.customer_id,
         (SELECT max(customer_name) FROM scoped s WHERE s.customer_id = c.customer_id) AS customer_name,
         CAST(coalesce((SELECT sum(net_ars) FROM scoped s
                        WHERE s.customer_id = c.customer_id AND s.year = 2024), 0) AS DECIMAL(28,2)) AS net_a,
         CAST(coalesce((SELECT sum(net_ars) FROM scoped s
                        WHERE s.customer_id = c.customer_id AND s.year = 2025), 0) AS DECIMAL(28,2)) AS net_b
  FROM cands c
),
kept AS (
  SELECT customer_id,
         array_to_string(list_slice(string_split(customer_name, ' '), 1, 3), ' ') AS short_name,
         net_a, net_b, CAST(net_a + net_b AS DECIMAL(28,2)) AS total
  FROM both_years WHERE net_a > 0 OR net_b > 0
),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, *
  FROM kept
)
SELECT rank, customer_id, short_name, net_a, net_b, total FROM numbered WHERE rank <= 10
