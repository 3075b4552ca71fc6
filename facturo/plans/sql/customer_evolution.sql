WITH /*LEDGER*/,
top5 AS (
  SELECT customer_id FROM summary_all
  ORDER BY net_ars DESC, customer_id ASC NULLS LAST, cuit ASC NULLS LAST LIMIT 5
),
ids AS (SELECT DISTINCT customer_id FROM top5 WHERE customer_id IS NOT NULL),
span AS (SELECT min(year) AS lo, max(year) AS hi FROM ledger),
grid AS (
  SELECT ids.customer_id, CAST(y.range AS INTEGER) AS year
  FROM ids, span, range(span.lo, span.hi + 1) y
),
sums AS (
  SELECT customer_id, year, sum(amount_ars) FILTER (WHERE NOT is_refund) AS g
  FROM ledger WHERE customer_id IN (SELECT customer_id FROM ids)
  GROUP BY customer_id, year
)
SELECT g.customer_id, g.year, CAST(coalesce(s.g, 0) AS DECIMAL(28,2)) AS gross_ars
FROM grid g LEFT JOIN sums s ON s.customer_id = g.customer_id AND s.year = g.year
