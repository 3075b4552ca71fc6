WITH /*LEDGER*/,
span AS (SELECT min(year) AS lo, max(year) AS hi FROM ledger),
grid AS (
  SELECT CAST(y.range AS INTEGER) AS year, CAST(m.range AS INTEGER) AS month
  FROM span, range(span.lo, span.hi + 1) y, range(1, 13) m
),
sums AS (
  SELECT year, month, sum(amount_ars) FILTER (WHERE NOT is_refund) AS g,
         sum(amount_ars) AS n, count(*) AS d
  FROM ledger GROUP BY year, month
)
SELECT g.year, g.month, CAST(coalesce(s.g, 0) AS DECIMAL(28,2)) AS gross_ars,
       CAST(coalesce(s.n, 0) AS DECIMAL(28,2)) AS net_ars,
       CAST(coalesce(s.d, 0) AS BIGINT) AS documents
FROM grid g LEFT JOIN sums s ON s.year = g.year AND s.month = g.month
