WITH /*LEDGER*/,
span AS (SELECT min(year) AS lo, max(year) AS hi FROM ledger),
years AS (SELECT CAST(y.range AS INTEGER) AS year FROM span, range(span.lo, span.hi + 1) y),
sums AS (
  SELECT year, sum(amount_ars) FILTER (WHERE NOT is_refund) AS g,
         sum(amount_usd) FILTER (WHERE NOT is_refund) AS u
  FROM ledger WHERE customer_id = 7310459822641109873 GROUP BY year
)
SELECT y.year, CAST(coalesce(s.g, 0) AS DECIMAL(28,2)) AS gross_ars,
       CAST(coalesce(s.u, 0) AS DECIMAL(34,6)) AS gross_usd
FROM years y LEFT JOIN sums s ON s.year = y.year
