WITH /*LEDGER*/,
years AS (SELECT unnest(generate_series((SELECT min(year) FROM ledger), (SELECT max(year) FROM ledger))) AS year),
ids AS (SELECT DISTINCT customer_id FROM ledger WHERE customer_id IS NOT NULL),
sums AS (
  SELECT i.customer_id, CAST(y.year AS INTEGER) AS year,
         CAST(coalesce(sum(amount_ars) FILTER (WHERE NOT is_refund), 0) AS DECIMAL(28,2)) AS gross_ars,
         CAST(coalesce(sum(amount_usd) FILTER (WHERE NOT is_refund), 0) AS DECIMAL(34,6)) AS gross_usd,
         CAST(coalesce(sum(amount_ars), 0) AS DECIMAL(28,2)) AS net_ars,
         CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(34,6)) AS net_usd
  FROM ids i CROSS JOIN years y
  LEFT JOIN ledger l ON l.customer_id = i.customer_id AND l.year = y.year
  GROUP BY i.customer_id, y.year
)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY net_ars DESC, customer_id) AS rank_ars,
       row_number() OVER (PARTITION BY year ORDER BY net_usd DESC, customer_id) AS rank_usd
FROM sums
