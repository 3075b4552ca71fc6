WITH /*LEDGER*/,
months AS (
  SELECT year, month,
         sum(amount_ars) FILTER (WHERE NOT is_refund) AS g_ars, sum(amount_ars) AS n_ars,
         sum(amount_usd) FILTER (WHERE NOT is_refund) AS g_usd, sum(amount_usd) AS n_usd
  FROM ledger GROUP BY year, month
)
SELECT year,
       CAST(coalesce(sum(g_ars), 0) AS DECIMAL(28,2)) AS gross_ars,
       CAST(coalesce(sum(n_ars), 0) AS DECIMAL(28,2)) AS net_ars,
       CAST(coalesce(sum(g_usd), 0) AS DECIMAL(34,6)) AS gross_usd,
       CAST(coalesce(sum(n_usd), 0) AS DECIMAL(34,6)) AS net_usd
FROM months GROUP BY year
