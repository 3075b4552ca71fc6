WITH /*LEDGER*/,
top5 AS (
  SELECT CAST(row_number() OVER (ORDER BY net_ars DESC, customer_id ASC NULLS LAST,
                                          cuit ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, cuit, net_ars, net_usd
  FROM summary_all
),
leader AS (
  SELECT CAST(net_ars * 1000000 AS HUGEINT) AS la,
         CAST(coalesce(net_usd, 0) * 1000000 AS HUGEINT) AS lu
  FROM top5 WHERE rank = 1
)
SELECT rank, customer_id, cuit, net_usd,
       CAST(CASE WHEN la > 0 THEN
              CAST(sign(net_ars) * ((abs(CAST(net_ars * 1000000 AS HUGEINT)) * 2000 + la) // (2 * la))
                   AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS DECIMAL(12,1)) AS pct_ars,
       CAST(CASE WHEN lu > 0 THEN
              CAST(sign(coalesce(net_usd, 0))
                   * ((abs(CAST(coalesce(net_usd, 0) * 1000000 AS HUGEINT)) * 2000 + lu) // (2 * lu))
                   AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS DECIMAL(12,1)) AS pct_usd
FROM top5, leader WHERE rank <= 5
