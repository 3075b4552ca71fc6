WITH /*LEDGER*/,
slices AS (
  SELECT coalesce(category_name, 'Sin categoría') AS category_name,
         CAST(sum(net_ars) AS DECIMAL(28,2)) AS net_ars
  FROM summary_all GROUP BY 1
),
total AS (SELECT CAST(sum(net_ars) * 100 AS HUGEINT) AS t FROM slices)
SELECT category_name, net_ars,
       -- 100 * net / total, half up to one decimal, in integer arithmetic
       CAST(CASE WHEN t > 0 THEN
              CAST(sign(net_ars) * ((abs(CAST(net_ars * 100 AS HUGEINT)) * 2000 + t) // (2 * t))
                   AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS DECIMAL(5,1)) AS share
FROM slices, total
