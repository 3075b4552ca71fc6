WITH /*LEDGER*/,
per_cat AS (
  SELECT k.id AS category_id, k.name AS category_name, k.color,
         CAST(coalesce(sum(s.net_ars), 0) AS DECIMAL(28,2)) AS net_ars,
         count(s.net_ars) AS customers
  FROM categories k LEFT JOIN summary_all s ON s.category_id = k.id
  GROUP BY k.id, k.name, k.color
),
total AS (SELECT CAST(sum(net_ars) * 100 AS HUGEINT) AS t FROM per_cat)
SELECT CAST(row_number() OVER (ORDER BY net_ars DESC, category_id) AS INTEGER) AS rank,
       category_id, category_name, color, net_ars, customers,
       CAST(CASE WHEN t > 0 THEN
              CAST(sign(net_ars) * ((abs(CAST(net_ars * 100 AS HUGEINT)) * 2000 + t) // (2 * t))
                   AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS DECIMAL(5,1)) AS share,
       CAST(CASE WHEN customers > 0 THEN
              CAST(sign(net_ars) * ((abs(CAST(net_ars * 100 AS HUGEINT)) * 2 + customers)
                                    // (2 * customers)) AS DECIMAL(38,0))
              * CAST(0.01 AS DECIMAL(3,2))
            ELSE 0 END AS DECIMAL(28,2)) AS avg_ticket
FROM per_cat, total
