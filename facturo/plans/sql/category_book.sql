WITH /*LEDGER*/,
periods AS (SELECT DISTINCT year FROM ledger UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM ledger)),
summaries AS (
  SELECT p.year, l.customer_id, l.cuit, l.category_id, sum(amount_ars) AS net_ars, sum(amount_usd) AS net_usd
  FROM periods p JOIN ledger l ON l.year = p.year OR p.year IS NULL
  GROUP BY p.year, l.customer_id, l.cuit, l.category_id
  HAVING sum(amount_ars) > 0
),
nets AS (
  SELECT c.currency, p.year, k.id AS category_id, k.name AS category_name,
         CAST(coalesce(sum(CASE c.currency WHEN 'ARS' THEN CAST(s.net_ars AS DECIMAL(34,6))
                           ELSE CAST(s.net_usd AS DECIMAL(34,6)) END), 0) AS DECIMAL(34,6)) AS net,
         count(s.net_ars) AS customers
  FROM categories k CROSS JOIN periods p CROSS JOIN (SELECT unnest(['ARS', 'USD']) AS currency) c
  LEFT JOIN summaries s ON s.category_id = k.id AND s.year IS NOT DISTINCT FROM p.year
  GROUP BY c.currency, p.year, k.id, k.name
),
scaled AS (
  SELECT *, CAST(net * 1000000 AS HUGEINT) AS n,
         CAST(sum(net) OVER (PARTITION BY currency, year) * 1000000 AS HUGEINT) AS t
  FROM nets
)
SELECT currency, year, category_id, category_name, net, customers,
       CASE WHEN t > 0 THEN CAST(sign(n) * ((abs(n) * 2000 + t) // (2 * t)) AS DECIMAL(27,0)) * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS share,
       CASE WHEN customers > 0 THEN CAST(sign(n) * ((abs(n) * 2 + 10000 * customers) // (20000 * customers)) AS DECIMAL(27,0))
                                    * CAST(0.01 AS DECIMAL(3,2))
            ELSE 0 END AS avg_ticket
FROM scaled
