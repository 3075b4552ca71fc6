WITH /*LEDGER*/,
months AS (
  SELECT m.month,
         CAST(coalesce(sum(l.amount_ars) FILTER (WHERE NOT l.is_refund), 0) AS DECIMAL(28,2)) AS gross,
         CAST(coalesce(sum(l.amount_ars), 0) AS DECIMAL(28,2)) AS net,
         count(l.id) > 0 AS has_data
  FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN ledger l ON l.month = m.month AND l.year = 2025
  GROUP BY m.month
),
rows AS (
  SELECT month, gross, CAST(greatest(gross - net, 0) AS DECIMAL(28,2)) AS credit, net, has_data
  FROM months
)
SELECT month, gross, credit, net, has_data FROM rows
UNION ALL
SELECT NULL, CAST(sum(gross) AS DECIMAL(28,2)), CAST(sum(credit) AS DECIMAL(28,2)),
       CAST(sum(net) AS DECIMAL(28,2)), bool_or(has_data)
FROM rows
