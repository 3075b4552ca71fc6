WITH /*LEDGER*/,
months AS (
  SELECT m.month, CAST(coalesce(sum(l.amount_ars), 0) AS DECIMAL(28,2)) AS net
  FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN ledger l ON l.month = m.month AND l.year = 2025
  GROUP BY m.month
)
SELECT month, net, CAST(sum(net) OVER (ORDER BY month) AS DECIMAL(28,2)) AS running_net
FROM months
