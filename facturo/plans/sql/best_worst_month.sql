WITH /*LEDGER*/,
months AS (
  SELECT month, CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross
  FROM ledger WHERE year = 2025 GROUP BY month
),
active AS (SELECT * FROM months WHERE gross > 0)
SELECT (SELECT month FROM active ORDER BY gross DESC, month DESC LIMIT 1) AS best_month,
       (SELECT max(gross) FROM active) AS best_gross,
       (SELECT month FROM active ORDER BY gross ASC, month DESC LIMIT 1) AS worst_month,
       (SELECT min(gross) FROM active) AS worst_gross
