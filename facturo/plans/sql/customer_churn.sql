WITH /*LEDGER*/,
active AS (
  SELECT customer_id, CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_a, max(date) AS last_date
  FROM ledger WHERE year = 2024 AND customer_id IS NOT NULL
  GROUP BY customer_id HAVING sum(amount_ars) > 0
)
SELECT a.customer_id, c.canonical_name AS customer_name, a.net_a, a.last_date
FROM active a LEFT JOIN customers c ON c.id = a.customer_id
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.year = 2025 AND l.customer_id = a.customer_id)
