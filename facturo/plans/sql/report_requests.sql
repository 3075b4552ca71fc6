WITH /*LEDGER*/,
asked AS (
  SELECT 1 AS request, * FROM ledger
  UNION ALL SELECT 2, * FROM ledger WHERE year IN (2024, 2025)
  UNION ALL SELECT 3, * FROM ledger WHERE category_id = 2
  UNION ALL SELECT 4, * FROM ledger WHERE customer_id = 7310459822641109873
  UNION ALL SELECT 5, * FROM ledger
            WHERE year = 2025 AND category_id = 1 AND customer_name ILIKE '%del_sur%'
)
SELECT CAST(request AS INTEGER) AS request, year, month,
       CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_usd) FILTER (WHERE NOT is_refund) AS DECIMAL(34,6)) AS gross_usd,
       CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
       CAST(sum(amount_usd) AS DECIMAL(34,6)) AS net_usd,
       count(*) AS documents,
       count(*) FILTER (WHERE is_refund) AS credit_notes
FROM asked
GROUP BY request, year, month
