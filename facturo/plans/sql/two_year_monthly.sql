WITH /*LEDGER*/
SELECT year, month,
       CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_usd) FILTER (WHERE NOT is_refund) AS DECIMAL(34,6)) AS gross_usd
FROM ledger
WHERE year IN (2024, 2025)
GROUP BY year, month
