WITH /*LEDGER*/
SELECT category_id, category_name, category_color, year, month,
       CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_usd) FILTER (WHERE NOT is_refund) AS DECIMAL(34,6)) AS gross_usd
FROM ledger
WHERE category_id IS NOT NULL
GROUP BY category_id, category_name, category_color, year, month
