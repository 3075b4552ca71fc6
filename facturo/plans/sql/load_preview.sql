SELECT CAST(year(date) AS INTEGER) AS year,
       CAST(coalesce(sum(amount_ars) FILTER (WHERE NOT is_refund), 0) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
       count(*) AS rows
FROM fiscal_docs GROUP BY 1
