SELECT customer_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
       count(*) AS documents
FROM fiscal_docs GROUP BY 1, 2, 3
