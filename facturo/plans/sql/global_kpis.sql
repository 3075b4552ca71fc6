WITH /*LEDGER*/
SELECT CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
       CAST(sum(amount_usd) FILTER (WHERE NOT is_refund) AS DECIMAL(34,6)) AS gross_usd,
       CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
       CAST(sum(amount_usd) AS DECIMAL(34,6)) AS net_usd,
       count(DISTINCT customer_id) AS customers,
       count(*) AS documents,
       count(*) FILTER (WHERE is_refund) AS credit_notes
FROM ledger
