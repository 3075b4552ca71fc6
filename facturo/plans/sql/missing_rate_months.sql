WITH months AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         count(*) AS documents, CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars
  FROM fiscal_docs GROUP BY 1, 2
),
stored AS (SELECT year, month, max(rate) AS rate FROM exchange_rates GROUP BY year, month)
SELECT m.year, m.month, CASE WHEN s.rate IS NULL THEN 'missing' ELSE 'zero' END AS reason,
       m.documents, m.net_ars
FROM months m LEFT JOIN stored s ON s.year = m.year AND s.month = m.month
WHERE s.rate IS NULL OR s.rate <= 0
