WITH monthly AS (
  WITH parsed AS (
    SELECT line_no,
           CASE WHEN regexp_matches(trim(quote_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(quote_date), '%Y-%m-%d')
                WHEN regexp_matches(trim(quote_date), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(trim(quote_date), '%d/%m/%Y')
           END AS quoted,
           CASE WHEN regexp_matches(trim(rate), '^(?:\d+(?:\.\d*)?|\.\d+)$')
                THEN CAST(round(CAST(trim(rate) AS DECIMAL(38,10)), 6) AS DECIMAL(18,6)) END AS rate
    FROM fx_quotes
  )
  SELECT CAST(year(quoted) AS INTEGER) AS year, CAST(month(quoted) AS INTEGER) AS month,
         arg_max(rate, line_no) AS rate
  FROM parsed WHERE quoted IS NOT NULL AND rate > 0
  GROUP BY 1, 2
)
SELECT year, month, rate FROM monthly
UNION ALL
SELECT DISTINCT s.year, s.month, s.rate FROM exchange_rates s
WHERE NOT EXISTS (SELECT 1 FROM monthly m WHERE m.year = s.year AND m.month = s.month)
