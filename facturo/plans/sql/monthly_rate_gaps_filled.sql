WITH usable_rates AS (
  SELECT year, month, max(rate) AS rate FROM exchange_rates WHERE rate > 0 GROUP BY year, month
),
doc_months AS (
  SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM fiscal_docs
),
all_months AS (
  SELECT m.year, m.month, r.rate
  FROM (SELECT year, month FROM doc_months UNION SELECT year, month FROM usable_rates) m
  LEFT JOIN usable_rates r ON r.year = m.year AND r.month = m.month
),
carried AS (
  SELECT year, month, rate IS NULL AS filled,
         last_value(rate IGNORE NULLS) OVER (ORDER BY year, month
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate_used
  FROM all_months
),
rows AS (
  SELECT CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
         c.rate_used, c.filled, d.amount_ars,
         CASE WHEN c.rate_used IS NOT NULL THEN
           CAST(CAST(CAST(sign(d.amount_ars) AS HUGEINT)
                     * ((abs(CAST(d.amount_ars * 100 AS HUGEINT)) * 20000000000
                         + CAST(c.rate_used * 1000000 AS HUGEINT))
                        // (2 * CAST(c.rate_used * 1000000 AS HUGEINT))) AS DECIMAL(24,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6))
         END AS usd
  FROM fiscal_docs d
  JOIN carried c ON c.year = year(d.date) AND c.month = month(d.date)
)
SELECT year, month, rate_used, filled, CAST(sum(amount_ars) AS DECIMAL(28,2)) AS net_ars,
       CAST(sum(usd) AS DECIMAL(34,6)) AS net_usd
FROM rows GROUP BY year, month, rate_used, filled
