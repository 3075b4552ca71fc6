WITH /*LEDGER*/,
amounts AS (
  SELECT 'ARS' AS currency, year, month, is_refund, CAST(amount_ars AS DECIMAL(34,6)) AS amount FROM ledger
  UNION ALL SELECT 'USD', year, month, is_refund, CAST(amount_usd AS DECIMAL(34,6)) FROM ledger
),
spine AS (
  SELECT c.currency, CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month
  FROM (SELECT unnest(['ARS', 'USD']) AS currency) c,
       (SELECT unnest(generate_series((SELECT min(year) FROM ledger), (SELECT max(year) FROM ledger))) AS year) y,
       (SELECT unnest(generate_series(1, 12)) AS month) m
),
sums AS (
  SELECT s.currency, s.year, s.month,
         CAST(coalesce(sum(amount) FILTER (WHERE NOT is_refund), 0) AS DECIMAL(34,6)) AS gross,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(34,6)) AS net
  FROM spine s LEFT JOIN amounts a ON a.currency = s.currency AND a.year = s.year AND a.month = s.month
  GROUP BY s.currency, s.year, s.month
),
months AS (
  SELECT s.currency, s.year, s.month, s.gross, greatest(s.gross - s.net, 0) AS credit, s.net,
         (SELECT sum(t.net) FROM sums t WHERE t.currency = s.currency AND t.year = s.year AND t.month <= s.month) AS running_net,
         coalesce(p.gross, 0) AS prev_gross
  FROM sums s LEFT JOIN sums p ON p.currency = s.currency AND p.year = s.year - 1 AND p.month = s.month
),
everything AS (
  SELECT * FROM months
  UNION ALL
  SELECT currency, year, NULL, sum(gross), sum(credit), sum(net), sum(net), sum(prev_gross)
  FROM months GROUP BY currency, year
)
SELECT currency, year, month, CAST(gross AS DECIMAL(34,6)) AS gross, CAST(credit AS DECIMAL(34,6)) AS credit,
       CAST(net AS DECIMAL(34,6)) AS net, CAST(running_net AS DECIMAL(34,6)) AS running_net,
       CAST(prev_gross AS DECIMAL(34,6)) AS prev_gross,
       -- 100 * (gross - prev) / prev, half up to one decimal, in integer arithmetic
       CASE WHEN prev_gross > 0 THEN
              CAST(sign(gross - prev_gross)
                   * ((abs(CAST((gross - prev_gross) * 1000000 AS HUGEINT)) * 2000 + CAST(prev_gross * 1000000 AS HUGEINT))
                      // (2 * CAST(prev_gross * 1000000 AS HUGEINT))) AS DECIMAL(37,0)) * CAST(0.1 AS DECIMAL(2,1))
            WHEN month IS NULL THEN 0 END AS change_pct
FROM everything
