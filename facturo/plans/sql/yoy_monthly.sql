WITH /*LEDGER*/,
months AS (
  SELECT m.month,
         CAST(coalesce(sum(l.amount_ars) FILTER (WHERE NOT l.is_refund AND l.year = 2024), 0)
              AS DECIMAL(28,2)) AS gross_a,
         CAST(coalesce(sum(l.amount_ars) FILTER (WHERE NOT l.is_refund AND l.year = 2025), 0)
              AS DECIMAL(28,2)) AS gross_b
  FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN ledger l ON l.month = m.month AND l.year IN (2024, 2025)
  GROUP BY m.month
)
SELECT month, gross_a, gross_b, CAST(gross_b - gross_a AS DECIMAL(28,2)) AS diff,
       -- 100 * (b - a) / a, half up to one decimal, in integer arithmetic
       CAST(CASE WHEN gross_a > 0 THEN
              CAST(sign(gross_b - gross_a)
                   * ((abs(CAST((gross_b - gross_a) * 100 AS HUGEINT)) * 2000
                       + CAST(gross_a * 100 AS HUGEINT))
                      // (2 * CAST(gross_a * 100 AS HUGEINT))) AS DECIMAL(38,0))
              * CAST(0.1 AS DECIMAL(2,1))
            END AS DECIMAL(12,1)) AS pct
FROM months
