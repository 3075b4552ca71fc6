WITH /*LEDGER*/,
totals AS (
  SELECT CAST(coalesce(sum(amount_ars) FILTER (WHERE year = 2024), 0) AS DECIMAL(28,2)) AS total_a,
         CAST(coalesce(sum(amount_ars) FILTER (WHERE year = 2025), 0) AS DECIMAL(28,2)) AS total_b
  FROM ledger WHERE NOT is_refund AND year IN (2024, 2025)
)
SELECT total_a, total_b, CAST(total_b - total_a AS DECIMAL(28,2)) AS diff,
       CAST(CASE WHEN total_a > 0 THEN
              CAST(sign(total_b - total_a)
                   * ((abs(CAST((total_b - total_a) * 100 AS HUGEINT)) * 2000
                       + CAST(total_a * 100 AS HUGEINT))
                      // (2 * CAST(total_a * 100 AS HUGEINT))) AS DECIMAL(38,0))
              * CAST(0.1 AS DECIMAL(2,1))
            ELSE 0 END AS DECIMAL(12,1)) AS growth
FROM totals
