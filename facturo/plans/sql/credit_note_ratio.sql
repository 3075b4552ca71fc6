WITH /*LEDGER*/,
per AS (
  SELECT customer_id, year,
         CAST(sum(amount_ars) FILTER (WHERE NOT is_refund) AS DECIMAL(28,2)) AS gross_ars,
         CAST(coalesce(-sum(amount_ars) FILTER (WHERE is_refund), 0) AS DECIMAL(28,2)) AS credit_ars
  FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id, year
)
SELECT customer_id, year, gross_ars, credit_ars,
       -- 100 * credit / gross, half up to one decimal, in integer arithmetic
       CAST(CAST(sign(credit_ars) * ((abs(CAST(credit_ars * 100 AS HUGEINT)) * 2000
                                      + CAST(gross_ars * 100 AS HUGEINT))
                                     // (2 * CAST(gross_ars * 100 AS HUGEINT))) AS DECIMAL(38,0))
            * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(12,1)) AS credit_pct
FROM per WHERE gross_ars > 0
