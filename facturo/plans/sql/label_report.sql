WITH /*LEDGER*/,
monthly AS (
  SELECT year, month,
         coalesce(sum(amount_ars) FILTER (WHERE NOT is_refund), 0) AS g,
         coalesce(sum(amount_usd), 0) AS u
  FROM ledger GROUP BY year, month
),
scaled AS (
  -- absolute values in millionths, as exact integers
  SELECT year, month, g < 0 AS g_neg, u < 0 AS u_neg,
         CAST(abs(g) * 1000000 AS HUGEINT) AS ga, CAST(abs(u) * 1000000 AS HUGEINT) AS ua
  FROM monthly
)
SELECT year, month,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month] AS month_label,
       (CASE WHEN g_neg THEN '-' ELSE '' END) || '$' ||
       CASE WHEN ga >= 1000000000000 THEN
              CAST(((2 * ga + 100000000000) // 200000000000) // 10 AS VARCHAR) || '.' ||
              CAST(((2 * ga + 100000000000) // 200000000000) % 10 AS VARCHAR) || 'M'
            WHEN ga >= 1000000000 THEN CAST((2 * ga + 1000000000) // 2000000000 AS VARCHAR) || 'k'
            ELSE CAST((2 * ga + 1000000) // 2000000 AS VARCHAR) END AS gross_label,
       (CASE WHEN u_neg THEN '-' ELSE '' END) || 'USD ' ||
       CASE WHEN ua >= 1000000000000 THEN
              CAST(((2 * ua + 10000000000) // 20000000000) // 100 AS VARCHAR) || '.' ||
              lpad(CAST(((2 * ua + 10000000000) // 20000000000) % 100 AS VARCHAR), 2, '0') || 'M'
            WHEN ua >= 1000000000 THEN
              CAST(((2 * ua + 100000000) // 200000000) // 10 AS VARCHAR) || '.' ||
              CAST(((2 * ua + 100000000) // 200000000) % 10 AS VARCHAR) || 'k'
            ELSE CAST((2 * ua + 1000000) // 2000000 AS VARCHAR) END AS net_label
FROM scaled
