WITH /*LEDGER*/,
ordered AS (
  SELECT coalesce(category_name, 'Sin categoría') AS slice, category_color, net_ars,
         row_number() OVER (PARTITION BY coalesce(category_name, 'Sin categoría')
                            ORDER BY net_ars DESC, customer_id ASC NULLS LAST,
                                     cuit ASC NULLS LAST) AS pos
  FROM summary_all
)
SELECT slice AS category_name,
       coalesce(max(category_color) FILTER (WHERE pos = 1), '#94a3b8') AS color,
       CAST(sum(net_ars) AS DECIMAL(28,2)) AS net_ars
FROM ordered GROUP BY slice
