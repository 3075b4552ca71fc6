WITH cleaned AS (
  SELECT customer_id,
         nullif(nullif(nullif(replace(regexp_replace(raw_cuit, '^[\s ]+|[\s ]+$', '', 'g'),
                                      '-', ''), 'nan'), '0'), '') AS tax_id
  FROM fiscal_docs WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(DISTINCT tax_id) AS tax_ids, count(*) AS documents,
       list_sort(list(DISTINCT tax_id) FILTER (WHERE tax_id IS NOT NULL)) AS tax_id_list
FROM cleaned GROUP BY customer_id HAVING count(DISTINCT tax_id) >= 2
