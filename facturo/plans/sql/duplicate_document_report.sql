SELECT tipo, punto_venta, numero, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT amount_ars) AS amounts, min(id) AS first_id
FROM fiscal_docs WHERE numero <> 'nan'
GROUP BY tipo, punto_venta, numero HAVING count(*) > 1
