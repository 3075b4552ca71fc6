WITH /*SHEET*/,
trimmed AS (
  SELECT source_file, row_no,
         nullif(regexp_replace(raw_tipo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS tipo,
         regexp_replace(raw_pv, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS pv_text,
         nullif(regexp_replace(raw_numero, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS numero,
         upper(nullif(regexp_replace(raw_customer, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS customer,
         nullif(regexp_replace(raw_cuit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS cuit
  FROM data
)
SELECT source_file, row_no, tipo,
       coalesce(CASE WHEN isfinite(try_cast(pv_text AS DOUBLE)) AND abs(try_cast(pv_text AS DOUBLE)) < 2147483648
                     THEN CAST(trunc(try_cast(pv_text AS DOUBLE)) AS INTEGER) END, 0) AS punto_venta,
       numero, customer, cuit
FROM trimmed
