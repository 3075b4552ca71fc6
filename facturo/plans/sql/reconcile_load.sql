WITH /*SHEET*/,
exported AS (
  SELECT source_file, date, nullif(regexp_replace(raw_tipo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS tipo,
         coalesce(CASE WHEN isfinite(try_cast(pv_text AS DOUBLE)) AND abs(try_cast(pv_text AS DOUBLE)) < 2147483648
                       THEN CAST(trunc(try_cast(pv_text AS DOUBLE)) AS INTEGER) END, 0) AS punto_venta,
         coalesce(nullif(regexp_replace(raw_numero, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), 'nan') AS numero,
         CAST(CASE WHEN is_refund THEN -abs(amount) ELSE amount END AS DECIMAL(18,2)) AS amount_ars
  FROM (SELECT *, regexp_replace(raw_pv, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS pv_text FROM invoice_rows)
  WHERE date IS NOT NULL
),
both_sides AS (
  -- numbering equal documents on each side pairs copies one to one
  SELECT source_file, amount_ars, true AS is_export, row_number() OVER
           (PARTITION BY source_file, date, tipo, punto_venta, numero, amount_ars) AS copy,
         hash(date, tipo, punto_venta, numero, amount_ars) AS document
  FROM exported
  UNION ALL
  SELECT source_file, amount_ars, false, row_number() OVER
           (PARTITION BY source_file, date, tipo, punto_venta, numero, amount_ars),
         hash(date, tipo, punto_venta, numero, amount_ars)
  FROM fiscal_docs
),
paired AS (
  SELECT source_file, any_value(amount_ars) AS amount_ars, bool_or(is_export) AS out,
         bool_or(NOT is_export) AS kept
  FROM both_sides GROUP BY source_file, document, copy
),
files AS (SELECT source_file FROM sheet_rows UNION SELECT source_file FROM fiscal_docs)
SELECT f.source_file, count(*) FILTER (WHERE out) AS exported, count(*) FILTER (WHERE kept) AS stored,
       count(*) FILTER (WHERE out AND NOT kept) AS missing,
       count(*) FILTER (WHERE kept AND NOT out) AS extra,
       CAST(coalesce(sum(amount_ars) FILTER (WHERE out), 0)
            - coalesce(sum(amount_ars) FILTER (WHERE kept), 0) AS DECIMAL(28,2)) AS net_difference
FROM files f LEFT JOIN paired p ON p.source_file = f.source_file
GROUP BY f.source_file
