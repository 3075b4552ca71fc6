named AS (
  SELECT source_file, row_no, cells,
         list_transform(cells, lambda c: regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS names
  FROM sheet_rows
),
headers AS (
  SELECT source_file,
         CAST(max(row_no) FILTER (WHERE row_no IN (1, 2) AND list_contains(names, 'Fecha')
                                  AND list_contains(names, 'Denominación Receptor')) AS INTEGER) AS header_row
  FROM named GROUP BY source_file
),
header_names AS (
  SELECT h.source_file, h.header_row, n.names,
         coalesce(h.header_row IS NOT NULL AND list_contains(n.names, 'Tipo')
                  AND list_contains(n.names, 'Imp. Total'), false) AS accepted
  FROM headers h LEFT JOIN named n ON n.source_file = h.source_file AND n.row_no = h.header_row
),
data AS (
  SELECT s.source_file, s.row_no,
         CASE WHEN list_position(h.names, 'Fecha') > 0 THEN s.cells[list_position(h.names, 'Fecha')] END AS raw_date,
         CASE WHEN list_position(h.names, 'Tipo') > 0 THEN s.cells[list_position(h.names, 'Tipo')] END AS raw_tipo,
         CASE WHEN list_position(h.names, 'Punto de Venta') > 0 THEN s.cells[list_position(h.names, 'Punto de Venta')] END AS raw_pv,
         CASE WHEN list_position(h.names, 'Número Desde') > 0 THEN s.cells[list_position(h.names, 'Número Desde')] END AS raw_numero,
         CASE WHEN list_position(h.names, 'Denominación Receptor') > 0 THEN s.cells[list_position(h.names, 'Denominación Receptor')] END AS raw_customer,
         CASE WHEN list_position(h.names, 'Nro. Doc. Receptor') > 0 THEN s.cells[list_position(h.names, 'Nro. Doc. Receptor')] END AS raw_cuit,
         CASE WHEN list_position(h.names, 'Imp. Total') > 0 THEN s.cells[list_position(h.names, 'Imp. Total')] END AS raw_total,
         list_bool_or(list_transform(s.cells, lambda c: length(regexp_replace(coalesce(c, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) > 0)) AS has_content
  FROM sheet_rows s JOIN header_names h ON h.source_file = s.source_file
  WHERE h.accepted AND s.row_no > h.header_row
),
parsed AS (
  SELECT *,
         regexp_replace(raw_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_date,
         regexp_replace(regexp_replace(raw_total, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$ \x{00A0}]', '', 'g') AS t_amount
  FROM data
),
typed AS (
  SELECT *,
         CASE
           WHEN regexp_matches(t_date, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: \d{1,2}:\d{2}(?::\d{2})?)?$') THEN
             try_cast(regexp_extract(t_date, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0') || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') AS DATE)
           WHEN regexp_matches(t_date, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: \d{1,2}:\d{2}(?::\d{2})?)?$') THEN
             try_cast(regexp_extract(t_date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 3) || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 2), 2, '0') || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 1), 2, '0') AS DATE)
           WHEN regexp_matches(t_date, '^(\d{4})-(\d{1,2})-(\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2})?)?$') THEN
             try_cast(regexp_extract(t_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
                      lpad(regexp_extract(t_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE)
         END AS date,
         length(t_amount) - length(replace(t_amount, ',', '')) AS n_commas,
         length(t_amount) - length(replace(t_amount, '.', '')) AS n_dots
  FROM parsed
),
amounts AS (
  SELECT *,
         CASE
           WHEN n_commas = 1 AND n_dots >= 1 THEN replace(replace(t_amount, '.', ''), ',', '.')
           WHEN n_commas = 0 AND n_dots <= 1 THEN t_amount
           WHEN n_commas = 0 THEN replace(t_amount, '.', '')
           WHEN n_commas = 1 AND n_dots = 0 THEN replace(t_amount, ',', '.')
           ELSE replace(t_amount, ',', '')
         END AS number_text
  FROM typed
),
rows_typed AS (
  SELECT *,
         raw_total IS NOT NULL AND t_amount NOT IN ('', 'nan', '-', 'None')
           AND regexp_matches(number_text, '^-?(?:\d+(?:\.\d*)?|\.\d+)$')
           AND try_cast(round(try_cast(number_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) IS NOT NULL AS amount_ok,
         coalesce(contains(lower(regexp_replace(raw_tipo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'nota de crédito')
                  OR contains(lower(regexp_replace(raw_tipo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'nota de credito')
                  OR contains(lower(regexp_replace(raw_tipo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'nc'), false) AS is_refund
  FROM amounts
),
invoice_rows AS (
  SELECT *,
         CASE WHEN amount_ok THEN try_cast(round(try_cast(number_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS amount
  FROM rows_typed
)
