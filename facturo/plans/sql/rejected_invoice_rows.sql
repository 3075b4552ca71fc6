WITH /*SHEET*/
SELECT source_file, CAST(NULL AS INTEGER) AS row_no, 'file_skipped' AS reason, CAST(NULL AS VARCHAR) AS raw
FROM header_names WHERE NOT accepted
UNION ALL
SELECT source_file, row_no, 'bad_date', raw_date FROM invoice_rows WHERE has_content AND date IS NULL
UNION ALL
SELECT source_file, row_no, 'bad_amount', raw_total FROM invoice_rows WHERE has_content AND NOT amount_ok
