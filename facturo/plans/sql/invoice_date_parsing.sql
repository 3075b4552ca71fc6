WITH /*SHEET*/
SELECT source_file, row_no, date FROM invoice_rows WHERE date IS NOT NULL
