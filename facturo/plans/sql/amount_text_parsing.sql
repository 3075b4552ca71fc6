WITH /*SHEET*/
SELECT source_file, row_no, amount, amount_ok FROM invoice_rows
