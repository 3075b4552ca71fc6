WITH /*SHEET*/
SELECT source_file, row_no, is_refund,
       CAST(CASE WHEN is_refund THEN -abs(amount) ELSE amount END AS DECIMAL(18,2)) AS signed_amount
FROM invoice_rows
