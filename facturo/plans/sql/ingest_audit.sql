WITH /*SHEET*/,
per_file AS (
  SELECT h.source_file, count(r.row_no) AS rows, count(r.row_no) FILTER (WHERE r.is_refund) AS credit_notes
  FROM header_names h LEFT JOIN invoice_rows r ON r.source_file = h.source_file AND r.date IS NOT NULL
  WHERE h.accepted GROUP BY h.source_file
)
SELECT source_file, rows, credit_notes FROM per_file
UNION ALL
SELECT NULL, coalesce(sum(rows), 0), coalesce(sum(credit_notes), 0) FROM per_file
