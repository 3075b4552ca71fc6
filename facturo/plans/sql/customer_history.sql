WITH /*LEDGER*/,
ordered AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY date DESC, id ASC) AS INTEGER) AS pos,
         id, date, tipo, amount_ars, amount_usd, is_refund, source_file
  FROM ledger WHERE customer_id IS NOT NULL
)
SELECT * FROM ordered WHERE pos <= 200
