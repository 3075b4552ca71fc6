WITH /*LEDGER*/,
kept AS (
  SELECT * FROM summary_all
  WHERE category_id = 2 AND contains(lower(coalesce(customer_name, '')), 'mar')
)
SELECT CAST(row_number() OVER (ORDER BY net_usd DESC NULLS LAST, customer_id ASC NULLS LAST,
                                        cuit ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, cuit, customer_name, net_usd, net_ars
FROM kept
