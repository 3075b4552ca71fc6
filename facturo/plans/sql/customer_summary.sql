WITH /*LEDGER*/
SELECT CAST(row_number() OVER (ORDER BY net_ars DESC, customer_id ASC NULLS LAST,
                                        cuit ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, customer_name, cuit, category_id, category_name, category_color,
       net_ars, net_usd, gross_ars, gross_usd, invoices, credit_notes, first_date, last_date
FROM summary_all
