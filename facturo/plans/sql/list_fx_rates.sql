SELECT CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS rank, year, month, rate
FROM exchange_rates
