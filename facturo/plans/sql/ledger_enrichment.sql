WITH /*LEDGER*/
SELECT * FROM ledger
