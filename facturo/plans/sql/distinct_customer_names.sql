SELECT DISTINCT raw_customer_name AS name FROM fiscal_docs WHERE raw_customer_name IS NOT NULL
