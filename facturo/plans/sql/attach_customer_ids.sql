WITH lookup AS (SELECT alias_name, min(customer_id) AS customer_id FROM customer_aliases GROUP BY alias_name)
SELECT d.id, l.customer_id FROM fiscal_docs d LEFT JOIN lookup l ON l.alias_name = d.raw_customer_name
