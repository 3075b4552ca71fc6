SELECT alias_name, count(DISTINCT customer_id) AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customer_aliases GROUP BY alias_name HAVING count(DISTINCT customer_id) >= 2
