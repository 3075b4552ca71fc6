WITH matched AS (
  SELECT c.id, arg_max(r.category_id, r.rule_no) AS new_cat
  FROM customers c JOIN category_rules r ON lower(c.canonical_name) LIKE lower(r.pattern)
  GROUP BY c.id
)
SELECT c.id, c.canonical_name, CAST(coalesce(m.new_cat, c.category_id) AS INTEGER) AS category_id
FROM customers c LEFT JOIN matched m ON m.id = c.id
