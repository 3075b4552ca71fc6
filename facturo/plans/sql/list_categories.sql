SELECT CAST(row_number() OVER (ORDER BY name COLLATE "C", id) AS INTEGER) AS rank, id, name, color
FROM categories
