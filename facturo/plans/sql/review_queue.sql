SELECT CAST(row_number() OVER (ORDER BY similarity DESC, id ASC) AS INTEGER) AS rank,
       id, name_a, name_b,
       CAST(round(CAST(similarity AS DECIMAL(10,4)) * 100, 0) AS INTEGER) AS pct,
       status, canonical_name, resolved_at
FROM duplicate_review
