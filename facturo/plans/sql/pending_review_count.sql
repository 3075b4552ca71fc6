SELECT count(*) FILTER (WHERE status = 'pending') AS pending FROM duplicate_review
