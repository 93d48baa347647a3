-- The 100 papers with the smallest ids, one row each.
SELECT DISTINCT * FROM papers WHERE source_id IN (SELECT DISTINCT source_id FROM papers ORDER BY source_id LIMIT 100)
