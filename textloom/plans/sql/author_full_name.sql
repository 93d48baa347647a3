-- Full names of cleaned authorship rows.
SELECT source_id, first_name || ' ' || last_name AS full_name, institution FROM (SELECT source_id, CASE WHEN first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_first' ELSE first_name END AS first_name, CASE WHEN last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_last' ELSE last_name END AS last_name, institution FROM authors WHERE NOT (institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')))
