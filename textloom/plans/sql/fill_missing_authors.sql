-- Authors with placeholder names and NULL for a missing institution.
SELECT source_id,
       CASE WHEN first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_first' ELSE first_name END AS first_name,
       CASE WHEN last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_last' ELSE last_name END AS last_name,
       CASE WHEN institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE institution END AS institution
FROM authors
