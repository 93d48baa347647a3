-- Papers whose full text is present.
SELECT * FROM papers WHERE NOT (full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))
