-- Papers with a placeholder for a missing abstract.
SELECT source_id, year, title,
       CASE WHEN abstract IS NULL OR abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'empty abstract' ELSE abstract END AS abstract,
       full_text
FROM papers
