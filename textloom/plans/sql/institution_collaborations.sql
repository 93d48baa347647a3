-- Papers shared by each pair of institutions.
WITH clean AS (SELECT * FROM (SELECT source_id, CASE WHEN first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_first' ELSE first_name END AS first_name, CASE WHEN last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_last' ELSE last_name END AS last_name, institution FROM authors WHERE NOT (institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')))),
named AS (SELECT DISTINCT source_id, lower(trim(institution, ' ')) AS institution FROM clean WHERE trim(institution, ' ') <> '')
SELECT a.institution AS institution_a, b.institution AS institution_b, count(*) AS n_papers
FROM named a JOIN named b ON a.source_id = b.source_id AND a.institution < b.institution
GROUP BY ALL
