-- The three chart tables of the corpus report with 1-based ranks.
WITH a AS (SELECT *, first_name || ' ' || last_name AS author FROM (SELECT source_id, CASE WHEN first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_first' ELSE first_name END AS first_name, CASE WHEN last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_last' ELSE last_name END AS last_name, institution FROM authors WHERE NOT (institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')))),
     p AS (SELECT source_id, year, title, CASE WHEN abstract IS NULL OR abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'empty abstract' ELSE abstract END AS abstract, full_text FROM papers WHERE NOT (full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))),
     inst AS (SELECT institution, count(*)::BIGINT AS num_papers FROM a GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20),
     auth AS (SELECT author, institution, count(*)::BIGINT AS num_papers FROM a GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10),
     yr AS (SELECT year, count(*)::BIGINT AS num_papers FROM p WHERE year IS NOT NULL GROUP BY 1)
SELECT 'institutions' AS report, (row_number() OVER (ORDER BY num_papers DESC, institution))::INT AS rank,
       institution, NULL::VARCHAR AS author, NULL::INT AS year, num_papers FROM inst
UNION ALL
SELECT 'authors', (row_number() OVER (ORDER BY num_papers DESC, author, institution))::INT, institution, author, NULL::INT, num_papers FROM auth
UNION ALL
SELECT 'years', (row_number() OVER (ORDER BY year))::INT, NULL::VARCHAR, NULL::VARCHAR, year, num_papers FROM yr
