-- Missing values per column after the report cleaning of both tables.
WITH a AS (SELECT *, first_name || ' ' || last_name AS full_name FROM (SELECT source_id, CASE WHEN first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_first' ELSE first_name END AS first_name, CASE WHEN last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'unknown_last' ELSE last_name END AS last_name, institution FROM authors WHERE NOT (institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')))), p AS (SELECT source_id, year, title, CASE WHEN abstract IS NULL OR abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'empty abstract' ELSE abstract END AS abstract, full_text FROM papers WHERE NOT (full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')))
SELECT 'papers' AS table_name, 'source_id' AS column_name, count(*) FILTER (WHERE source_id IS NULL)::BIGINT AS n_missing FROM p
UNION ALL SELECT 'papers', 'year', count(*) FILTER (WHERE year IS NULL)::BIGINT FROM p
UNION ALL SELECT 'papers', 'title', count(*) FILTER (WHERE title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM p
UNION ALL SELECT 'papers', 'abstract', count(*) FILTER (WHERE abstract IS NULL OR abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM p
UNION ALL SELECT 'papers', 'full_text', count(*) FILTER (WHERE full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM p
UNION ALL SELECT 'authors', 'source_id', count(*) FILTER (WHERE source_id IS NULL)::BIGINT FROM a
UNION ALL SELECT 'authors', 'first_name', count(*) FILTER (WHERE first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM a
UNION ALL SELECT 'authors', 'last_name', count(*) FILTER (WHERE last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM a
UNION ALL SELECT 'authors', 'institution', count(*) FILTER (WHERE institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM a
UNION ALL SELECT 'authors', 'full_name', count(*) FILTER (WHERE full_name IS NULL OR full_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM a
