-- Missing values (NULL or a whole-value marker) per column of papers and authors.
SELECT 'papers' AS table_name, 'source_id' AS column_name, count(*) FILTER (WHERE source_id IS NULL)::BIGINT AS n_missing FROM papers
UNION ALL SELECT 'papers', 'year', count(*) FILTER (WHERE year IS NULL)::BIGINT FROM papers
UNION ALL SELECT 'papers', 'title', count(*) FILTER (WHERE title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM papers
UNION ALL SELECT 'papers', 'abstract', count(*) FILTER (WHERE abstract IS NULL OR abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM papers
UNION ALL SELECT 'papers', 'full_text', count(*) FILTER (WHERE full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM papers
UNION ALL SELECT 'authors', 'source_id', count(*) FILTER (WHERE source_id IS NULL)::BIGINT FROM authors
UNION ALL SELECT 'authors', 'first_name', count(*) FILTER (WHERE first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM authors
UNION ALL SELECT 'authors', 'last_name', count(*) FILTER (WHERE last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM authors
UNION ALL SELECT 'authors', 'institution', count(*) FILTER (WHERE institution IS NULL OR institution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))::BIGINT FROM authors
