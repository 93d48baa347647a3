-- Papers with text per non-null year.
SELECT year, count(*)::BIGINT AS num_papers FROM papers
WHERE NOT (full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND year IS NOT NULL GROUP BY year
