-- The ten most frequent prepared terms per year.
WITH p AS (SELECT DISTINCT ON (source_id) source_id, year, full_text FROM papers WHERE full_text IS NOT NULL),
t AS (SELECT source_id, year, list_filter(regexp_extract_all(coalesce(full_text, ''), '[\p{L}\p{N}](?:[^ \t\n\r\f\x0B]*[\p{L}\p{N}])?'), lambda t: length(t) >= 2) AS tokens FROM p),
lex AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
stops AS (SELECT DISTINCT lower(word) AS stop FROM stop_words),
e AS (SELECT source_id, year, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM t),
l AS (SELECT e.source_id, e.year, e.pos, coalesce(lex.lemma, e.token) AS token FROM e LEFT JOIN lex ON lex.form = e.token),
n AS (SELECT source_id, year, pos, regexp_replace(token, '[^\p{L}]', '', 'g') AS token FROM l),
nn AS (SELECT * FROM n WHERE token <> ''),
s AS (SELECT * FROM nn WHERE lower(token) NOT IN (SELECT stop FROM stops)),
c AS (SELECT year, token AS term, count(*)::BIGINT AS n FROM s WHERE year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, term) AS rank FROM c)
SELECT year, rank::INT AS rank, term, n FROM r WHERE rank <= 10
