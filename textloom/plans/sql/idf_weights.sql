-- Smoothed inverse document frequency of every vocabulary term.
WITH p AS (SELECT DISTINCT ON (source_id) source_id, full_text FROM papers WHERE full_text IS NOT NULL),
t AS (SELECT source_id, list_filter(regexp_extract_all(coalesce(full_text, ''), '[\p{L}\p{N}](?:[^ \t\n\r\f\x0B]*[\p{L}\p{N}])?'), lambda t: length(t) >= 2) AS tokens FROM p),
lex AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
stops AS (SELECT DISTINCT lower(word) AS stop FROM stop_words),
e AS (SELECT source_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM t),
l AS (SELECT e.source_id, e.pos, coalesce(lex.lemma, e.token) AS token FROM e LEFT JOIN lex ON lex.form = e.token),
n AS (SELECT source_id, pos, regexp_replace(token, '[^\p{L}]', '', 'g') AS token FROM l),
nn AS (SELECT * FROM n WHERE token <> ''),
s AS (SELECT * FROM nn WHERE lower(token) NOT IN (SELECT stop FROM stops)),
counts AS (SELECT token AS term, count(*)::BIGINT AS n FROM s GROUP BY 1),
vocab AS (SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index, term, n FROM counts QUALIFY term_index < 50000),
tf AS (SELECT s.source_id, v.term_index, count(*)::BIGINT AS tf FROM s JOIN vocab v ON v.term = s.token GROUP BY 1, 2),
dfs AS (SELECT term_index, count(*)::BIGINT AS df FROM tf GROUP BY 1),
idf AS (SELECT term_index, df, ln(((SELECT count(*) FROM p) + 1) / (df + 1)) AS idf FROM dfs),
tfidf AS (SELECT tf.source_id, tf.term_index, tf.tf * idf.idf AS tfidf FROM tf JOIN idf USING (term_index))
SELECT term_index, df, idf FROM idf
