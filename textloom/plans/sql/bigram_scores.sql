-- Neighbouring prepared words with their pointwise mutual information.
WITH p AS (SELECT DISTINCT ON (source_id) source_id, full_text FROM papers WHERE full_text IS NOT NULL),
t AS (SELECT source_id, list_filter(regexp_extract_all(coalesce(full_text, ''), '[\p{L}\p{N}](?:[^ \t\n\r\f\x0B]*[\p{L}\p{N}])?'), lambda t: length(t) >= 2) AS tokens FROM p),
lex AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
stops AS (SELECT DISTINCT lower(word) AS stop FROM stop_words),
e AS (SELECT source_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM t),
l AS (SELECT e.source_id, e.pos, coalesce(lex.lemma, e.token) AS token FROM e LEFT JOIN lex ON lex.form = e.token),
n AS (SELECT source_id, pos, regexp_replace(token, '[^\p{L}]', '', 'g') AS token FROM l),
nn AS (SELECT * FROM n WHERE token <> ''),
s AS (SELECT * FROM nn WHERE lower(token) NOT IN (SELECT stop FROM stops)),
g AS (SELECT source_id, list(token ORDER BY pos) AS tokens FROM s GROUP BY 1),
prepared AS (SELECT t.source_id, coalesce(g.tokens, []::VARCHAR[]) AS tokens FROM t LEFT JOIN g USING (source_id)),
b AS (SELECT unnest(tokens[:-2]) AS first_word, unnest(tokens[2:]) AS second_word FROM prepared WHERE len(tokens) > 1),
c AS (SELECT first_word, second_word, count(*) AS n FROM b GROUP BY ALL)
SELECT first_word, second_word, n,
       ln(n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word))) AS pmi
FROM c
