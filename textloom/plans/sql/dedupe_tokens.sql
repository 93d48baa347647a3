-- Each labelled review's tokens, first occurrences in order.
WITH r AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM labelled_reviews),
e AS (SELECT doc_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM r),
f AS (SELECT doc_id, token, min(pos) AS pos FROM e WHERE token IS NOT NULL GROUP BY 1, 2),
g AS (SELECT doc_id, list(token ORDER BY pos) AS tokens FROM f GROUP BY 1)
SELECT r.doc_id, coalesce(g.tokens, []::VARCHAR[]) AS tokens FROM r LEFT JOIN g USING (doc_id)
