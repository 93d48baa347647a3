-- Held-out accuracy of the binary model on the reviews whose doc_id is divisible by 5.
WITH train AS (SELECT doc_id, label, tokens FROM labelled_reviews WHERE label IS NOT NULL AND doc_id % 5 <> 0),
occ AS (SELECT label, token FROM (SELECT label, unnest(list_distinct(list_filter(tokens, lambda x: x IS NOT NULL))) AS token FROM train) WHERE token IS NOT NULL),
counts AS (SELECT label, token, count(*)::BIGINT AS n FROM occ GROUP BY 1, 2),
docs AS (SELECT label, count(*)::BIGINT AS n_docs FROM train GROUP BY 1),
vsize AS (SELECT count(DISTINCT token)::BIGINT AS v FROM counts),
classes AS (
  SELECT d.label, d.n_docs, ln(d.n_docs / (SELECT sum(n_docs) FROM docs)) AS log_prior,
         coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
         (coalesce(t.n_tokens, 0) + (SELECT v FROM vsize))::BIGINT AS denominator
  FROM docs d LEFT JOIN (SELECT label, sum(n)::BIGINT AS n_tokens FROM counts GROUP BY 1) t USING (label)),
vocab AS (SELECT DISTINCT token FROM counts),
loglik AS (
  SELECT v.token, c.label, ln((coalesce(k.n, 0) + 1) / c.denominator) AS loglik
  FROM vocab v CROSS JOIN classes c LEFT JOIN counts k ON k.token = v.token AND k.label = c.label),
test AS (SELECT DISTINCT ON (doc_id) doc_id, tokens AS tokens FROM labelled_reviews WHERE label IS NOT NULL AND doc_id % 5 = 0),
test_occ AS (SELECT doc_id, token FROM (SELECT doc_id, unnest(tokens) AS token FROM test) WHERE token IS NOT NULL),
sums AS (SELECT o.doc_id, l.label, sum(l.loglik) AS s FROM test_occ o JOIN loglik l USING (token) GROUP BY 1, 2),
scored AS (
  SELECT t.doc_id, c.label, c.log_prior + coalesce(s.s, 0) AS score
  FROM test t CROSS JOIN classes c LEFT JOIN sums s ON s.doc_id = t.doc_id AND s.label = c.label),
best AS (SELECT doc_id, max(score) AS m FROM scored GROUP BY 1),
predicted AS (
  SELECT s.doc_id, min(s.label) AS predicted FROM scored s JOIN best b USING (doc_id)
  WHERE s.score >= b.m - 1e-8 GROUP BY 1),
truth AS (SELECT DISTINCT doc_id, label FROM labelled_reviews WHERE label IS NOT NULL AND doc_id % 5 = 0)
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE p.predicted = t.label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE p.predicted = t.label) / count(*) AS accuracy
FROM predicted p JOIN truth t USING (doc_id)
