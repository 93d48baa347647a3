-- Binary model: log-likelihoods from per-review distinct tokens, with log priors.
WITH train AS (SELECT doc_id, label, tokens FROM labelled_reviews WHERE label IS NOT NULL),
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
  FROM vocab v CROSS JOIN classes c LEFT JOIN counts k ON k.token = v.token AND k.label = c.label)
SELECT l.token, l.label, l.loglik, c.log_prior FROM loglik l JOIN classes c USING (label)
