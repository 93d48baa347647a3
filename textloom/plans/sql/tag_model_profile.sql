-- Start probability and transition and emission totals per state.
WITH states AS (
  SELECT state FROM tag_start UNION SELECT from_state FROM tag_transition UNION SELECT to_state FROM tag_transition UNION SELECT state FROM tag_emission),
tr AS (SELECT from_state AS state, sum(prob) AS transition_total, count(*) FILTER (WHERE prob > 0) AS n_successors FROM tag_transition GROUP BY 1),
em AS (SELECT state, sum(prob) AS emission_total, count(*) FILTER (WHERE prob > 0) AS n_symbols FROM tag_emission GROUP BY 1)
SELECT s.state, coalesce(st.prob, 0.0) AS start_prob, coalesce(tr.transition_total, 0.0) AS transition_total,
  coalesce(tr.n_successors, 0)::BIGINT AS n_successors, coalesce(em.emission_total, 0.0) AS emission_total,
  coalesce(em.n_symbols, 0)::BIGINT AS n_symbols
FROM states s LEFT JOIN tag_start st USING (state) LEFT JOIN tr USING (state) LEFT JOIN em USING (state)
