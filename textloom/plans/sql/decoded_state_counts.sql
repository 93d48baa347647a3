-- Decoded steps and sentences per hidden state.
WITH RECURSIVE steps AS (
  SELECT seq_id, position, symbol, (row_number() OVER (PARTITION BY seq_id ORDER BY position) - 1)::INT AS t
  FROM (SELECT DISTINCT seq_id, position, symbol FROM observations)),
lengths AS (SELECT seq_id, count(*)::INT AS n_steps FROM steps GROUP BY 1),
em AS (SELECT state, symbol, ln(prob) AS le FROM tag_emission WHERE prob > 0),
tr AS (SELECT from_state, to_state, ln(prob) AS lt FROM tag_transition WHERE prob > 0),
st AS (SELECT state, ln(prob) AS ls FROM tag_start WHERE prob > 0),
trellis(seq_id, t, state, score) AS (
  SELECT s.seq_id, 0, st.state, st.ls + em.le
  FROM steps s JOIN st ON TRUE JOIN em ON em.state = st.state AND em.symbol = s.symbol WHERE s.t = 0
  UNION ALL
  SELECT s.seq_id, s.t, tr.to_state, max(p.score + tr.lt) + em.le
  FROM trellis p JOIN steps s ON s.seq_id = p.seq_id AND s.t = p.t + 1
  JOIN tr ON tr.from_state = p.state
  JOIN em ON em.state = tr.to_state AND em.symbol = s.symbol
  GROUP BY s.seq_id, s.t, tr.to_state, em.le),
cand AS (
  SELECT c.seq_id, c.t, c.state, p.state AS j, p.score + tr.lt AS v
  FROM trellis c JOIN trellis p ON p.seq_id = c.seq_id AND p.t = c.t - 1
  JOIN tr ON tr.from_state = p.state AND tr.to_state = c.state),
cmax AS (SELECT seq_id, t, state, max(v) AS m FROM cand GROUP BY ALL),
bp AS (
  SELECT c.seq_id, c.t, c.state, min(c.j) AS prev_state FROM cand c JOIN cmax USING (seq_id, t, state)
  WHERE c.v >= cmax.m - 1e-12 * abs(cmax.m) GROUP BY ALL),
last AS (SELECT tr.* FROM trellis tr JOIN lengths l ON l.seq_id = tr.seq_id AND tr.t = l.n_steps - 1),
lmax AS (SELECT seq_id, max(score) AS m FROM last GROUP BY 1),
best AS (
  SELECT l.seq_id, l.n_steps, f.final_state, f.m AS log_prob FROM lengths l LEFT JOIN (
    SELECT x.seq_id, min(x.state) AS final_state, any_value(lmax.m) AS m FROM last x JOIN lmax USING (seq_id)
    WHERE x.score >= lmax.m - 1e-12 * abs(lmax.m) GROUP BY 1) f USING (seq_id)),
path(seq_id, t, state) AS (
  SELECT seq_id, n_steps - 1, final_state FROM best WHERE final_state IS NOT NULL
  UNION ALL
  SELECT p.seq_id, p.t - 1, bp.prev_state FROM path p JOIN bp ON bp.seq_id = p.seq_id AND bp.t = p.t AND bp.state = p.state
  WHERE p.t > 0),
decoded AS (
  SELECT s.seq_id, s.position, p.state, CASE WHEN p.state IS NOT NULL THEN b.log_prob END AS log_prob
  FROM steps s JOIN best b USING (seq_id) LEFT JOIN path p ON p.seq_id = s.seq_id AND p.t = s.t)
SELECT state, count(*)::BIGINT AS n_steps, count(DISTINCT seq_id)::BIGINT AS n_sentences FROM decoded WHERE state IS NOT NULL GROUP BY 1
