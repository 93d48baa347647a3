-- Sentences no path can produce, with the first dead step and its cause.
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
last AS (SELECT tr.* FROM trellis tr JOIN lengths l ON l.seq_id = tr.seq_id AND tr.t = l.n_steps - 1),
lmax AS (SELECT seq_id, max(score) AS m FROM last GROUP BY 1),
best AS (
  SELECT l.seq_id, l.n_steps, f.final_state, f.m AS log_prob FROM lengths l LEFT JOIN (
    SELECT x.seq_id, min(x.state) AS final_state, any_value(lmax.m) AS m FROM last x JOIN lmax USING (seq_id)
    WHERE x.score >= lmax.m - 1e-12 * abs(lmax.m) GROUP BY 1) f USING (seq_id)),
alive AS (SELECT DISTINCT seq_id, t FROM trellis),
dead AS (
  SELECT s.seq_id, min(s.t) AS t FROM steps s JOIN best b USING (seq_id)
  WHERE b.final_state IS NULL AND NOT EXISTS (SELECT 1 FROM alive a WHERE a.seq_id = s.seq_id AND a.t = s.t) GROUP BY 1),
known AS (SELECT DISTINCT symbol FROM tag_emission)
SELECT s.seq_id, s.position AS dead_position, s.symbol AS dead_symbol,
  CASE WHEN s.symbol IS NULL THEN 'null_symbol' WHEN s.symbol NOT IN (SELECT symbol FROM known) THEN 'unknown_symbol' ELSE 'zero_path' END AS reason
FROM dead d JOIN steps s ON s.seq_id = d.seq_id AND s.t = d.t
