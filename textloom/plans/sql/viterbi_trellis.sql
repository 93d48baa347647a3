-- Best log score of any state path ending in each finite cell.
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
  GROUP BY s.seq_id, s.t, tr.to_state, em.le)
SELECT s.seq_id, s.position, tr.state, tr.score AS log_score FROM trellis tr JOIN steps s ON s.seq_id = tr.seq_id AND s.t = tr.t
