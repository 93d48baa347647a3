-- Rows, steps, position range, gaps, repeats and unusable symbols per sentence.
WITH steps AS (SELECT seq_id, position, count(*) AS n, any_value(symbol) AS symbol FROM observations GROUP BY 1, 2),
known AS (SELECT DISTINCT symbol FROM tag_emission)
SELECT seq_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_steps, min(position) AS first_position, max(position) AS last_position,
  (max(position) - min(position) + 1 - count(*))::BIGINT AS n_gaps, (sum(n) - count(*))::BIGINT AS n_repeated,
  count(*) FILTER (WHERE symbol IS NULL)::BIGINT AS n_null_symbols,
  count(*) FILTER (WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM known))::BIGINT AS n_unknown_symbols
FROM steps GROUP BY 1
