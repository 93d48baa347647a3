"""Exact Viterbi decoding of very long sentences, split into chunks.

A sentence longer than a task should hold is cut into chunks of consecutive
positions (``position div chunk_size``).  Max-plus algebra makes the
recurrence associative, so the chunks are decoded in parallel:

1. Per chunk: the transfer matrix ``M[i, j]``, the best log score of a path
   that is in state ``i`` just before the chunk and in state ``j`` at its last
   step (transitions and emissions included), and the start vector ``S[j]``
   for the case that the chunk opens the sentence.
2. Per sentence: the chunk summaries are chained in order,
   ``v_k = max_i(v_{k-1}[i] + M_k[i, :])``, which gives every chunk its entry
   vector (the scores at the previous chunk's last step) and the sentence's
   best final state and score.  Runs of consecutive chunks are first composed
   into one matrix per group (max-plus products), so the per-sentence step
   holds ``N^2`` numbers per group of chunks, not the steps.
3. Per chunk: ordinary Viterbi from the entry vector yields the cells and
   back pointers exactly as a single pass would, and a map from each possible
   end state to the state at the previous chunk's end.
4. Per sentence: the maps are chained backwards from the final state, giving
   every chunk the state in which the best path leaves it; a last per-chunk
   pass traces the path inside the chunk.

Ties go to the lowest state at every step, as in the single-pass decoder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators import hmm as H


def transfer(emit: np.ndarray, log_trans: np.ndarray) -> np.ndarray:
    """``M[i, j]`` for a chunk with emissions ``emit`` (m, N)."""
    v = log_trans + emit[0][None, :]
    for t in range(1, len(emit)):
        v = (v[:, :, None] + log_trans[None, :, :]).max(axis=1) + emit[t][None, :]
    return v


def opening(emit: np.ndarray, log_start: np.ndarray, log_trans: np.ndarray) -> np.ndarray:
    """Scores at the chunk's last step when the chunk opens the sentence."""
    score, _ = H.viterbi(emit, log_start, log_trans)
    return score[-1]


def chunk_viterbi(emit, entry, log_start, log_trans):
    """Cells and back pointers of one chunk given the entry vector.

    ``entry`` is None for the chunk that opens the sentence.  The first
    step's back pointers point into the previous chunk's last step.
    """
    m, n = emit.shape
    score = np.empty((m, n))
    back = np.full((m, n), -1, dtype=np.int32)
    if entry is None:
        score[0] = log_start + emit[0]
    else:
        cand = entry[:, None] + log_trans
        best = cand.max(axis=0)
        score[0] = best + emit[0]
        back[0] = np.where(np.isfinite(score[0]), H._first_within(cand, best, axis=0), -1)
    for t in range(1, m):
        cand = score[t - 1][:, None] + log_trans
        best = cand.max(axis=0)
        score[t] = best + emit[t]
        back[t] = np.where(np.isfinite(score[t]), H._first_within(cand, best, axis=0), -1)
    return score, back


def exit_map(back: np.ndarray) -> np.ndarray:
    """For each end state, the previous chunk's end state its best path comes from (-1 if none)."""
    n = back.shape[1]
    cur = np.arange(n)
    for t in range(len(back) - 1, 0, -1):
        cur = np.where(cur >= 0, back[t, np.maximum(cur, 0)], -1)
    return np.where(cur >= 0, back[0, np.maximum(cur, 0)], -1)


def chain(chunks: list[tuple[int, np.ndarray, np.ndarray]]):
    """Entry vectors per chunk and the final vector, chunks in position order.

    ``chunks`` holds ``(chunk, M, S)``; the first one opens the sentence.
    """
    entries = [None]
    v = chunks[0][2]
    for _, m, _ in chunks[1:]:
        entries.append(v)
        v = (v[:, None] + m).max(axis=0)
    return entries, v


def _chunk_steps(batch: pa.RecordBatch, n: int):
    """``(seq_id, chunk, positions, symbols, nulls, log_emit)`` per chunk row."""
    seq_ids = batch.column("seq_id").to_numpy(zero_copy_only=False)
    chunk_ids = batch.column("chunk").to_numpy(zero_copy_only=False)
    fake = pa.RecordBatch.from_arrays([batch.column("seq_id"), batch.column("steps")], names=["seq_id", "steps"])
    for i, (sid, pos, sym, nulls, emit) in enumerate(H._sentences(fake, n)):
        yield int(sid), int(chunk_ids[i]), pos, sym, nulls, emit


def _emit(e):
    return np.where(np.isnan(e), -np.inf, e)


class ChunkedDecoder:
    """Decodes the sentences of ``observations`` in chunks of ``chunk_size`` positions."""

    def __init__(self, model: "H.HiddenMarkovModel", chunk_size: int, chain_group: int = 1024):
        self.model = model
        self.chunk_size = chunk_size
        self.chain_group = chain_group

    def chunks(self, observations: DataFrame) -> DataFrame:
        """``(seq_id, chunk, steps)``: the steps of each chunk, sorted by position."""
        obs = observations.select("seq_id", "position", "symbol").withColumn(
            "chunk", F.floor(F.col("position") / F.lit(self.chunk_size)).cast("bigint")
        )
        joined = self.model.steps(obs, ["seq_id", "chunk"])
        return joined.groupBy("seq_id", "chunk").agg(
            F.sort_array(F.collect_list(F.struct("position", "symbol", "log_emit"))).alias("steps")
        )

    def _summaries(self, chunks: DataFrame) -> DataFrame:
        log_start, log_trans, n = self.model.log_start, self.model.log_trans, self.model.n_states

        def run(batches):
            for batch in batches:
                out = {k: [] for k in ("seq_id", "chunk", "n_steps", "m", "s")}
                for sid, chunk, pos, _, _, e in _chunk_steps(batch, n):
                    emit = _emit(e)
                    out["seq_id"].append(sid)
                    out["chunk"].append(chunk)
                    out["n_steps"].append(len(pos))
                    out["m"].append(transfer(emit, log_trans).ravel().tolist())
                    out["s"].append(opening(emit, log_start, log_trans).tolist())
                yield pa.RecordBatch.from_pydict(out, schema=_SUMMARY)

        return chunks.mapInArrow(run, "seq_id bigint, chunk bigint, n_steps int, m array<double>, s array<double>")

    def _chain_sentences(self, parts: DataFrame, key: str) -> DataFrame:
        """Chain the parts of every sentence in order (parts are chunks or groups of chunks).

        ``parts`` holds ``(seq_id, key, n_steps, m, s)``.  Returns per part its
        entry vector (NULL for the part that opens the sentence) and the
        sentence's final state index, best score and length.
        """
        n = self.model.n_states
        grouped = parts.groupBy("seq_id").agg(
            F.sort_array(F.collect_list(F.struct(key, "n_steps", "m", "s"))).alias("parts")
        )
        schema = pa.schema(
            [
                ("seq_id", pa.int64()),
                (key, pa.int64()),
                ("entry", pa.list_(pa.float64())),
                ("final", pa.int32()),
                ("best", pa.float64()),
                ("total_steps", pa.int32()),
            ]
        )

        def run(batches):
            for batch in batches:
                out = {f.name: [] for f in schema}
                for row in batch.to_pylist():
                    items = [(c[key], np.array(c["m"]).reshape(n, n), np.array(c["s"])) for c in row["parts"]]
                    entries, v = chain(items)
                    best = v.max()
                    ok = bool(np.isfinite(best))
                    final = int(H._first_within(v, np.asarray(best), axis=0)) if ok else None
                    total = sum(c["n_steps"] for c in row["parts"])
                    for (part, _, _), entry in zip(items, entries):
                        out["seq_id"].append(row["seq_id"])
                        out[key].append(part)
                        out["entry"].append(None if entry is None else entry.tolist())
                        out["final"].append(final)
                        out["best"].append(float(best) if ok else None)
                        out["total_steps"].append(total)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

        return grouped.mapInArrow(
            run,
            f"seq_id bigint, {key} bigint, entry array<double>, final int, best double, total_steps int",
        )

    def _entries(self, summaries: DataFrame) -> DataFrame:
        """Per chunk: its entry vector, and the sentence's final state index, score and length.

        Two levels keep every group small: runs of ``chain_group`` consecutive
        chunks are first composed into one transfer matrix each (max-plus
        products), only those group summaries are chained per sentence, and
        each group then passes its entry vector down through its own chunks.
        """
        n = self.model.n_states
        groups = (
            summaries.withColumn("grp", F.floor(F.col("chunk") / F.lit(self.chain_group)).cast("bigint"))
            .groupBy("seq_id", "grp")
            .agg(F.sort_array(F.collect_list(F.struct("chunk", "n_steps", "m", "s"))).alias("chunks"))
            .cache()
        )

        def items_of(row):
            return [(c["chunk"], np.array(c["m"]).reshape(n, n), np.array(c["s"])) for c in row["chunks"]]

        def compose(batches):
            for batch in batches:
                out = {k: [] for k in ("seq_id", "grp", "n_steps", "m", "s")}
                for row in batch.to_pylist():
                    items = items_of(row)
                    m, opening_vec = items[0][1], items[0][2]
                    for _, step, _ in items[1:]:
                        m = (m[:, :, None] + step[None, :, :]).max(axis=1)
                        opening_vec = (opening_vec[:, None] + step).max(axis=0)
                    out["seq_id"].append(row["seq_id"])
                    out["grp"].append(row["grp"])
                    out["n_steps"].append(sum(c["n_steps"] for c in row["chunks"]))
                    out["m"].append(m.ravel().tolist())
                    out["s"].append(opening_vec.tolist())
                yield pa.RecordBatch.from_pydict(out, schema=_GROUP)

        composed = groups.mapInArrow(compose, "seq_id bigint, grp bigint, n_steps int, m array<double>, s array<double>")
        group_entries = self._chain_sentences(composed, "grp")

        def spread(batches):
            for batch in batches:
                out = {f.name: [] for f in _ENTRY}
                for row in batch.to_pylist():
                    items = items_of(row)
                    if row["entry"] is None:
                        entries, v = [None], items[0][2]
                    else:
                        entry = np.array(row["entry"])
                        entries, v = [entry], (entry[:, None] + items[0][1]).max(axis=0)
                    for _, step, _ in items[1:]:
                        entries.append(v)
                        v = (v[:, None] + step).max(axis=0)
                    for (chunk, _, _), entry in zip(items, entries):
                        out["seq_id"].append(row["seq_id"])
                        out["chunk"].append(chunk)
                        out["entry"].append(None if entry is None else entry.tolist())
                        out["final"].append(row["final"])
                        out["best"].append(row["best"])
                        out["total_steps"].append(row["total_steps"])
                yield pa.RecordBatch.from_pydict(out, schema=_ENTRY)

        return groups.join(group_entries, ["seq_id", "grp"]).mapInArrow(
            spread, "seq_id bigint, chunk bigint, entry array<double>, final int, best double, total_steps int"
        )

    def _with_entries(self, observations: DataFrame):
        chunks = self.chunks(observations).cache()
        entries = self._entries(self._summaries(chunks))
        return chunks, chunks.join(entries, ["seq_id", "chunk"])

    def trellis(self, observations: DataFrame) -> DataFrame:
        log_start, log_trans, n, states = self.model.log_start, self.model.log_trans, self.model.n_states, self.model.states
        _, joined = self._with_entries(observations)

        def run(batches):
            for batch in batches:
                entries = batch.column("entry").to_pylist()
                cols = {k: [] for k in ("seq_id", "position", "state", "log_score", "prev_state")}
                for i, (sid, _, pos, _, _, e) in enumerate(_chunk_steps(batch, n)):
                    entry = None if entries[i] is None else np.array(entries[i])
                    score, back = chunk_viterbi(_emit(e), entry, log_start, log_trans)
                    t_idx, s_idx = np.nonzero(np.isfinite(score))
                    prev = back[t_idx, s_idx]
                    cols["seq_id"].append(np.full(len(t_idx), sid, dtype=np.int64))
                    cols["position"].append(pos[t_idx].astype(np.int32))
                    cols["state"].append(states[s_idx].astype(np.int32))
                    cols["log_score"].append(score[t_idx, s_idx])
                    cols["prev_state"].append(np.where(prev >= 0, states[np.maximum(prev, 0)], -1).astype(np.int32))
                yield H._cells_batch(cols)

        return joined.mapInArrow(run, H.CELL_SCHEMA)

    def summary(self, observations: DataFrame) -> DataFrame:
        log_start, log_trans, n, states = self.model.log_start, self.model.log_trans, self.model.n_states, self.model.states
        _, joined = self._with_entries(observations)

        def run(batches):
            for batch in batches:
                entries = batch.column("entry").to_pylist()
                finals = batch.column("final").to_pylist()
                out = {k: [] for k in ("seq_id", "n_steps", "final_state", "log_prob", "dead_position", "dead_symbol", "reason")}
                for i, (sid, _, pos, sym, nulls, e) in enumerate(_chunk_steps(batch, n)):
                    if finals[i] is not None:
                        continue
                    entry = None if entries[i] is None else np.array(entries[i])
                    score, _ = chunk_viterbi(_emit(e), entry, log_start, log_trans)
                    dead = np.nonzero(~np.isfinite(score).any(axis=1))[0]
                    if not len(dead):
                        continue
                    t = int(dead[0])
                    unknown = bool(np.isnan(e[t]).all() and not nulls[t])
                    out["seq_id"].append(sid)
                    out["n_steps"].append(None)
                    out["final_state"].append(None)
                    out["log_prob"].append(None)
                    out["dead_position"].append(int(pos[t]))
                    out["dead_symbol"].append(None if nulls[t] else int(sym[t]))
                    out["reason"].append("null_symbol" if nulls[t] else "unknown_symbol" if unknown else "zero_path")
                yield pa.RecordBatch.from_pydict(out, schema=H._SUMMARY_ARROW)

        dead = joined.mapInArrow(run, H.SUMMARY_SCHEMA)
        first_dead = dead.groupBy("seq_id").agg(
            F.min(F.struct("dead_position", "dead_symbol", "reason")).alias("d")
        )
        per_sentence = joined.select("seq_id", "final", "best", "total_steps").dropDuplicates(["seq_id"])
        state_of = F.broadcast(self.model.index_table())
        return (
            per_sentence.join(first_dead, "seq_id", "left")
            .join(state_of, per_sentence["final"] == state_of["idx"], "left")
            .select(
                "seq_id",
                F.col("total_steps").cast("int").alias("n_steps"),
                F.col("state").alias("final_state"),
                F.col("best").alias("log_prob"),
                F.col("d.dead_position").alias("dead_position"),
                F.col("d.dead_symbol").alias("dead_symbol"),
                F.col("d.reason").alias("reason"),
            )
        )

    def decode(self, observations: DataFrame) -> DataFrame:
        log_start, log_trans, n, states = self.model.log_start, self.model.log_trans, self.model.n_states, self.model.states
        chunks, joined = self._with_entries(observations)

        def maps(batches):
            for batch in batches:
                entries = batch.column("entry").to_pylist()
                out = {"seq_id": [], "chunk": [], "exit": []}
                for i, (sid, chunk, _, _, _, e) in enumerate(_chunk_steps(batch, n)):
                    entry = None if entries[i] is None else np.array(entries[i])
                    _, back = chunk_viterbi(_emit(e), entry, log_start, log_trans)
                    out["seq_id"].append(sid)
                    out["chunk"].append(chunk)
                    out["exit"].append(exit_map(back).astype(int).tolist())
                yield pa.RecordBatch.from_pydict(
                    out, schema=pa.schema([("seq_id", pa.int64()), ("chunk", pa.int64()), ("exit", pa.list_(pa.int64()))])
                )

        exits = joined.mapInArrow(maps, "seq_id bigint, chunk bigint, exit array<bigint>")
        finals = joined.select("seq_id", "final").dropDuplicates(["seq_id"])
        grouped = exits.groupBy("seq_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "exit"))).alias("c")).join(
            finals, "seq_id"
        )

        def ends(batches):
            for batch in batches:
                out = {"seq_id": [], "chunk": [], "end": []}
                for row in batch.to_pylist():
                    items = row["c"]
                    state = row["final"]
                    for item in reversed(items):
                        out["seq_id"].append(row["seq_id"])
                        out["chunk"].append(item["chunk"])
                        out["end"].append(state)
                        state = None if state is None or item["exit"][state] < 0 else item["exit"][state]
                yield pa.RecordBatch.from_pydict(
                    out, schema=pa.schema([("seq_id", pa.int64()), ("chunk", pa.int64()), ("end", pa.int32())])
                )

        end_states = grouped.mapInArrow(ends, "seq_id bigint, chunk bigint, end int")
        with_ends = joined.join(end_states, ["seq_id", "chunk"])

        def paths(batches):
            for batch in batches:
                entries = batch.column("entry").to_pylist()
                end = batch.column("end").to_pylist()
                best = batch.column("best").to_pylist()
                cols = {k: [] for k in ("seq_id", "position", "state", "log_prob")}
                for i, (sid, _, pos, _, _, e) in enumerate(_chunk_steps(batch, n)):
                    m = len(pos)
                    cols["seq_id"].append(np.full(m, sid, dtype=np.int64))
                    cols["position"].append(pos.astype(np.int32))
                    if end[i] is None:
                        cols["state"].append(np.full(m, -1, dtype=np.int32))
                        cols["log_prob"].append(np.full(m, np.nan))
                        continue
                    entry = None if entries[i] is None else np.array(entries[i])
                    _, back = chunk_viterbi(_emit(e), entry, log_start, log_trans)
                    path = np.empty(m, dtype=np.int64)
                    path[-1] = end[i]
                    for t in range(m - 1, 0, -1):
                        path[t - 1] = back[t, path[t]]
                    cols["state"].append(states[path].astype(np.int32))
                    cols["log_prob"].append(np.full(m, best[i]))
                yield H._paths_batch(cols)

        return with_ends.mapInArrow(paths, H.PATH_SCHEMA)


_SUMMARY = pa.schema(
    [
        ("seq_id", pa.int64()),
        ("chunk", pa.int64()),
        ("n_steps", pa.int32()),
        ("m", pa.list_(pa.float64())),
        ("s", pa.list_(pa.float64())),
    ]
)

_GROUP = pa.schema(
    [
        ("seq_id", pa.int64()),
        ("grp", pa.int64()),
        ("n_steps", pa.int32()),
        ("m", pa.list_(pa.float64())),
        ("s", pa.list_(pa.float64())),
    ]
)

_ENTRY = pa.schema(
    [
        ("seq_id", pa.int64()),
        ("chunk", pa.int64()),
        ("entry", pa.list_(pa.float64())),
        ("final", pa.int32()),
        ("best", pa.float64()),
        ("total_steps", pa.int32()),
    ]
)
