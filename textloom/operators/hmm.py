"""Hidden Markov model decoding (Viterbi) over a table of sentences.

Model tables: ``start(state, prob)``, ``transition(from_state, to_state,
prob)`` and ``emission(state, symbol, prob)``.  Probabilities are used as
given, never renormalized; a missing entry is 0.  All arithmetic is in natural
logs with ln 0 = -inf; outside the kernel an impossible value is NULL.

Observations are ``(seq_id, position, symbol)`` rows; a sentence is the rows
of one ``seq_id``, repeated ``(seq_id, position)`` rows are one step and steps
run in position order (gaps ignored).  A NULL symbol, or one without emission
rows, emits with probability 0 in every state.

Execution: each sentence's steps are gathered by one shuffle on ``seq_id``, and
an Arrow kernel runs the recurrence with NumPy over the state axis.  The start
vector and transition matrix are bounded by the number of states and travel
with the kernel, and so do the emissions when within bound; a larger emission
table is joined to the observation rows as a dense vector of per-state log
probabilities.  Decoding is sequential inside a sentence and parallel
across sentences; one sentence is one task-local array of its own steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.joins import broadcast_if_small

# Emissions (symbols x states) up to this many are sent to the tasks as one array.
MAX_EMISSION_CELLS = 4_000_000

# Ids of long sentences are broadcast up to this many.
MAX_LONG_BROADCAST = 1_000_000

# Relative distance under which two path scores count as equal.
TIE_TOLERANCE = 1e-12

# Sentences with more rows than this are decoded in chunks of CHUNK_POSITIONS
# positions (see ``textloom.operators.long_sentences``).
LONG_SENTENCE_STEPS = 250_000
CHUNK_POSITIONS = 50_000
# Consecutive chunks composed into one transfer matrix before a sentence's
# chunks are chained.
CHAIN_GROUP = 1024

CELL_SCHEMA = "seq_id bigint, position int, state int, log_score double, prev_state int"
PATH_SCHEMA = "seq_id bigint, position int, state int, log_prob double"
SUMMARY_SCHEMA = (
    "seq_id bigint, n_steps int, final_state int, log_prob double, "
    "dead_position int, dead_symbol int, reason string"
)


def _first_within(values: np.ndarray, best: np.ndarray, axis: int) -> np.ndarray:
    """Index of the first entry within ``TIE_TOLERANCE`` of ``best`` along ``axis``."""
    with np.errstate(invalid="ignore"):
        threshold = best - TIE_TOLERANCE * np.abs(best)
    threshold = np.where(np.isfinite(best), threshold, best)
    return np.argmax(values >= np.expand_dims(threshold, axis), axis=axis)


def viterbi(log_emit: np.ndarray, log_start: np.ndarray, log_trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and predecessors of every cell for one sentence.

    ``log_emit`` is (T, N), ``log_start`` (N,), ``log_trans`` (N, N) indexed
    ``[from, to]``.  Ties between predecessors go to the lowest state.
    """
    t_len, n = log_emit.shape
    score = np.empty((t_len, n))
    back = np.full((t_len, n), -1, dtype=np.int32)
    score[0] = log_start + log_emit[0]
    for t in range(1, t_len):
        cand = score[t - 1][:, None] + log_trans
        best = cand.max(axis=0)
        arg = _first_within(cand, best, axis=0)
        score[t] = best + log_emit[t]
        back[t] = np.where(np.isfinite(score[t]), arg, -1)
    return score, back


def backtrace(score: np.ndarray, back: np.ndarray) -> tuple[np.ndarray | None, int | None, float | None]:
    """Best path, its final state index and log probability (``None`` if impossible)."""
    last = score[-1]
    best = last.max()
    if not np.isfinite(best):
        return None, None, None
    final = int(_first_within(last, np.asarray(best), axis=0))
    path = np.empty(len(score), dtype=np.int64)
    path[-1] = final
    for t in range(len(score) - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path, final, float(best)


# Numbers of one decoding group kept in memory at once: steps x sentences x states
# for the trellis, sentences x states x states for one step.
GROUP_CELLS = 4_000_000
GROUP_SENTENCES = 1024
# Steps of a batch that are decoded before their results are handed on.
DECODED_STEPS = 50_000


def decode_group(emits: list[np.ndarray], log_start: np.ndarray, log_trans: np.ndarray):
    """Viterbi for many sentences at once, vectorized over sentences.

    Sentences are sorted by length (longest first) and decoded in groups; at
    step ``t`` the sentences still running are a prefix of the group, so no
    work is spent on finished ones.  A group has no sentence shorter than half
    its longest, so most of its array is in use.  Returns, per sentence in input order,
    ``(score, back, path, final, best)`` as in ``viterbi`` and ``backtrace``.
    """
    n = log_start.shape[0]
    lengths = np.array([len(e) for e in emits], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    out: list = [None] * len(emits)
    i = 0
    while i < len(order):
        longest = int(lengths[order[i]])
        similar = int((2 * lengths[order[i:]] >= longest).sum())
        size = int(min(GROUP_SENTENCES, max(1, GROUP_CELLS // (max(longest, n) * n)), similar))
        idx = order[i : i + size]
        i += size
        lens = lengths[idx]
        emit = np.full((longest, size, n), -np.inf)
        for k, j in enumerate(idx):
            emit[: lens[k], k] = emits[j]
        score = np.full((longest, size, n), -np.inf)
        back = np.full((longest, size, n), -1, dtype=np.int32)
        score[0] = log_start[None, :] + emit[0]
        running = [int((lens > t).sum()) for t in range(longest)]
        for t in range(1, longest):
            a = running[t]
            cand = score[t - 1, :a, :, None] + log_trans[None, :, :]
            best = cand.max(axis=1)
            arg = _first_within(cand, best, axis=1)
            now = best + emit[t, :a]
            score[t, :a] = now
            back[t, :a] = np.where(np.isfinite(now), arg, -1)
        last = score[lens - 1, np.arange(size)]
        best_final = last.max(axis=1)
        possible = np.isfinite(best_final)
        finals = _first_within(last, best_final, axis=1)
        path = np.full((longest, size), -1, dtype=np.int64)
        for t in range(longest - 1, -1, -1):
            a = running[t]
            starting = np.nonzero((lens[:a] - 1 == t) & possible[:a])[0]
            path[t, starting] = finals[starting]
            if t > 0:
                live = np.nonzero(possible[:a])[0]
                path[t - 1, live] = back[t, live, path[t, live]]
        for k, j in enumerate(idx):
            L = int(lens[k])
            ok = bool(possible[k])
            out[j] = (
                score[:L, k],
                back[:L, k],
                path[:L, k] if ok else None,
                int(finals[k]) if ok else None,
                float(best_final[k]) if ok else None,
            )
    return out


@dataclass
class Emissions:
    """The log emissions of a model, for looking up symbols inside the tasks."""

    symbols: np.ndarray  # ascending
    vectors: np.ndarray  # (symbols + 1, N); the last row, all NaN, is that of unusable symbols

    def of(self, symbols: np.ndarray, usable: np.ndarray) -> np.ndarray:
        """The log emission of every state for each symbol; NaN where it is not usable or has no emission rows."""
        places = np.searchsorted(self.symbols, symbols)
        known = usable & (places < len(self.symbols))
        known[known] = self.symbols[places[known]] == symbols[known]
        return self.vectors[np.where(known, places, len(self.symbols))]


def _sentences(batch: pa.RecordBatch, n_states: int, emissions: Emissions | None = None):
    """``(seq_id, positions, symbols, null_mask, log_emit)`` per sentence of a batch.

    Steps arrive sorted by position; repeated positions keep their first row.
    Without ``emissions`` the steps hold their own.
    """
    seq_ids = batch.column("seq_id").to_numpy(zero_copy_only=False)
    steps = batch.column("steps")
    offsets = steps.offsets.to_numpy()
    offsets = offsets - offsets[0]
    pos_arr, sym_arr, *emit_arr = steps.flatten().flatten()
    pos = pos_arr.to_numpy(zero_copy_only=False).astype(np.int64)
    null_sym = sym_arr.is_null().to_numpy(zero_copy_only=False)
    sym = sym_arr.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    if emissions is None:
        emit = emit_arr[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_states)
    else:
        emit = emissions.of(sym, ~null_sym)
    out = []
    for i, sid in enumerate(seq_ids):
        lo, hi = offsets[i], offsets[i + 1]
        if hi <= lo:
            continue
        p = pos[lo:hi]
        keep = np.ones(hi - lo, dtype=bool)
        keep[1:] = p[1:] != p[:-1]
        out.append((int(sid), p[keep], sym[lo:hi][keep], null_sym[lo:hi][keep], emit[lo:hi][keep]))
    return out


@dataclass
class DecodedSentence:
    """The trellis and best path of one sentence."""

    seq_id: int
    positions: np.ndarray  # (T,) int
    symbols: np.ndarray  # (T,) int, -1 where NULL
    null_symbol: np.ndarray  # (T,) bool
    unknown: np.ndarray  # (T,) bool: symbol without emission rows
    score: np.ndarray  # (T, N) log scores, -inf for impossible cells
    back: np.ndarray  # (T, N) predecessor index, -1 where none
    path: np.ndarray | None  # (T,) state index, None when impossible
    final: int | None
    best: float | None


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of up to ``DECODED_STEPS`` steps, or one sentence, to bound what is held at once."""
    for batch in batches:
        ends = batch["steps"].offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + DECODED_STEPS, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _decode_batch(batch: pa.RecordBatch, log_start, log_trans, emissions) -> list[DecodedSentence]:
    sentences = _sentences(batch, len(log_start), emissions)
    emits = [np.where(np.isnan(e), -np.inf, e) for (_, _, _, _, e) in sentences]
    results = decode_group(emits, log_start, log_trans)
    decoded = []
    for (sid, p, s, nulls, e), (score, back, path, final, best) in zip(sentences, results):
        unknown = np.isnan(e).all(axis=1) & ~nulls
        decoded.append(DecodedSentence(sid, p, s, nulls, unknown, score, back, path, final, best))
    return decoded


def _kernel(mode: str, log_start: np.ndarray, log_trans: np.ndarray, states: np.ndarray, emissions: Emissions | None = None):
    def cells(batches):
        for batch in _parts(batches):
            cols = {k: [] for k in ("seq_id", "position", "state", "log_score", "prev_state")}
            for d in _decode_batch(batch, log_start, log_trans, emissions):
                t_idx, s_idx = np.nonzero(np.isfinite(d.score))
                prev = d.back[t_idx, s_idx]
                cols["seq_id"].append(np.full(len(t_idx), d.seq_id, dtype=np.int64))
                cols["position"].append(d.positions[t_idx].astype(np.int32))
                cols["state"].append(states[s_idx].astype(np.int32))
                cols["log_score"].append(d.score[t_idx, s_idx])
                cols["prev_state"].append(np.where(prev >= 0, states[np.maximum(prev, 0)], -1).astype(np.int32))
            yield _cells_batch(cols)

    def paths(batches):
        for batch in _parts(batches):
            cols = {k: [] for k in ("seq_id", "position", "state", "log_prob")}
            for d in _decode_batch(batch, log_start, log_trans, emissions):
                t_len = len(d.positions)
                cols["seq_id"].append(np.full(t_len, d.seq_id, dtype=np.int64))
                cols["position"].append(d.positions.astype(np.int32))
                if d.path is None:
                    cols["state"].append(np.full(t_len, -1, dtype=np.int32))
                    cols["log_prob"].append(np.full(t_len, np.nan))
                else:
                    cols["state"].append(states[d.path].astype(np.int32))
                    cols["log_prob"].append(np.full(t_len, d.best))
            yield _paths_batch(cols)

    def summary(batches):
        for batch in _parts(batches):
            out = {k: [] for k in ("seq_id", "n_steps", "final_state", "log_prob", "dead_position", "dead_symbol", "reason")}
            for d in _decode_batch(batch, log_start, log_trans, emissions):
                out["seq_id"].append(d.seq_id)
                out["n_steps"].append(len(d.positions))
                out["final_state"].append(None if d.final is None else int(states[d.final]))
                out["log_prob"].append(d.best)
                dead = np.nonzero(~np.isfinite(d.score).any(axis=1))[0]
                if d.final is None and len(dead):
                    t = int(dead[0])
                    out["dead_position"].append(int(d.positions[t]))
                    out["dead_symbol"].append(None if d.null_symbol[t] else int(d.symbols[t]))
                    out["reason"].append(
                        "null_symbol" if d.null_symbol[t] else "unknown_symbol" if d.unknown[t] else "zero_path"
                    )
                else:
                    out["dead_position"].append(None)
                    out["dead_symbol"].append(None)
                    out["reason"].append(None)
            yield pa.RecordBatch.from_pydict(out, schema=_SUMMARY_ARROW)

    return {"cells": cells, "paths": paths, "summary": summary}[mode]


_SUMMARY_ARROW = pa.schema(
    [
        ("seq_id", pa.int64()),
        ("n_steps", pa.int32()),
        ("final_state", pa.int32()),
        ("log_prob", pa.float64()),
        ("dead_position", pa.int32()),
        ("dead_symbol", pa.int32()),
        ("reason", pa.string()),
    ]
)


def _cat(parts, dtype):
    return np.concatenate(parts) if parts else np.empty(0, dtype=dtype)


def _cells_batch(cols) -> pa.RecordBatch:
    prev = _cat(cols["prev_state"], np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(_cat(cols["seq_id"], np.int64), pa.int64()),
            pa.array(_cat(cols["position"], np.int32), pa.int32()),
            pa.array(_cat(cols["state"], np.int32), pa.int32()),
            pa.array(_cat(cols["log_score"], np.float64), pa.float64()),
            pa.array(prev, pa.int32(), mask=prev < 0),
        ],
        names=["seq_id", "position", "state", "log_score", "prev_state"],
    )


def _paths_batch(cols) -> pa.RecordBatch:
    state = _cat(cols["state"], np.int32)
    logp = _cat(cols["log_prob"], np.float64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(_cat(cols["seq_id"], np.int64), pa.int64()),
            pa.array(_cat(cols["position"], np.int32), pa.int32()),
            pa.array(state, pa.int32(), mask=state < 0),
            pa.array(logp, pa.float64(), mask=np.isnan(logp)),
        ],
        names=["seq_id", "position", "state", "log_prob"],
    )


def _log(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.log(np.where(p > 0, p, 1.0)), -np.inf)


def gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys`` with its ``steps``: the other columns, ordered by the first of them."""
    step = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(step)).alias("steps"))


class HiddenMarkovModel:
    """A tagging model given as three probability tables."""

    def __init__(
        self,
        start: DataFrame,
        transition: DataFrame,
        emission: DataFrame,
        long_sentence_steps: int = LONG_SENTENCE_STEPS,
        chunk_positions: int = CHUNK_POSITIONS,
        chain_group: int = CHAIN_GROUP,
    ):
        self.long_sentence_steps = long_sentence_steps
        self.chunk_positions = chunk_positions
        self.chain_group = chain_group
        self.start = start
        self.transition = transition
        self.emission = emission
        spark = start.sparkSession
        universe = (
            start.select("state")
            .unionByName(transition.select(F.col("from_state").alias("state")))
            .unionByName(transition.select(F.col("to_state").alias("state")))
            .unionByName(emission.select("state"))
            .distinct()
        )
        # A model without entries gets one state that nothing reaches.
        self.states = np.array(sorted(r["state"] for r in universe.collect()) or [0], dtype=np.int64)
        index = {int(s): i for i, s in enumerate(self.states)}
        n = len(self.states)
        start_p = np.zeros(n)
        for r in start.collect():
            start_p[index[r["state"]]] = r["prob"]
        trans_p = np.zeros((n, n))
        for r in transition.collect():
            trans_p[index[r["from_state"]], index[r["to_state"]]] = r["prob"]
        self.log_start = _log(start_p)
        self.log_trans = _log(trans_p)
        self._index = spark.createDataFrame([(int(s), i) for i, s in enumerate(self.states)], "state int, idx int")
        self._cached = None
        self._vectors = None
        self.vectors_broadcast = False
        self._emissions: Emissions | None = None
        self._emissions_fit: bool | None = None

    @property
    def n_states(self) -> int:
        return len(self.states)

    def emission_vectors(self) -> DataFrame:
        """``(symbol, log_emit)``: per symbol, the log emission of every state in index order."""
        n = self.n_states
        logp = F.when(F.col("prob") > 0, F.log("prob")).otherwise(F.lit(float("-inf")))
        per_symbol = (
            self.emission.join(F.broadcast(self._index), "state")
            .groupBy("symbol")
            .agg(F.map_from_entries(F.collect_list(F.struct("idx", logp.alias("lp")))).alias("m"))
        )
        dense = F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)),
            lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(float("-inf"))),
        )
        return per_symbol.select("symbol", dense.alias("log_emit"))

    def emissions(self) -> Emissions | None:
        """The emissions as one array for the tasks, or ``None`` above ``MAX_EMISSION_CELLS``."""
        if self._emissions_fit is None:
            usable = self.emission.where("state is not null and symbol is not null").select("state", "symbol", "prob")
            rows = usable.limit(MAX_EMISSION_CELLS + 1).toArrow()
            symbols, places = np.unique(rows["symbol"].to_numpy().astype(np.int64), return_inverse=True)
            self._emissions_fit = max(rows.num_rows, len(symbols) * self.n_states) <= MAX_EMISSION_CELLS
            if self._emissions_fit:
                vectors = np.full((len(symbols) + 1, self.n_states), -np.inf)
                vectors[-1] = np.nan
                vectors[places, np.searchsorted(self.states, rows["state"].to_numpy())] = _log(rows["prob"].to_numpy())
                self._emissions = Emissions(symbols, vectors)
        return self._emissions

    def vectors(self) -> DataFrame:
        """The emission vectors, cached, broadcast when within bound."""
        if self._vectors is None:
            self._cached = self.emission_vectors().cache()
            self._vectors = broadcast_if_small(self._cached)
            self.vectors_broadcast = self._vectors is not self._cached
        return self._vectors

    def release(self) -> None:
        """Free the cached emission vectors; they are computed again when needed."""
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = self._vectors = None

    def steps(self, observations: DataFrame, keys: list[str]) -> DataFrame:
        """Observation rows with their emission vectors, partitioned by ``keys``.

        With broadcast emission vectors the raw rows (a few bytes each) are
        hash-partitioned by ``keys`` first and joined on the map side after
        the shuffle, so the vectors never cross the network and the grouping
        that follows reuses the partitioning.  Otherwise the join runs first
        and the grouping shuffles its output.
        """
        n = self.n_states
        vectors = self.vectors()
        rows = observations.repartition(*keys) if self.vectors_broadcast else observations
        return rows.join(vectors, "symbol", "left").select(
            *keys,
            *[c for c in ("position", "symbol") if c not in keys],
            F.coalesce(F.col("log_emit"), F.array_repeat(F.lit(float("nan")), n)).alias("log_emit"),
        )

    def index_table(self) -> DataFrame:
        """``(state, idx)``: every state with its position in the state order."""
        return self._index

    def sentences(self, observations: DataFrame) -> DataFrame:
        """``(seq_id, steps)``: each sentence's steps sorted by position.

        A step is ``(position, symbol, log_emit)``; ``log_emit`` is NaN in
        every state when the symbol is NULL or has no emission rows.
        """
        return gathered(self.steps(observations.select("seq_id", "position", "symbol"), ["seq_id"]), ["seq_id"])

    def _run(self, observations: DataFrame, mode: str, schema: str) -> DataFrame:
        """Decode short sentences whole and long ones in chunks.

        A per-sentence row count (combined on every partition) finds the
        sentences above ``long_sentence_steps``; those go to the chunked
        decoder so that no task holds one huge sentence.
        """
        from textloom.operators.long_sentences import ChunkedDecoder

        obs = observations.select("seq_id", "position", "symbol")
        sizes = obs.groupBy("seq_id").agg(F.count(F.lit(1)).alias("n"))
        long_ids = sizes.where(F.col("n") > self.long_sentence_steps).select("seq_id")
        n_long = long_ids.count()
        emissions = self.emissions()
        fn = _kernel(mode, self.log_start, self.log_trans, self.states, emissions)

        def sentences(rows: DataFrame) -> DataFrame:
            return gathered(rows.repartition("seq_id"), ["seq_id"]) if emissions else self.sentences(rows)

        if n_long == 0:
            return sentences(obs).mapInArrow(fn, schema)
        side = F.broadcast(long_ids) if n_long <= MAX_LONG_BROADCAST else long_ids
        short = sentences(obs.join(side, "seq_id", "left_anti")).mapInArrow(fn, schema)
        chunked = ChunkedDecoder(self, self.chunk_positions, self.chain_group)
        long_part = {"cells": chunked.trellis, "paths": chunked.decode, "summary": chunked.summary}[mode](
            obs.join(side, "seq_id", "left_semi")
        )
        return short.unionByName(long_part)

    def trellis(self, observations: DataFrame) -> DataFrame:
        """Every finite cell: ``(seq_id, position, state, log_score, prev_state)``.

        ``prev_state`` is the best predecessor (lowest on ties), NULL at the
        first step.
        """
        return self._run(observations, "cells", CELL_SCHEMA)

    def decode(self, observations: DataFrame) -> DataFrame:
        """``(seq_id, position, state, log_prob)`` per step of the best path.

        ``state`` and ``log_prob`` are NULL for sentences no path can produce.
        """
        return self._run(observations, "paths", PATH_SCHEMA)

    def summary(self, observations: DataFrame) -> DataFrame:
        """One row per sentence: length, best final state and score, and for
        impossible sentences the first step where every path dies and why."""
        return self._run(observations, "summary", SUMMARY_SCHEMA)
