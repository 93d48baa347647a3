"""State probabilities over all paths of a sentence, and model refits from them.

The forward-backward recurrence runs in natural logs relative to each step's
largest, so neither a sentence's length nor a path that becomes likely late
makes a probability vanish or costs precision.

A sentence is cut into chunks of positions, each one task-local array.  Most
sentences have a single chunk.  For the others every chunk first sums up its
paths between each pair of states; chaining these small matrices gives what
lies before and after each chunk, and then all chunks are finished in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.hmm import GROUP_CELLS, GROUP_SENTENCES, Emissions, HiddenMarkovModel, gathered
from textloom.operators.joins import broadcast_if_small
from textloom.session import join_path
from textloom.sources.sinks import write_table

CHUNK_POSITIONS = 1024
# Moves between neighbouring steps that are weighed at a time.
MOVES_AT_A_TIME = 10_000
# Sums of logs in this range are taken as plain numbers; beyond it those would vanish or overflow.
PLAIN_RANGE = 600.0
# Confidences this close count as equal.
TIE_TOLERANCE = 1e-12

_STATES = "seq_id bigint, position int, state int, confidence double"
_COUNTS = "part string, state int, target int, value double"
_EDGES = "seq_id bigint, chunk bigint, before array<double>, after array<double>"
_TRANSFER = "seq_id bigint, chunk bigint, paths array<double>"


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    """Log of the sum of exponentials; -inf where all values are."""
    top = values.max(axis=axis)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(values - np.expand_dims(safe, axis)).sum(axis=axis))


def _levelled(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values with their largest taken off, and that largest; all-impossible rows stay as they are."""
    top = values.max(axis=-1)
    top = np.where(np.isfinite(top), top, 0.0)
    return values - top[..., None], top


def _below(logs: np.ndarray, limit: float) -> np.ndarray:
    """Which values are below a limit, but not impossible."""
    return (logs < limit) & (logs > -np.inf)


def moved(values: np.ndarray, log_trans: np.ndarray) -> np.ndarray:
    """Log sums over the states ``i`` of ``values[:, i] + log_trans[i]``, as one matrix product where no summand can vanish."""
    levelled, top = _levelled(values)
    with np.errstate(divide="ignore"):
        sums = np.log(np.exp(levelled) @ np.exp(log_trans))
    far = _below(levelled, -PLAIN_RANGE - log_trans.min(where=np.isfinite(log_trans), initial=0.0))
    if far.any():
        far = far.any(axis=1)
        sums[far] = log_sum(levelled[far][:, :, None] + log_trans, axis=1)
    return sums + top[:, None]


def expected_moves(ahead: np.ndarray, onward: np.ndarray, log_trans: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``exp(ahead[:, i] + log_trans[i, j] + onward[:, j])``."""
    half = PLAIN_RANGE / 2
    far = _below(ahead, -half) | _below(onward, -half) | (onward > half)
    if not far.any():
        return np.exp(log_trans) * (np.exp(ahead).T @ np.exp(onward))
    far = far.any(axis=1)
    plain = np.exp(log_trans) * (np.exp(ahead[~far]).T @ np.exp(onward[~far]))
    return plain + np.exp(ahead[far][:, :, None] + log_trans + onward[far][:, None, :]).sum(axis=0)


def _ahead(emit: np.ndarray, running: list[int], first: np.ndarray, log_trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log sums of the paths to every cell, relative to each step's largest, and what was taken off each step."""
    ahead, taken_off = np.full_like(emit, -np.inf), np.zeros(emit.shape[:2])
    ahead[0], taken_off[0] = _levelled(first + emit[0])
    for t in range(1, len(emit)):
        a = running[t]
        ahead[t, :a], taken_off[t, :a] = _levelled(moved(ahead[t - 1, :a], log_trans) + emit[t, :a])
    return ahead, taken_off


def _running(lengths: np.ndarray, steps: int) -> list[int]:
    """How many chunks have each step, and none after the last."""
    return [int((lengths > t).sum()) for t in range(steps + 1)]


@dataclass
class PathSums:
    """What leads to and from every cell of many chunks, as logs relative to each step's largest.

    Arrays are (steps, chunks, states), the longest chunk first.
    """

    ahead: np.ndarray
    behind: np.ndarray
    taken_off: np.ndarray  # from `ahead`, for every step and chunk
    total: np.ndarray  # log sum of all paths of each chunk

    @classmethod
    def of(cls, emit: np.ndarray, lengths: np.ndarray, first: np.ndarray, after: np.ndarray, log_trans: np.ndarray) -> PathSums:
        """``first`` holds what leads to each chunk's first step, ``after`` what follows its last."""
        running = _running(lengths, len(emit))
        ahead, taken_off = _ahead(emit, running, first, log_trans)
        behind, total = np.full_like(emit, -np.inf), np.zeros(emit.shape[1])
        for t in range(len(emit) - 1, -1, -1):
            a, end = running[t + 1], running[t]
            behind[t, a:end] = after[a:end]
            if a:
                behind[t, :a] = moved(emit[t + 1, :a] + behind[t + 1, :a], log_trans.T)
            behind[t, :end], top = _levelled(behind[t, :end])
            total[:end] += top
        return cls(ahead, behind, taken_off, total + taken_off[0] + log_sum(ahead[0] + behind[0], axis=1))

    def scale(self) -> np.ndarray:
        """Log sum over the states of every step; infinite where there is no path, so that shares become 0."""
        sums = log_sum(self.ahead + self.behind, axis=2)
        return np.where(np.isfinite(sums), sums, np.inf)

    def shares(self) -> np.ndarray:
        """The share of the paths that every cell lies on."""
        return np.exp(self.ahead + self.behind - self.scale()[:, :, None])


class _Chunks:
    """The chunks of an Arrow batch in groups of similar length."""

    def __init__(self, batch: pa.RecordBatch, n_states: int, emissions: Emissions | None):
        steps = batch["steps"]
        self.ends = steps.offsets.to_numpy() - steps.offsets[0].as_py()
        positions, symbols, *own = steps.flatten().flatten()
        self.positions = positions.to_numpy()
        self.known = symbols.is_valid().to_numpy(zero_copy_only=False)
        self.symbols = symbols.fill_null(0).to_numpy()
        found = emissions.of(self.symbols, self.known) if emissions else own[0].flatten().to_numpy().reshape(-1, n_states)
        self.emissions = np.where(np.isnan(found), -np.inf, found)
        self.batch, self.n_states = batch, n_states

    def groups(self, copies: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of the batch, their lengths, the places of their steps in the batch, and the padded emissions.

        A group stays small enough to be held ``copies`` times, and has no
        chunk shorter than half its longest.
        """
        lengths = np.diff(self.ends)
        order = np.argsort(-lengths, kind="stable")
        start = 0
        while start < len(order):
            longest = int(lengths[order[start]])
            similar = int((2 * lengths[order[start:]] >= longest).sum())
            size = min(GROUP_SENTENCES, max(1, GROUP_CELLS // (max(longest, self.n_states) * self.n_states * copies)), similar)
            rows = order[start : start + size]
            start += size
            # Steps by chunks; -1 behind a chunk's end.
            places = np.arange(longest)[:, None] + self.ends[rows]
            places = np.where(np.arange(longest)[:, None] < lengths[rows], places, -1)
            emit = np.where((places >= 0)[:, :, None], self.emissions[places], -np.inf)
            yield rows, lengths[rows], places, emit

    def edge(self, name: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each row has a value of an edge column, and the values."""
        values = self.batch[name].take(pa.array(rows)).to_pylist()
        given = np.array([value is not None for value in values])
        return given, np.array([value or [0.0] * self.n_states for value in values], dtype=float)


def _weighed(chunks: _Chunks, log_start: np.ndarray, log_trans: np.ndarray):
    """The path sums of every group, whether its chunks follow others, and what leads to the end of those."""
    for rows, lengths, places, emit in chunks.groups():
        follows, before = chunks.edge("before", rows)
        _, after = chunks.edge("after", rows)
        first = np.where(follows[:, None], moved(before, log_trans), log_start)
        yield places, emit, follows, before, PathSums.of(emit, lengths, first, after, log_trans)


def _confidences(model: HiddenMarkovModel):
    states, log_start, log_trans, emissions = model.states, model.log_start, model.log_trans, model.emissions()

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _Chunks(batch, len(states), emissions)
            best, sure = np.zeros(len(chunks.positions), dtype=np.int64), np.full(len(chunks.positions), np.nan)
            for places, _, _, _, sums in _weighed(chunks, log_start, log_trans):
                weights = sums.shares()
                top = weights.max(axis=2)
                real = (places >= 0) & np.isfinite(sums.total)
                best[places[real]] = np.argmax(weights >= (top - TIE_TOLERANCE)[:, :, None], axis=2)[real]
                sure[places[real]] = np.minimum(top[real], 1.0)
            seq_ids = np.repeat(batch["seq_id"].to_numpy(), np.diff(chunks.ends))
            none = np.isnan(sure)
            columns = [pa.array(seq_ids), pa.array(chunks.positions.astype(np.int32))]
            columns += [pa.array(states[best].astype(np.int32), mask=none), pa.array(sure, mask=none)]
            yield pa.RecordBatch.from_arrays(columns, names=["seq_id", "position", "state", "confidence"])

    return found


def _expected(model: HiddenMarkovModel):
    """Sums over the paths of a partition, each sentence's weighted to 1."""
    states, log_start, log_trans, emissions = model.states, model.log_start, model.log_trans, model.emissions()
    n = len(states)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, moves, sentences, likelihood = np.zeros(n), np.zeros((n, n)), 0, 0.0
        for batch in batches:
            chunks = _Chunks(batch, n, emissions)
            visits = np.zeros((len(chunks.positions), n))
            for places, emit, follows, before, sums in _weighed(chunks, log_start, log_trans):
                weights = sums.shares()
                visits[places[places >= 0]] = weights[places >= 0]
                begins = ~follows & np.isfinite(sums.total)
                starts += weights[0, begins].sum(axis=0)
                sentences += int(begins.sum())
                likelihood += sums.total[begins].sum()
                onward = emit + sums.behind - (sums.scale() + sums.taken_off)[:, :, None]
                moves += expected_moves(before[follows], onward[0, follows], log_trans)
                steps, cells = np.nonzero(places[1:] >= 0)
                for start in range(0, len(steps), MOVES_AT_A_TIME):
                    t, c = steps[start : start + MOVES_AT_A_TIME], cells[start : start + MOVES_AT_A_TIME]
                    moves += expected_moves(sums.ahead[t, c], onward[t + 1, c], log_trans)
            symbols, rows = np.unique(chunks.symbols[chunks.known], return_inverse=True)
            shown = np.zeros((len(symbols), n))
            np.add.at(shown, rows, visits[chunks.known])
            row, state = np.nonzero(shown)
            yield _counts("emission", states[state], symbols[row], shown[row, state])
        yield _counts("start", states, np.zeros(n), starts)
        yield _counts("transition", np.repeat(states, n), np.tile(states, n), moves.reshape(-1))
        yield _counts("sentences", [0, 1], [0, 0], [sentences, likelihood])

    return counted


def _counts(part: str, state, target, value) -> pa.RecordBatch:
    numbers = (pa.array(np.asarray(x).astype(np.int32)) for x in (state, target))
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(state), pa.string()), *numbers, pa.array(np.asarray(value, dtype=float))],
        names=["part", "state", "target", "value"],
    )


def _transfers(model: HiddenMarkovModel):
    """For every chunk the log sum of its paths from each state at its first step to each at its last."""
    n, log_trans, emissions = model.n_states, model.log_trans, model.emissions()

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _Chunks(batch, n, emissions)
            found: list = [None] * batch.num_rows
            one_state = np.where(np.eye(n, dtype=bool), 0.0, -np.inf)
            for rows, lengths, _, emit in chunks.groups(n):
                # Every chunk is run once from each state.
                emit, lengths = np.repeat(emit, n, axis=1), np.repeat(lengths, n)
                ahead, taken_off = _ahead(emit, _running(lengths, len(emit)), np.tile(one_state, (len(rows), 1)), log_trans)
                paths = ahead[lengths - 1, np.arange(len(lengths))] + taken_off.sum(axis=0)[:, None]
                for row, values in zip(rows.tolist(), paths.reshape(len(rows), -1)):
                    found[row] = values
            columns = [batch["seq_id"], batch["chunk"], pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["seq_id", "chunk", "paths"])

    return summed


def _chained(log_start: np.ndarray, log_trans: np.ndarray):
    """For every chunk of one sentence, what leads to the end of the chunk before it and what follows its own end."""

    def edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        paths = np.array(table["paths"].to_pylist()).reshape(-1, *log_trans.shape)
        first, before, after = log_start, [None], [np.zeros(len(log_start))]
        for between in paths[:-1]:
            before.append(log_sum(first[:, None] + between, axis=0))
            first = log_sum(before[-1][:, None] + log_trans, axis=0)
        for between in paths[:0:-1]:
            after.append(log_sum(log_trans + log_sum(between + after[-1], axis=1), axis=1))
        columns = [pa.array(values, pa.list_(pa.float64())) for values in (before, after[::-1])]
        return pa.Table.from_arrays([table["seq_id"], table["chunk"], *columns], names=["seq_id", "chunk", "before", "after"])

    return edges


class ObservedSentences:
    """Sentences ready to be weighed under one model after another.

    Repeated rows are dropped, and the steps are gathered by chunk once and kept
    under ``out_dir``: the sentences of a single chunk as one table, the chunks of
    longer ones as another.
    """

    def __init__(self, observations: DataFrame, out_dir: str, chunk_positions: int = CHUNK_POSITIONS):
        chunk = F.floor(F.col("position") / chunk_positions).alias("chunk")
        steps = observations.select("seq_id", chunk, "position", "symbol")
        longer = steps.groupBy("seq_id").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last")).where("first < last")
        longer = write_table(longer.select("seq_id"), out_dir, "longer_sentences")
        self.any_longer = bool(longer.head(1))
        side = broadcast_if_small(longer)
        steps = steps.dropDuplicates(["seq_id", "position"])
        keys = ["seq_id", "chunk"]
        single, parts = (gathered(steps.join(side, "seq_id", kind).repartition(*keys), keys) for kind in ("left_anti", "left_semi"))
        self.single = write_table(single, out_dir, "sentences")
        self.parts = write_table(parts, out_dir, "sentence_parts")

    def chunks(self, model: HiddenMarkovModel) -> DataFrame:
        """``(seq_id, chunk, steps, before, after)``; the last two are NULL at a sentence's ends."""
        none = F.lit(None).cast("array<double>")
        single = _with_emissions(model, self.single).withColumns({"before": none, "after": none})
        if not self.any_longer:
            return single
        parts = _with_emissions(model, self.parts)
        edges = parts.mapInArrow(_transfers(model), _TRANSFER).groupBy("seq_id")
        edges = edges.applyInArrow(_chained(model.log_start, model.log_trans), _EDGES)
        return single.unionByName(parts.join(edges, ["seq_id", "chunk"], "left"))


def _with_emissions(model: HiddenMarkovModel, chunks: DataFrame) -> DataFrame:
    """Gathered chunks as they are, or with emissions in every step when those are too many to send to the tasks."""
    if model.emissions():
        return chunks
    keys = ["seq_id", "chunk"]
    return gathered(model.steps(chunks.select(*keys, F.inline("steps")), keys), keys)


def state_confidence(model: HiddenMarkovModel, sentences: ObservedSentences) -> DataFrame:
    """``(seq_id, position, state, confidence)``: each step's most probable state over all paths.

    Ties go to the lowest state.  Both are NULL in a sentence that no path can
    produce.
    """
    return sentences.chunks(model).mapInArrow(_confidences(model), _STATES)


def expected_counts(model: HiddenMarkovModel, sentences: ObservedSentences) -> DataFrame:
    """``(part, state, target, value)``: how often the paths start, move and show symbols, each sentence counting once.

    Part ``sentences`` has the number of possible sentences as state 0 and
    their total log-likelihood as state 1.
    """
    counts = sentences.chunks(model).mapInArrow(_expected(model), _COUNTS)
    return counts.groupBy("part", "state", "target").agg(F.sum("value").alias("value"))


def _shares(table: DataFrame, counts: DataFrame, part: str, target: str) -> DataFrame:
    """The rows of a model table with the share of each in its state's counts; without counts the old value stays."""
    state = table.columns[0]
    found = counts.where(F.col("part") == part).select(F.col("state").alias(state), F.col("target").alias(target), "value")
    totals = found.groupBy(state).agg(F.sum("value").alias("total"))
    share = F.when(F.col("total") > 0, F.coalesce("value", F.lit(0.0)) / F.col("total")).otherwise(F.col("prob"))
    joined = table.join(found, [state, target], "left").join(F.broadcast(totals), state, "left")
    return joined.select(state, target, share.alias("prob"))


def refit(model: HiddenMarkovModel, sentences: ObservedSentences, rounds: int, out_dir: str) -> HiddenMarkovModel:
    """Fit a model to untagged sentences by expectation maximisation.

    Every round weighs all paths of each sentence and takes the new
    probabilities from their shares, so the likelihood of the sentences never
    falls.  Entries that are missing or 0 stay so.  The tables of each round
    are written to a folder of their own under ``out_dir``.
    """
    for number in range(1, rounds + 1):
        folder = join_path(out_dir, f"round_{number:02d}")
        counts = write_table(expected_counts(model, sentences), folder, "expected_counts")
        n = counts.where("part = 'sentences' and state = 0").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("n"))
        begun = counts.where("part = 'start'").select("state", "value")
        share = F.when(F.col("n") > 0, F.coalesce("value", F.lit(0.0)) / F.col("n")).otherwise(F.col("prob"))
        start = model.start.join(begun, "state", "left").crossJoin(F.broadcast(n)).select("state", share.alias("prob"))
        tables = (
            write_table(start, folder, "tag_start"),
            write_table(_shares(model.transition, counts, "transition", "to_state"), folder, "tag_transition"),
            write_table(_shares(model.emission, counts, "emission", "symbol"), folder, "tag_emission"),
        )
        model.release()
        model = HiddenMarkovModel(*tables)
    return model
