"""The trie of conversation openings, encoded as balanced parentheses.

Conversations that begin with the same turns share a path from the root.  The
trie tells how many conversations share each opening, and how many words need
no second reading when shared openings are kept.

Conversations are sorted by their turns and cut into shards.  Each shard
encodes its part of the trie: a parenthesis opens where a node begins and
closes behind its last descendant.  The excess, open parentheses less closed
ones, has its minima kept for blocks of two, four, eight and so on.  They lead
to the closing parenthesis of a node in a few steps, and so to its subtree.
Counts over a subtree are then differences of running sums.

Neighbouring shards share the path that their conversations have in common.
Every shard therefore hands over its first and last path, its spines, with what
hangs on them.  The spines of all shards make up a small trie of their own,
which is encoded the same way and completes the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from textloom.llm.tables import Workspace
from textloom.operators.joins import broadcast_if_small

# Turns that one shard holds at most, unless a single conversation has more.
SHARD_TURNS = 200_000
# Ids that differ only in so many bits are joined to one text before those of a path meet in one task.
ID_BITS = 14

_NO_ENDS = hashlib.sha256().hexdigest()
_NONE = np.iinfo(np.int64).max

_NODE = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string())]
)
# What a place on a spine adds to its node: conversations, children, leaves, saved words and the smallest id.
_OWN = ("convs", "children", "leaves", "saved", "smallest")
_PLACE = pa.struct([(name, pa.int64()) for name in ("a", "b", "words", *_OWN)] + [("ends", pa.string())])
_ENCODED = pa.schema([*_NODE, ("shard", pa.string()), ("side", pa.int32()), ("parent_depth", pa.int32()), ("spine", pa.list_(_PLACE))])
_COMPLETED = pa.schema([("shard", pa.string()), ("side", pa.int32()), ("path", pa.list_(pa.struct([*_NODE, ("first", pa.bool_())])))])


class Minima:
    """Least values of aligned blocks of one, two, four, ... numbers."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(1, (len(values) - 1).bit_length())
        level = np.full(size, _NONE, dtype=np.int64)
        level[: len(values)] = values
        self.levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            self.levels.append(level)

    def first_below(self, places: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each place the next one behind it whose value is below the limit; there must be one."""
        block, height = places.copy(), np.zeros(len(places), dtype=np.int64)
        found = np.zeros(len(places), dtype=bool)
        # Climb from block to block on the right until one holds a low enough value.
        for h, level in enumerate(self.levels[:-1]):
            open_ = np.flatnonzero(~found)
            right = block[open_] ^ 1
            hit = (block[open_] & 1 == 0) & (level[right] < limits[open_])
            block[open_] = np.where(hit, right, block[open_] >> 1)
            height[open_[hit]], found[open_[hit]] = h, True
        # Descend to the first low enough value in it.
        for h in range(len(self.levels) - 2, -1, -1):
            down = np.flatnonzero(height == h + 1)
            left = block[down] * 2
            block[down] = np.where(self.levels[h][left] < limits[down], left, left + 1)
            height[down] = h
        return block

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The least value from each start up to, but not including, its end."""
        best = np.full(len(starts), _NONE, dtype=np.int64)
        starts, ends = starts.copy(), ends.copy()
        for level in self.levels:
            # Blocks that a larger one does not cover are taken at either end.
            odd = np.flatnonzero((starts < ends) & (starts & 1 == 1))
            best[odd] = np.minimum(best[odd], level[starts[odd]])
            starts[odd] += 1
            odd = np.flatnonzero((starts < ends) & (ends & 1 == 1))
            ends[odd] -= 1
            best[odd] = np.minimum(best[odd], level[ends[odd]])
            starts >>= 1
            ends >>= 1
        return best


@dataclass
class Paths:
    """Distinct paths in sorted order; place 0 of each is the root, every other one a turn.

    ``own`` holds what each place adds to the node it stands for: conversations,
    children and leaves outside the paths, saved words there, and the smallest id.
    """

    starts: np.ndarray  # of every path's places, and the end of the last
    keys: np.ndarray  # two numbers that name the turn
    words: np.ndarray
    own: dict[str, np.ndarray]

    @property
    def depths(self) -> np.ndarray:
        return np.arange(self.starts[-1]) - np.repeat(self.starts[:-1], np.diff(self.starts))

    def shared(self) -> np.ndarray:
        """How many places every path has in common with the one before it."""
        lengths = np.diff(self.starts)
        common = np.minimum(lengths, np.concatenate([[0], lengths[:-1]]))
        # Compare the places of each path with those of the path before it.
        total = common.sum()
        owner = np.repeat(np.arange(len(lengths)), common)
        place = np.arange(total) - np.repeat(np.cumsum(common) - common, common)
        differ = np.flatnonzero((self.keys[self.starts[owner] + place] != self.keys[self.starts[owner - 1] + place]).any(axis=1))
        first = np.unique(owner[differ], return_index=True)
        common[first[0]] = place[differ[first[1]]]
        return common


class Trie:
    """The nodes of sorted paths in depth-first order, with sums over their subtrees."""

    def __init__(self, paths: Paths):
        lengths, shared, depths = np.diff(paths.starts), paths.shared(), paths.depths
        new = depths >= np.repeat(shared, lengths)
        self.places = np.flatnonzero(new)  # the first place of every node
        self.depth = depths[self.places]
        n = len(self.places)

        # A path closes what it does not share with the path before it, then opens its new nodes.
        closed = np.concatenate([lengths[:-1] - shared[1:], lengths[-1:]])
        turns = np.stack([lengths - shared, closed], axis=1).reshape(-1)
        opening = np.repeat(np.arange(len(turns)) % 2 == 0, turns)
        opens = np.flatnonzero(opening)
        excess = np.cumsum(np.where(opening, 1, -1))
        closes = Minima(excess).first_below(opens, excess[opens])
        rank = np.concatenate([[0], np.cumsum(opening)])
        first, self.end = np.arange(n), rank[closes]  # a node's subtree are the nodes from itself to its end
        pairs = np.concatenate([[0], np.cumsum(opening[:-1] & ~opening[1:])])

        # The node of every place: the last one of its depth that has begun.
        order = np.argsort(self.depth, kind="stable")
        begun = self.depth[order] * n + order
        latest = np.cumsum(new) - 1
        path_end = np.repeat(latest[paths.starts[1:] - 1], lengths)
        self.node = order[np.searchsorted(begun, depths * n + path_end, side="right") - 1]
        above = np.searchsorted(begun, (self.depth - 1) * n + first, side="right") - 1
        self.parent = np.where(self.depth > 0, order[above], -1)

        own = {name: np.zeros(n, dtype=np.int64) for name in ("convs", "children", "leaves", "saved")}
        for name, values in own.items():
            np.add.at(values, self.node, paths.own[name])
        smallest = np.full(n, _NONE, dtype=np.int64)
        np.minimum.at(smallest, self.node, paths.own["smallest"])

        def over_subtree(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[self.end] - sums[first]

        self.n_convs = over_subtree(own["convs"])
        self.smallest = Minima(smallest).least(first, self.end)
        self.n_children = own["children"] + np.bincount(self.parent[self.depth > 0], minlength=n)
        # A pair of parentheses without anything between them is a leaf, unless other children hang on it.
        hidden = over_subtree((closes == opens + 1) & (own["children"] > 0))
        self.n_leaves = pairs[closes] - pairs[opens] - hidden + over_subtree(own["leaves"])
        self.own_saved = own["saved"] + (self.n_convs - 1) * paths.words[self.places]
        self.saved = over_subtree(self.own_saved)

    def columns(self, ends: np.ndarray) -> list[pa.Array]:
        """The result columns of all nodes, given the hash of the ids that end at each."""
        parents = pa.array(self.smallest[self.parent], mask=self.parent < 0)
        numbers = self.smallest, self.depth, parents, self.n_convs, self.n_children, self.n_leaves, self.saved
        return [*map(pa.array, numbers), pa.array([value or _NO_ENDS for value in ends.tolist()])]


@dataclass
class Shard:
    """Distinct paths of conversations, as they arrive in order."""

    keys: list[np.ndarray] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    digests: list = field(default_factory=list)
    convs: list[int] = field(default_factory=list)
    smallest: list[int] = field(default_factory=list)
    turns: int = 0

    def begin(self, keys: np.ndarray, words: np.ndarray) -> None:
        self.keys.append(keys)
        self.words.append(words)
        self.digests.append(hashlib.sha256())
        self.convs.append(0)
        self.smallest.append(_NONE)
        self.turns += len(keys)

    def add(self, ids: str, convs: int, smallest: int) -> None:
        """Add conversations to the last path; their ids follow those it has."""
        self.digests[-1].update(("," * (self.convs[-1] > 0) + ids).encode())
        self.convs[-1] += convs
        self.smallest[-1] = min(self.smallest[-1], smallest)

    def paths(self) -> Paths:
        starts = np.cumsum([0, *(len(keys) + 1 for keys in self.keys)])
        turn = np.ones(starts[-1], dtype=bool)
        turn[starts[:-1]] = False
        keys, words = np.zeros((len(turn), 2), dtype=np.int64), np.zeros(len(turn), dtype=np.int64)
        keys[turn], words[turn] = np.concatenate(self.keys), np.concatenate(self.words)
        own = {name: np.zeros(len(turn), dtype=np.int64) for name in _OWN}
        own["smallest"][:] = _NONE
        own["convs"][starts[1:] - 1], own["smallest"][starts[1:] - 1] = self.convs, self.smallest
        return Paths(starts, keys, words, own)

    def encoded(self, name: str) -> Iterator[pa.RecordBatch]:
        """The nodes of this shard alone, then its first and last path with what hangs on them."""
        paths = self.paths()
        trie = Trie(paths)
        ends = np.full(len(trie.depth), None, dtype=object)
        ends[trie.node[paths.starts[1:] - 1]] = [digest.hexdigest() for digest in self.digests]
        sides = [trie.node[: paths.starts[1]], trie.node[paths.starts[-2] :]][: len(self.keys)]
        side = np.full(len(ends), -1)
        for number in reversed(range(len(sides))):
            side[sides[number]] = number

        inner = np.flatnonzero(side < 0)
        hangs = side[trie.parent[inner]] >= 0
        columns = [column.take(pa.array(inner)) for column in trie.columns(ends)]
        columns[2] = pa.array(columns[2].to_numpy(), mask=hangs)
        yield pa.RecordBatch.from_arrays(
            [
                *columns,
                pa.array([name] * len(inner), pa.string()),
                pa.array(side[trie.parent[inner]].astype(np.int32), mask=~hangs),
                pa.array(trie.depth[trie.parent[inner]].astype(np.int32), mask=~hangs),
                pa.nulls(len(inner), _ENCODED.field("spine").type),
            ],
            schema=_ENCODED,
        )

        # A place on a spine adds what its subtree has beyond the spine.
        below = np.flatnonzero((side >= 0) & (trie.depth > 0))
        own = {"convs": trie.n_convs, "children": trie.n_children, "leaves": trie.n_leaves, "saved": trie.saved}
        for what, values in own.items():
            own[what] = values.copy()
            np.subtract.at(own[what], trie.parent[below], 1 if what == "children" else values[below])
        own["saved"] -= trie.own_saved
        own["leaves"][trie.n_children == 0] = 0
        own["smallest"] = trie.smallest
        spines = []
        for number, nodes in enumerate(sides):
            # What both spines share counts for the first.
            mine = side[nodes] == number
            places = [*paths.keys[trie.places[nodes]].T, paths.words[trie.places[nodes]]]
            places += [np.where(mine, own[what][nodes], _NONE if what == "smallest" else 0) for what in _OWN]
            rows = zip(*(values.tolist() for values in places), np.where(mine, ends[nodes], None).tolist())
            spines.append([dict(zip(_PLACE.names, row)) for row in rows])
        nothing = [pa.nulls(len(spines), column.type) for column in _NODE]
        numbers = pa.array(range(len(spines)), pa.int32())
        names, depths = pa.array([name] * len(spines)), pa.nulls(len(spines), pa.int32())
        yield pa.RecordBatch.from_arrays([*nothing, names, numbers, depths, pa.array(spines, pa.list_(_PLACE))], schema=_ENCODED)


def _shards(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Encode the sorted paths of one partition, shard by shard."""
    shard, last, count = Shard(), None, 0
    partition = TaskContext.get().partitionId()
    for batch in batches:
        turns = batch["turns"].flatten()
        ends = batch["turns"].offsets.to_numpy() - batch["turns"].offsets[0].as_py()
        keys = np.stack([turns.field("a").to_numpy(), turns.field("b").to_numpy()], axis=1)
        words = turns.field("words").to_numpy()
        rows = zip(ends[:-1].tolist(), ends[1:].tolist(), *(batch[c].to_pylist() for c in ("ids", "convs", "smallest")))
        for start, end, ids, convs, smallest in rows:
            name = keys[start:end].tobytes()
            if name != last:
                if shard.keys and shard.turns + end - start > shard_turns:
                    yield from shard.encoded(f"{partition}-{count}")
                    shard, count = Shard(), count + 1
                shard.begin(keys[start:end], words[start:end])
                last = name
            shard.add(ids, convs, smallest)
    if shard.keys:
        yield from shard.encoded(f"{partition}-{count}")


def _completed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted spines of all shards; every place of a spine gets the columns of its node."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    spines = table["spine"].chunk(0)
    places = {name: column for name, column in zip(_PLACE.names, spines.flatten().flatten())}
    numbers = {name: column.to_numpy() for name, column in places.items() if name != "ends"}
    starts = spines.offsets.to_numpy().astype(np.int64)
    keys = np.stack([numbers["a"], numbers["b"]], axis=1)
    trie = Trie(Paths(starts - starts[0], keys, numbers["words"], {name: numbers[name] for name in _OWN}))
    ends = np.full(len(trie.depth), None, dtype=object)
    given = np.flatnonzero(places["ends"].is_valid())
    ends[trie.node[given]] = places["ends"].take(pa.array(given)).to_pylist()
    first = np.zeros(len(keys), dtype=bool)
    first[trie.places] = True
    columns = [column.take(pa.array(trie.node)) for column in trie.columns(ends)]
    nodes = pa.StructArray.from_arrays([*columns, pa.array(first)], fields=[*_COMPLETED.field("path").type.value_type])
    paths = pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), nodes)
    yield pa.RecordBatch.from_arrays([table["shard"].chunk(0), table["side"].chunk(0), paths], schema=_COMPLETED)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(turns, id_group, ids, convs, smallest)``: the conversations of each distinct sequence of turns.

    A turn is named by two hashes of its role and text.  The ids are joined in
    order; those of one sequence come in groups of neighbouring ids, so a
    sequence that very many conversations have is not gathered in one place.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    names = F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")
    keyed = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", *names, words.alias("words")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    whole = keyed.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
    whole = whole.withColumn("turns", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words"))))
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    return whole.groupBy("turns", F.shiftright("conv_id", ID_BITS).alias("id_group")).agg(
        F.array_join(ids, ",").alias("ids"), F.count("*").alias("convs"), F.min("conv_id").alias("smallest")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    An opening is the first ``depth`` turns, from none (the root) to all.
    ``conv_id`` is the smallest conversation that has it, ``n_convs`` how many
    have it, ``n_children`` the openings one turn longer and ``n_leaves`` those
    that no conversation continues.  ``saved_tokens`` are the words read once
    instead of once per conversation, here and in all longer openings.
    ``ends_sha256`` is the hash of the ids that have no more turns, joined by
    commas.

    Turns are ordered by ``turn``, NULL first; the order of equal ones is fixed
    but arbitrary.  A NULL role or text is empty.  Rows that repeat a turn are
    further turns, rows without ``conv_id`` are left out.  Ids in
    ``conversations(conv_id)`` count even if they have no turn.  Without
    conversations there are no nodes, not even a root.  Other columns are
    ignored.
    """
    space = Workspace(turns.sparkSession, "prefix_trie")
    paths = space.keep(conversation_paths(turns, conversations), "paths")
    # Equal paths share a range, so each one's ids meet in one task, in order.
    ranges = paths.repartitionByRange("turns").sortWithinPartitions("turns", "id_group")
    encoded = ranges.mapInArrow(lambda batches: _shards(batches, shard_turns), from_arrow_schema(_ENCODED))
    encoded = space.keep(encoded, "shards")

    # Two rows for each shard, small enough for one task.
    spines = encoded.where("spine is not null").select("shard", "side", "spine")
    steps = F.transform("spine", lambda p: F.struct(p["a"], p["b"], p["words"]))
    spines = spines.repartition(1).sortWithinPartitions(steps).mapInArrow(_completed, from_arrow_schema(_COMPLETED))
    spines = space.keep(spines, "spines")

    heads = spines.select("shard", "side", F.col("path.conv_id").alias("conv_ids"))
    inner = encoded.where("spine is null").join(broadcast_if_small(heads), ["shard", "side"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.get("conv_ids", F.col("parent_depth"))))
    outer = spines.select(F.inline(F.filter("path", lambda node: node["first"])))
    return inner.select(_NODE.names).unionByName(outer.select(_NODE.names))
