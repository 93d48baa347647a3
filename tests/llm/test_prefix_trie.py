"""The trie of conversation openings against a plain count of all prefixes.

The turns are made up for the tests.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from textloom.llm.prefix_trie import Minima, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, shard string, turns int"


def counted(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return {
        (c[0], len(p), members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p])
        + (hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),)
        for p, c in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 7, 1_000_000])
def test_equals_count_of_prefixes(spark, shard_turns):
    rng = np.random.default_rng(shard_turns)
    texts = ["yes", "no  thanks", "", "tell me more"]
    talks = {i: [("user", texts[k]) for k in rng.integers(0, 4, rng.integers(0, 6))] for i in range(-3, 150)}
    # Many conversations are the same, with ids far apart, and one is long.
    talks |= {i: [("user", "hello there"), ("assistant", "hi")] for i in range(200, 60_000, 999)}
    talks[70_000] = [("user", texts[k % 3]) for k in range(300)]
    rows = [(i, n, *said, "x", 1) for i, turns in talks.items() for n, said in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id bigint")
    found = prefix_trie(turns, ids, shard_turns).collect()
    if shard_turns == 1:
        assert len(found) > 300
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, counted(talks)))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "a b"), (1, 2, "user", "a b"), (2, 5, "", ""), (None, 1, "user", "lost")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    talks = {1: [("", ""), ("user", "a b"), ("user", "a b")], 2: [("", "")]}
    assert {tuple(r) for r in found.collect()} == counted(talks)
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie(empty).count() == 0


def test_minima_find_the_first_lower_and_the_least_value():
    values = np.random.default_rng(1).integers(0, 50, 203)
    values[-1] = -1
    minima = Minima(values)
    places = np.arange(202)
    expected = [next(q for q in range(p + 1, 203) if values[q] < values[p]) for p in places]
    assert minima.first_below(places, values[:-1]).tolist() == expected
    ends = np.minimum(places + places % 17 + 1, 203)
    assert minima.least(places, ends).tolist() == [values[a:b].min() for a, b in zip(places, ends)]
