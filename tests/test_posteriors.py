"""Path sums and model refits against the enumeration of all paths. Models and sentences are made up for the tests."""

import itertools
import math

import numpy as np
import pytest

from textloom.operators import hmm
from textloom.operators.hmm import HiddenMarkovModel
from textloom.operators.posteriors import (
    ObservedSentences,
    expected_counts,
    expected_moves,
    log_sum,
    moved,
    refit,
    state_confidence,
)

STATES = (2, 5, 9)
SENTENCES = {1: [0, 1, 1, 3], 2: [2], 3: [1, 0, 7], 4: [3, 3, 0, 2, 1], 5: [None, 1], 6: [0, 0, 1]}


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(4)
    start = {2: 0.5, 5: 0.3}
    moves = {(i, j): float(rng.random()) for i in STATES for j in STATES if (i, j) != (9, 2)}
    shown = {(s, x): float(rng.random()) for s in STATES for x in range(4) if (s, x) != (5, 3)}
    return start, moves | {(2, 9): 0.0}, shown


def frames(spark, tables):
    start, moves, shown = tables
    return (
        spark.createDataFrame(list(start.items()), "state int, prob double"),
        spark.createDataFrame([(*k, p) for k, p in moves.items()], "from_state int, to_state int, prob double"),
        spark.createDataFrame([(*k, p) for k, p in shown.items()], "state int, symbol int, prob double"),
    )


def observed(spark, sentences=SENTENCES):
    rows = [(i, 3 * t + i % 2, x) for i, symbols in sentences.items() for t, x in enumerate(symbols)]
    return spark.createDataFrame(rows + rows[::2], "seq_id bigint, position int, symbol int").repartition(3)


def weighted_paths(symbols, tables):
    start, moves, shown = tables
    found = {}
    for path in itertools.product(STATES, repeat=len(symbols)):
        p = start.get(path[0], 0) * math.prod(moves.get(m, 0) for m in zip(path, path[1:]))
        p *= math.prod(shown.get(v, 0) for v in zip(path, symbols))
        if p > 0:
            found[path] = p
    total = sum(found.values())
    return {path: p / total for path, p in found.items()}, total


def maximised(tables):
    """One round over all enumerated paths, and the log-likelihood before it."""
    start, moves, shown = tables
    begun, moved, visits, n, likelihood = {}, {}, {}, 0, 0.0
    for symbols in SENTENCES.values():
        paths, total = weighted_paths(symbols, tables)
        if not paths:
            continue
        n, likelihood = n + 1, likelihood + math.log(total)
        for path, p in paths.items():
            begun[path[0]] = begun.get(path[0], 0) + p
            for key in zip(path, path[1:]):
                moved[key] = moved.get(key, 0) + p
            for key in zip(path, symbols):
                visits[key] = visits.get(key, 0) + p

    def shares(old, counts):
        totals = {s: sum(v for k, v in counts.items() if k[0] == s) for s in STATES}
        return {k: counts.get(k, 0) / totals[k[0]] if totals[k[0]] else p for k, p in old.items()}

    return ({s: begun.get(s, 0) / n for s in start}, shares(moves, moved), shares(shown, visits)), likelihood


@pytest.mark.parametrize("chunk_positions", [1, 4, 1024])
def test_confidence_equals_enumeration(spark, tables, tmp_path, chunk_positions):
    sentences = ObservedSentences(observed(spark), str(tmp_path), chunk_positions)
    found = state_confidence(HiddenMarkovModel(*frames(spark, tables)), sentences).collect()
    assert len(found) == sum(map(len, SENTENCES.values()))
    for row in found:
        symbols = SENTENCES[row["seq_id"]]
        step = (row["position"] - row["seq_id"] % 2) // 3
        paths, _ = weighted_paths(symbols, tables)
        if not paths:
            assert row["state"] is None and row["confidence"] is None
            continue
        shares = {s: sum(p for path, p in paths.items() if path[step] == s) for s in STATES}
        assert row["confidence"] == pytest.approx(max(shares.values()), abs=1e-12)
        assert shares[row["state"]] == pytest.approx(row["confidence"], abs=1e-9)


@pytest.mark.parametrize("chunk_positions", [4, 1024])
def test_refit_equals_enumeration(spark, tables, tmp_path, chunk_positions):
    sentences = ObservedSentences(observed(spark), str(tmp_path), chunk_positions)
    model = refit(HiddenMarkovModel(*frames(spark, tables)), sentences, 3, str(tmp_path))
    want, likelihoods = tables, []
    for number in range(1, 4):
        want, likelihood = maximised(want)
        likelihoods.append(likelihood)
        counts = spark.read.parquet(f"{tmp_path}/round_{number:02d}/expected_counts")
        assert counts.where("part = 'sentences' and state = 1").first()["value"] == pytest.approx(likelihood)
    # The given probabilities do not sum to 1, so the first likelihood does not compare.
    assert likelihoods[1:] == sorted(likelihoods[1:])
    found = [{tuple(r)[:-1]: r["prob"] for r in t.collect()} for t in (model.start, model.transition, model.emission)]
    assert found[0] == pytest.approx({(s,): p for s, p in want[0].items()}, abs=1e-12)
    assert found[1] == pytest.approx(want[1], abs=1e-12)
    assert found[2] == pytest.approx(want[2], abs=1e-12)
    stored = spark.read.parquet(f"{tmp_path}/round_03/tag_emission")
    assert stored.columns == ["state", "symbol", "prob"] and stored.count() == len(want[2])


def test_late_evidence_is_not_lost_in_a_long_sentence(spark, tmp_path):
    # State 1 is far less likely at every step, but only it can show the last symbol.
    start = spark.createDataFrame([(0, 0.5), (1, 0.5)], "state int, prob double")
    moves = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0)], "from_state int, to_state int, prob double")
    shown = spark.createDataFrame([(0, 0, 0.9), (1, 0, 1e-9), (1, 1, 0.5)], "state int, symbol int, prob double")
    sentences = ObservedSentences(observed(spark, {1: [0] * 3000 + [1]}), str(tmp_path), 1000)
    model = HiddenMarkovModel(start, moves, shown)
    found = state_confidence(model, sentences).groupBy("state", "confidence").count().collect()
    assert [tuple(r) for r in found] == [(1, 1.0, 3001)]


def test_without_possible_sentences_the_model_stays(spark, tables, tmp_path):
    nothing = observed(spark, {1: [77], 2: [None, 1]})
    for name, table in (("unknown", nothing), ("empty", nothing.where("false"))):
        out = str(tmp_path / name)
        sentences = ObservedSentences(table, out)
        before = HiddenMarkovModel(*frames(spark, tables))
        assert expected_counts(before, sentences).where("part = 'emission' and value > 0").count() == 0
        after = refit(before, sentences, 1, out)
        for old, new in zip(frames(spark, tables), (after.start, after.transition, after.emission)):
            assert sorted(map(tuple, new.collect())) == sorted(map(tuple, old.collect()))


def test_rounds_read_gathered_sentences_and_never_deal_them_out_again(spark, tables, tmp_path):
    sentences = ObservedSentences(observed(spark), str(tmp_path))
    plan = sentences.chunks(HiddenMarkovModel(*frames(spark, tables)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_sums_of_far_apart_logs_stay_exact():
    rng = np.random.default_rng(8)
    ahead, onward = -rng.random((40, 3)) * np.repeat([[5.0], [2000.0]], 20, axis=0), rng.random((40, 3))
    onward[20:] -= ahead[20:]
    ahead[::7, 1] = -np.inf
    log_trans = np.log(rng.random((3, 3)))
    log_trans[0, 1] = -np.inf
    assert moved(ahead, log_trans) == pytest.approx(log_sum(ahead[:, :, None] + log_trans, axis=1), abs=1e-10)
    onward = np.minimum(onward, 600.0)
    want = np.exp(ahead[:, :, None] + log_trans + onward[:, None, :]).sum(axis=0)
    assert expected_moves(ahead, onward, log_trans) == pytest.approx(want, rel=1e-10)


@pytest.mark.parametrize("chunk_positions", [1, 1024])
def test_emissions_too_many_for_the_tasks_are_joined(spark, tables, tmp_path, monkeypatch, chunk_positions):
    sentences = ObservedSentences(observed(spark), str(tmp_path), chunk_positions)
    sent = HiddenMarkovModel(*frames(spark, tables))
    want = sorted(map(tuple, expected_counts(sent, sentences).where("value > 0").collect()))
    paths = sorted(map(str, sent.decode(observed(spark)).collect()))
    monkeypatch.setattr(hmm, "MAX_EMISSION_CELLS", 5)
    joined = HiddenMarkovModel(*frames(spark, tables))
    assert joined.emissions() is None
    found = sorted(map(tuple, expected_counts(joined, sentences).where("value > 0").collect()))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in want])
    assert sorted(map(str, joined.decode(observed(spark)).collect())) == paths
