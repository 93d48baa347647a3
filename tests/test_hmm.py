"""Viterbi decoding: hand-derived golden values, edge cases and brute force."""

import itertools
import math

import numpy as np
import pytest

from textloom.operators.hmm import HiddenMarkovModel, backtrace, viterbi

# The seven-state, five-symbol example model: start probabilities,
# transitions (row = from state) and the non-zero emissions per state.
START = [0.2767, 0.0006, 0.0031, 0.0453, 0.0449, 0.051, 0.2026]
TRANS = [
    [0.3777, 0.0110, 0.0009, 0.0084, 0.0584, 0.009, 0.0025],
    [0.0008, 0.0020, 0.7968, 0.0005, 0.0008, 0.1698, 0.0041],
    [0.0322, 0.0005, 0.0005, 0.0837, 0.0615, 0.0514, 0.2231],
    [0.0366, 0.0004, 0.0001, 0.0733, 0.4509, 0.0036, 0.0036],
    [0.0096, 0.0176, 0.0014, 0.0086, 0.1216, 0.0177, 0.0068],
    [0.0068, 0.0102, 0.1011, 0.1012, 0.0120, 0.0728, 0.0479],
    [0.1147, 0.0021, 0.0002, 0.2157, 0.4744, 0.0102, 0.0017],
]
EMIT = {
    0: {0: 0.000032, 3: 0.000048},
    1: {1: 0.308431},
    2: {1: 0.000028, 2: 0.000672, 4: 0.000028},
    3: {2: 0.000340},
    4: {1: 0.0002, 2: 0.0002223, 4: 0.002337},
    5: {2: 0.010446},
    6: {3: 0.506099},
}


def model(spark, start=START, trans=TRANS, emit=EMIT):
    n = len(start)
    return HiddenMarkovModel(
        spark.createDataFrame([(i, float(p)) for i, p in enumerate(start)], "state int, prob double"),
        spark.createDataFrame(
            [(i, j, float(trans[i][j])) for i in range(n) for j in range(n)], "from_state int, to_state int, prob double"
        ),
        spark.createDataFrame([(s, o, float(p)) for s, d in emit.items() for o, p in d.items()], "state int, symbol int, prob double"),
    )


def obs(spark, rows):
    return spark.createDataFrame(rows, "seq_id bigint, position int, symbol int")


def test_golden_path(spark):
    out = model(spark).decode(obs(spark, [(1, t, t) for t in range(5)])).orderBy("position").collect()
    assert [r["state"] for r in out] == [0, 1, 2, 6, 4]
    assert out[0]["log_prob"] == pytest.approx(-33.838867, abs=1e-6)
    assert math.exp(out[0]["log_prob"]) == pytest.approx(2.013571e-15, rel=1e-6)


def test_golden_trellis_cells(spark):
    cells = model(spark).trellis(obs(spark, [(1, t, t) for t in range(5)])).collect()
    got = {(r["position"], r["state"]): (math.exp(r["log_score"]), r["prev_state"]) for r in cells}
    assert got[(0, 0)][0] == pytest.approx(8.8544e-06, rel=1e-4) and got[(0, 0)][1] is None
    assert got[(3, 6)][0] == pytest.approx(1.8162e-12, rel=1e-4) and got[(3, 6)][1] == 2
    assert got[(4, 4)][0] == pytest.approx(2.0136e-15, rel=1e-4) and got[(4, 4)][1] == 6
    assert set(p for p, _ in got) == {0, 1, 2, 3, 4}
    assert len(got) == 1 + 3 + 4 + 2 + 2


def test_shuffled_rows_repeats_and_one_step(spark):
    rows = [(1, t, t) for t in reversed(range(5))] + [(1, 2, 2), (2, 7, 3)]
    out = {(r["seq_id"], r["position"]): r["state"] for r in model(spark).decode(obs(spark, rows)).collect()}
    assert [out[(1, t)] for t in range(5)] == [0, 1, 2, 6, 4]
    assert out[(2, 7)] == 6


def test_unknown_and_null_symbols_make_sentence_impossible(spark):
    m = model(spark)
    rows = [(1, 0, 0), (1, 1, 99), (2, 0, 0), (2, 1, None), (3, 0, 1)]
    summary = {r["seq_id"]: r for r in m.summary(obs(spark, rows)).collect()}
    assert summary[1]["log_prob"] is None and summary[1]["reason"] == "unknown_symbol" and summary[1]["dead_position"] == 1
    assert summary[2]["reason"] == "null_symbol" and summary[2]["dead_symbol"] is None
    assert summary[3]["final_state"] is not None and summary[3]["reason"] is None
    decoded = m.decode(obs(spark, rows)).where("seq_id = 1").collect()
    assert all(r["state"] is None and r["log_prob"] is None for r in decoded)


def test_zero_path_is_reported_at_first_dead_step(spark):
    stuck = model(spark, [1.0, 0.0], [[1.0, 0.0], [0.0, 1.0]], {0: {0: 1.0}, 1: {1: 1.0}})
    r = stuck.summary(obs(spark, [(4, 10, 0), (4, 11, 1), (4, 12, 0)])).collect()[0]
    assert r["final_state"] is None and r["log_prob"] is None
    assert (r["dead_position"], r["dead_symbol"], r["reason"]) == (11, 1, "zero_path")


def test_uniform_model_ties_go_to_lowest_state(spark):
    n = 3
    m = model(spark, [1 / n] * n, [[1 / n] * n for _ in range(n)], {s: {0: 0.5, 1: 0.5} for s in range(n)})
    out = m.decode(obs(spark, [(1, t, t % 2) for t in range(6)])).collect()
    assert {r["state"] for r in out} == {0}


def test_more_steps_than_states_and_last_state_start(spark):
    start = [0.0, 0.0, 1.0]
    trans = [[0.5, 0.5, 0.0], [0.0, 0.5, 0.5], [0.5, 0.0, 0.5]]
    emit = {0: {0: 0.9, 1: 0.1}, 1: {0: 0.2, 1: 0.8}, 2: {0: 0.5, 1: 0.5}}
    seq = [1, 1, 0, 0, 1, 0, 1, 1]
    out = model(spark, start, trans, emit).decode(obs(spark, [(5, t, s) for t, s in enumerate(seq)]))
    got = [r["state"] for r in out.orderBy("position").collect()]
    assert got == brute_force(start, trans, emit, seq)[0]


def brute_force(start, trans, emit, seq):
    n = len(start)
    best, best_path = -math.inf, None
    for path in itertools.product(range(n), repeat=len(seq)):
        p = start[path[0]] * emit[path[0]].get(seq[0], 0.0)
        for a, b, s in zip(path, path[1:], seq[1:]):
            p *= trans[a][b] * emit[b].get(s, 0.0)
        if p > 0 and (best_path is None or math.log(p) > best + 1e-12 * abs(best)):
            best, best_path = math.log(p), list(path)
    return best_path, best


@pytest.mark.parametrize("seed", range(5))
def test_kernel_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n, t_len = 3, 6
    start = list(rng.random(n))
    trans = [list(r) for r in rng.random((n, n))]
    emit = {s: {o: float(rng.random()) for o in range(3)} for s in range(n)}
    seq = list(rng.integers(0, 3, t_len))
    le = np.log(np.array([[emit[s][o] for s in range(n)] for o in seq]))
    score, back = viterbi(le, np.log(start), np.log(np.array(trans)))
    path, _, logp = backtrace(score, back)
    want_path, want = brute_force(start, trans, emit, seq)
    assert logp == pytest.approx(want, rel=1e-12)
    assert list(path) == want_path


def test_long_sentence_does_not_underflow(spark):
    seq = [(1, t, t % 5) for t in range(5000)]
    start = [0.5, 0.5]
    trans = [[0.5, 0.5], [0.5, 0.5]]
    emit = {0: {o: 0.2 for o in range(5)}, 1: {o: 0.1 for o in range(5)}}
    r = model(spark, start, trans, emit).summary(obs(spark, seq)).collect()[0]
    assert r["n_steps"] == 5000 and r["final_state"] == 0
    assert r["log_prob"] == pytest.approx(math.log(0.5) * 5000 + math.log(0.2) * 5000, rel=1e-9)


@pytest.mark.parametrize("seed", range(3))
def test_group_decoder_matches_single_sentence_decoder(seed):
    from textloom.operators.hmm import decode_group

    rng = np.random.default_rng(100 + seed)
    n = 4
    log_start = np.log(rng.random(n))
    trans = rng.random((n, n))
    trans[rng.random((n, n)) < 0.3] = 0.0
    with np.errstate(divide="ignore"):
        log_trans = np.log(trans)
    emits = []
    for length in rng.integers(1, 40, 60):
        e = rng.random((length, n))
        e[rng.random((length, n)) < 0.2] = 0.0
        with np.errstate(divide="ignore"):
            emits.append(np.log(e))
    for e, (score, back, path, final, best) in zip(emits, decode_group(emits, log_start, log_trans)):
        s1, b1 = viterbi(e, log_start, log_trans)
        p1, f1, best1 = backtrace(s1, b1)
        assert np.array_equal(score, s1) and np.array_equal(back, b1)
        assert (path is None) == (p1 is None)
        if p1 is not None:
            assert list(path) == list(p1) and final == f1 and best == best1


def random_model(spark, rng, n, n_symbols, long_steps, chunk, chain_group=1024):
    start = rng.random(n)
    start[0] = 0.0
    trans = rng.random((n, n))
    trans[rng.random((n, n)) < 0.25] = 0.0
    emit = {s: {o: float(rng.random()) for o in range(n_symbols) if rng.random() > 0.2} for s in range(n)}
    return HiddenMarkovModel(
        spark.createDataFrame([(i, float(p)) for i, p in enumerate(start)], "state int, prob double"),
        spark.createDataFrame([(i, j, float(trans[i][j])) for i in range(n) for j in range(n)], "from_state int, to_state int, prob double"),
        spark.createDataFrame([(s, o, p) for s, d in emit.items() for o, p in d.items()], "state int, symbol int, prob double"),
        long_sentence_steps=long_steps,
        chunk_positions=chunk,
        chain_group=chain_group,
    )


def test_chunked_decoding_equals_whole_sentence_decoding(spark):
    from tests.frames import assert_same_rows

    rng = np.random.default_rng(11)
    rows = []
    for sid, length in enumerate([3, 40, 75, 120, 9]):
        start = int(rng.integers(0, 3))
        for t in range(length):
            if rng.random() < 0.05:
                continue
            symbol = None if rng.random() < 0.01 else int(rng.integers(0, 6))
            rows.append((sid, start + t, symbol))
            if rng.random() < 0.05:
                rows.append((sid, start + t, symbol))
    rows.append((99, 0, 2))
    rows.extend((98, t, 500 if t == 37 else t % 6) for t in range(60))
    observations = obs(spark, rows)
    whole = random_model(spark, np.random.default_rng(5), 4, 6, 10_000, 1_000)
    for chain_group in (1024, 2):
        chunked = random_model(spark, np.random.default_rng(5), 4, 6, 30, 7, chain_group)
        for mode in ("trellis", "summary", "decode"):
            assert_same_rows(getattr(chunked, mode)(observations), getattr(whole, mode)(observations).toPandas())


def test_empty_model_makes_every_sentence_impossible(spark):
    model = HiddenMarkovModel(
        spark.createDataFrame([], "state int, prob double"),
        spark.createDataFrame([], "from_state int, to_state int, prob double"),
        spark.createDataFrame([], "state int, symbol int, prob double"),
    )
    rows = model.decode(spark.createDataFrame([(1, 0, 5), (1, 1, 6)], "seq_id bigint, position int, symbol int")).collect()
    assert [(r["state"], r["log_prob"]) for r in rows] == [(None, None)] * 2


def test_decoding_hands_results_on_in_small_parts():
    import pyarrow as pa

    from textloom.operators import hmm

    # Made-up sentences: many short ones, a long one and one above the limit.
    lengths = [3] * 40_000 + [6_000] + [hmm.DECODED_STEPS + 5, 2]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    positions = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
    emissions = pa.ListArray.from_arrays(pa.array(np.arange(ends[-1] + 1) * 2, pa.int32()), pa.array(np.full(2 * ends[-1], -0.5)))
    fields = [pa.array(positions, pa.int32()), pa.array(np.zeros(ends[-1]), pa.int32()), emissions]
    steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["position", "symbol", "log_emit"]))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(lengths))), steps], names=["seq_id", "steps"])
    even = np.log(np.full((2, 2), 0.5))
    found = list(hmm._kernel("paths", even[0], even, np.array([0, 1]))([batch]))
    assert max(part.num_rows for part in found) == hmm.DECODED_STEPS + 5 and len(found) >= 4
    table = pa.Table.from_batches(found)
    assert np.array_equal(table["seq_id"].to_numpy(), np.repeat(np.arange(len(lengths)), lengths))
    assert np.array_equal(table["position"].to_numpy(), positions) and set(table["state"].to_pylist()) == {0}


def test_decoding_deals_out_plain_steps(spark):
    """Emission vectors, many times larger than the steps, are looked up inside the tasks."""
    model = random_model(spark, np.random.default_rng(3), 4, 6, 10_000, 1_000)
    plan = model.decode(obs(spark, [(1, 0, 2), (1, 1, 99), (2, 0, None)]))._jdf.queryExecution().executedPlan().toString()
    assert "log_emit" not in plan and "Join" not in plan


def test_summaries_tell_why_sentences_die_without_emission_columns(spark):
    model = random_model(spark, np.random.default_rng(3), 4, 6, 10_000, 1_000)
    found = model.summary(obs(spark, [(1, 0, 99), (2, 0, None), (3, 0, -1)]))
    assert {r["seq_id"]: (r["dead_symbol"], r["reason"]) for r in found.collect()} == {
        1: (99, "unknown_symbol"), 2: (None, "null_symbol"), 3: (-1, "unknown_symbol")
    }
    assert "log_emit" not in found._jdf.queryExecution().executedPlan().toString()
