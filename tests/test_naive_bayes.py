"""Naive Bayes on a hand-checked example and its edge cases."""

import math

import pytest

from textloom.operators.naive_bayes import NaiveBayesModel

# A standard worked example: five training reviews (label 0 negative, 1 positive) and three test reviews.
TRAIN = [
    (0, "just plain boring", 0),
    (1, "entirely predictable and lacks energy", 0),
    (2, "no surprises and very few lengths", 0),
    (3, "very powerful", 1),
    (4, "the most fun film of the summer", 1),
]
TEST = [
    (10, "predictable with no fun"),
    (11, "powerful messages and exciting film"),
    (12, "the best movie currently"),
]


def frame(spark, rows, label=True):
    if label:
        return spark.createDataFrame([(i, t.split(), c) for i, t, c in rows], "doc_id bigint, tokens array<string>, label int")
    return spark.createDataFrame([(i, t.split() if t is not None else None) for i, t in rows], "doc_id bigint, tokens array<string>")


def scores(model, docs):
    return {(r["doc_id"], r["label"]): r["score"] for r in model.scores(docs).collect()}


def test_multinomial_scores_and_predictions(spark):
    model = NaiveBayesModel.fit(frame(spark, TRAIN))
    classes = {r["label"]: r for r in model.classes.collect()}
    assert classes[0]["vocab_size"] == 20 and classes[0]["denominator"] == 34 and classes[1]["denominator"] == 29
    assert math.exp(classes[0]["log_prior"]) == pytest.approx(3 / 5)
    s = scores(model, frame(spark, TEST, label=False))
    assert s[(10, 0)] == pytest.approx(math.log(3 / 5 * 4 / 34**3))
    assert s[(10, 1)] == pytest.approx(math.log(2 / 5 * 2 / 29**3))
    assert s[(11, 1)] == pytest.approx(math.log(2 / 5 * 4 / 29**3))
    assert s[(12, 0)] == pytest.approx(-4.037186, abs=1e-6)
    assert s[(12, 1)] == pytest.approx(-3.184974, abs=1e-6)
    pred = {r["doc_id"]: r["predicted"] for r in model.predict(frame(spark, TEST, label=False)).collect()}
    assert pred == {10: 0, 11: 1, 12: 1}


def test_binary_training_drops_repeats(spark):
    model = NaiveBayesModel.fit(frame(spark, TRAIN), binary=True)
    classes = {r["label"]: r["denominator"] for r in model.classes.collect()}
    assert classes == {0: 34, 1: 28}
    s = scores(model, frame(spark, TEST, label=False))
    assert s[(10, 1)] == pytest.approx(-10.219757, abs=1e-6)
    assert s[(11, 1)] == pytest.approx(-9.526610, abs=1e-6)
    assert s[(12, 1)] == pytest.approx(-3.555348, abs=1e-6)


def test_label_order_and_values_do_not_matter(spark):
    relabelled = [(i, t, 2 * c) for i, t, c in reversed(TRAIN)]
    model = NaiveBayesModel.fit(frame(spark, relabelled))
    s = scores(model, frame(spark, TEST, label=False))
    assert s[(12, 0)] == pytest.approx(-4.037186, abs=1e-6)
    assert s[(12, 2)] == pytest.approx(-3.184974, abs=1e-6)


def test_empty_null_and_unknown_documents_score_priors(spark):
    model = NaiveBayesModel.fit(frame(spark, TRAIN))
    docs = spark.createDataFrame([(20, []), (21, None), (22, ["zzz", None])], "doc_id bigint, tokens array<string>")
    s = scores(model, docs)
    for d in (20, 21, 22):
        assert s[(d, 0)] == pytest.approx(math.log(3 / 5))
        assert s[(d, 1)] == pytest.approx(math.log(2 / 5))
    pred = {r["doc_id"]: r["predicted"] for r in model.predict(docs).collect()}
    assert pred == {20: 0, 21: 0, 22: 0}


def test_tie_goes_to_smallest_label(spark):
    model = NaiveBayesModel.fit(frame(spark, [(0, "a", 0), (1, "b", 1)]))
    pred = model.predict(frame(spark, [(5, "a b"), (6, "b a")], label=False)).collect()
    assert {r["doc_id"]: r["predicted"] for r in pred} == {5: 0, 6: 0}


def test_binary_scoring_counts_repeats_unless_deduplicated(spark):
    model = NaiveBayesModel.fit(frame(spark, TRAIN), binary=True)
    doc = frame(spark, [(7, "fun fun fun no")], label=False)
    assert model.predict(doc).collect()[0]["predicted"] == 1
    assert model.predict(doc, dedupe=True).collect()[0]["predicted"] == 0


def test_null_labels_are_ignored_and_copies_count(spark):
    rows = TRAIN + [(4, "the most fun film of the summer", 1)]
    df = frame(spark, rows).unionByName(
        spark.createDataFrame([(9, ["boring"], None)], "doc_id bigint, tokens array<string>, label int")
    )
    classes = {r["label"]: r["n_docs"] for r in NaiveBayesModel.fit(df).classes.collect()}
    assert classes == {0: 3, 1: 3}


def test_log_likelihoods_sum_to_one_per_class(spark):
    model = NaiveBayesModel.fit(frame(spark, TRAIN))
    totals = {}
    for r in model.log_likelihoods().collect():
        totals[r["label"]] = totals.get(r["label"], 0.0) + math.exp(r["loglik"])
    assert totals == pytest.approx({0: 1.0, 1: 1.0})
