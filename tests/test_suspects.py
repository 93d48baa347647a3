"""Suspect labels against one model per left-out document; the reviews are made up."""

import math
import random
from collections import Counter

import pytest

from textloom.operators.suspects import suspect_labels

SCHEMA = "doc_id bigint, label int, tokens array<string>"


def judged(rows, doc_id, tokens):
    others = [(label, [t for t in words or [] if t]) for i, label, words in rows if i != doc_id and label is not None]
    vocabulary = {t for _, words in others for t in words}
    scores = {}
    for label in {label for label, _ in others}:
        counts = Counter(t for l, words in others if l == label for t in words)
        size = sum(counts.values()) + len(vocabulary)
        scores[label] = math.log(sum(l == label for l, _ in others) / len(others)) + sum(
            math.log((counts[t] + 1) / size) for t in tokens or [] if t in vocabulary
        )
    return scores


def test_each_review_is_judged_by_a_model_of_the_others(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    for i in range(80):
        label = rng.randrange(3)
        words = rng.choices([f"w{label}{n}" for n in range(6)] + [f"w{n}" for n in range(8)], k=rng.randint(0, 9))
        rows.append((i, label if rng.random() < 0.8 else rng.randrange(3), words + [f"only{i}"] * (i % 3)))
    rows += [rows[3], rows[3], rows[10], (200, 9, ["w01", None]), (201, 1, None), (202, None, ["w1"])]
    expected = {}
    for i, label, tokens in rows:
        scores = judged(rows, i, tokens) if label is not None else {}
        if scores:
            predicted = min(l for l, s in scores.items() if s >= max(scores.values()) - 1e-9)
            if predicted != label:
                expected[i] = (label, predicted, scores[predicted] - scores[label] if label in scores else None)
    found = suspect_labels(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path)).collect()
    assert len(found) == len(expected) > 5
    for row in found:
        label, predicted, margin = expected[row["doc_id"]]
        assert (row["label"], row["predicted"]) == (label, predicted)
        assert row["margin"] == (margin if margin is None else pytest.approx(margin, abs=1e-8))


@pytest.mark.parametrize("rows", [[], [(1, 0, ["a"])], [(1, 0, ["a"]), (1, 0, ["a"])]])
def test_nothing_to_compare_with(spark, tmp_path, rows):
    assert suspect_labels(spark.createDataFrame(rows, SCHEMA), str(tmp_path)).count() == 0
