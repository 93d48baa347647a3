"""Fingerprints of texts that share passages. All texts are made up for the tests."""

import numpy as np
import pytest

from textloom.llm.fingerprints import fingerprint, likeness, longer_phrases


def random_text(rng, n_words: int) -> str:
    return " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(1, 9)))) for _ in range(n_words))


def levels(text: str, n: int) -> list[np.ndarray]:
    names, rows = np.array([*map(ord, text)], dtype=np.uint64), np.array([0, len(text)])
    found = []
    for _ in range(n):
        names, rows = longer_phrases(names, rows)
        found.append(names)
    return found


def test_equal_passages_have_equal_phrases_at_any_offset():
    rng = np.random.default_rng(1)
    passage = random_text(rng, 400)
    for shift in range(1, 12):
        left = levels(random_text(rng, 5) + passage, 4)
        right = levels("x" * shift + passage + random_text(rng, 7), 4)
        for level, (a, b) in enumerate(zip(left, right), 1):
            # But for a few phrases at its ends, the passage is cut alike.
            assert len(np.intersect1d(a, b)) >= len(np.unique(levels(passage, level)[-1])) - 14


def test_phrases_shrink_to_one():
    for text in ("a", "ab", "aaaaaaa", "abababababab", random_text(np.random.default_rng(2), 300)):
        names, rows = np.array([*map(ord, text)], dtype=np.uint64), np.array([0, len(text)])
        while len(names) > 1:
            shorter, rows = longer_phrases(names, rows)
            assert len(shorter) < len(names)
            names = shorter


@pytest.fixture(scope="module")
def pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n_words in (3, 20, 100, 700, 5000):
        text, other = random_text(rng, n_words), random_text(rng, n_words)
        cut = len(text) // 4
        rows += [("equal", text, text), ("edited", text, text[:-cut] + other[:cut]), ("moved", text, text[cut:] + text[:cut]), ("other", text, other)]
    rows += [("equal", "", None), ("equal", None, None), ("equal", "é😀" * 9, "é😀" * 9), ("equal", "x" * 100_000, "x" * 100_000)]
    rows += [("other", None, "some text"), ("other", "word", random_text(rng, 3000))]
    df = spark.createDataFrame(rows, "kind string, a string, b string").repartition(3)
    return df.select("kind", fingerprint("a").alias("a"), fingerprint("b").alias("b")).withColumn("near", likeness("a", "b")).collect()


def test_likeness_follows_the_shared_part(pairs):
    near = {kind: [row["near"] for row in pairs if row["kind"] == kind] for kind in ("equal", "edited", "moved", "other")}
    assert set(near["equal"]) == {1.0}
    assert min(near["edited"]) > 0.35 and max(near["edited"]) < 0.9
    assert min(near["moved"][1:]) > 0.5
    assert max(near["other"]) < 0.1
    assert all(row["a"] == row["b"] for row in pairs if row["kind"] == "equal")


def test_missing_fingerprints_have_no_likeness(spark):
    df = spark.createDataFrame([(None, "1:")], "a string, b string")
    assert df.select(likeness("a", "b")).first()[0] is None
    assert df.where("false").select(fingerprint("a"), likeness("a", "b")).count() == 0
