"""Similarity join and factorisation against plain matrices. The weights are made up for the tests."""

import numpy as np
import pytest

from textloom.operators.factorisation import factorised, non_negative

SCHEMA = "source_id bigint, term_index int, tfidf double"


def corpus(rng, groups=6, size=25, n_terms=30):
    """Documents of groups with their own terms, and one light term that all documents have."""
    weights = np.zeros((groups * size, groups * n_terms + 1))
    for doc in range(len(weights)):
        terms = rng.choice(n_terms, 12, replace=False) + doc // size * n_terms
        weights[doc, terms] = rng.random(12) + 0.1
    weights[:, -1] = 0.01
    return weights


def table(spark, weights, factor=10):
    rows = [(int(d) * factor, int(t), float(weights[d, t])) for d, t in zip(*np.nonzero(weights))]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def nearest(weights, factor=10, k=10):
    units = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    similar = units @ units.T
    np.fill_diagonal(similar, -1)
    order = np.lexsort((np.broadcast_to(np.arange(len(units)), similar.shape), -similar.round(10)), axis=1)[:, :k]
    return {(a * factor, rank): (b * factor, similar[a, b]) for a in range(len(units)) for rank, b in enumerate(order[a].tolist(), 1)}


def test_factorisation_is_settled_and_finds_groups(spark, tmp_path):
    weights = corpus(np.random.default_rng(2), groups=4)
    found = factorised(table(spark, weights), str(tmp_path), k=4).toPandas()
    w, h = np.zeros((len(weights), 4)), np.zeros((4, weights.shape[1]))
    papers, terms = found[found.side == "paper"], found[found.side == "term"]
    w[papers.id // 10, papers.topic - 1] = papers.weight
    h[terms.topic - 1, terms.id] = terms.weight
    assert (found.weight > 0).all() and np.allclose(h.sum(axis=1), 1, atol=1e-6)
    whole, error = (weights**2).sum(), ((weights - w @ h) ** 2).sum()
    for best in (w @ non_negative(w.T @ w, weights.T @ w).T, non_negative(h @ h.T, weights @ h.T) @ h):
        assert error - ((weights - best) ** 2).sum() <= 1e-3 * whole
    assert error <= whole - np.linalg.svd(weights, compute_uv=False)[0] ** 2
    # Documents of one group have the same main topic.
    assert [len(set(part)) for part in w.argmax(axis=1).reshape(4, -1)] == [1] * 4


def test_factorisation_of_small_tables(spark, tmp_path):
    found = factorised(spark.createDataFrame([(1, 0, 2.0), (2, 1, 1.0)], SCHEMA), str(tmp_path / "few"))
    assert found.where("side = 'paper'").count() == 2
    assert factorised(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0
