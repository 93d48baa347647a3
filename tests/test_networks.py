"""Institution scores against the solution of their equations; all institutions are made up."""

import numpy as np
import pytest

from textloom.operators.networks import institution_scores
from textloom.plans import corpus


def solved(papers):
    names = sorted({name for group in papers for name in group})
    shared = np.array([[sum(a in g and b in g for g in papers) if a != b else 0 for b in names] for a in names], float)
    totals = shared.sum(axis=0)
    moves = np.where(totals > 0, shared / np.maximum(totals, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


@pytest.mark.parametrize(
    "papers", [[{"a", "b"}, {"a", "b", "c"}, {"c", "d"}, {"e"}, {"f"}, {"g", "h"}], [{"a"}, {"b"}], [{"a", "b"}]]
)
def test_scores_solve_their_equations(spark, tmp_path, papers):
    rows = [(i, name) for i, group in enumerate(papers) for name in group]
    rows += [(i, f" {name.upper()} ") for i, name in rows] + [(0, None), (1, "  ")]
    table = spark.createDataFrame(rows, "source_id bigint, institution string")
    found = {r["institution"]: r["score"] for r in institution_scores(table, str(tmp_path)).collect()}
    assert found == pytest.approx(solved(papers), rel=1e-7)


def test_no_institutions(spark, tmp_path):
    assert institution_scores(spark.createDataFrame([], "source_id bigint, institution string"), str(tmp_path)).count() == 0


def test_scores_of_all_institutions_sum_to_one(spark, odd):
    scores = [r["score"] for r in corpus.institution_ranking(spark, odd).collect()]
    assert min(scores) > 0 and sum(scores) == pytest.approx(1)
