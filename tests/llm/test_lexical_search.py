"""Ranked search against its SQL statement and against a plain count. The texts are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from tests.frames import assert_same_rows, duck
from textloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def ranked(items, docs, k):
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    rows = []
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            m, score = 25 + 75 * sum(held.values()) * n_docs // n_terms, 0
            for term in terms(text):
                df = sum(term in c for c in counts.values())
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (10**9 * held[term] // (1000 * held[term] + 8 * m))
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = duck(data_dir).execute(lexical_search.best_documents_sql()).fetchdf()
    assert_same_rows(lexical_search.best_documents(spark, data_dir), want)


@pytest.mark.parametrize("block_queries", [1, 100])
def test_odd_rows(spark, monkeypatch, block_queries):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block_queries)
    docs = [(i, f"common term{i % 7} Été中文 " * (i % 3 + 1)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "?!"), (53, "rare" + " x" * 50_000), (54, "RARE-common"), (55, "rarecommon")]
    items = [(1, "rare, rare common"), (2, "TERM3 été中文"), (3, None), (4, "..."), (5, "unknown")]
    doc_rows = [(i, text, 0, "clash") for i, text in docs] + [(None, "rare", 0, "clash")]
    item_table = spark.createDataFrame([(i, text, 7) for i, text in items], "item_id bigint, text string, doc_id int")
    doc_table = spark.createDataFrame(doc_rows, "doc_id bigint, text string, score int, query string").repartition(3)
    found = lexical_search.search(item_table, doc_table, 5)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(items, docs, 5))
    assert lexical_search.search(item_table.where("false"), doc_table).count() == 0
    assert lexical_search.search(item_table, doc_table.where("false")).count() == 0
