"""Text preparation stages on a worked example."""

from textloom.operators import text as tx


def test_stages_on_example(spark):
    papers = spark.createDataFrame(
        [(1, "The graphs were x1, a CIFAR-10 (et al. 2019) graph."), (2, None), (3, "the and")],
        "source_id bigint, full_text string",
    )
    lemmas = spark.createDataFrame([("were", "be"), ("graphs", "graph"), ("graphs", "graphz")], "form string, lemma string")
    stops = spark.createDataFrame([("the",), ("be",), ("et",), ("al",), ("and",)], "word string")
    docs = tx.distinct_papers(papers)
    tokens = {r["source_id"]: r["tokens"] for r in tx.tokenized(docs).collect()}
    assert tokens[1] == ["The", "graphs", "were", "x1", "CIFAR-10", "et", "al", "2019", "graph"]
    assert tokens[2] == []
    rows = tx.lemmatize_rows(tx.token_rows(docs), tx.lexicon(lemmas))
    lem = {r["source_id"]: r["tokens"] for r in tx.regroup(rows).collect()}
    assert lem[1] == ["The", "graph", "be", "x1", "CIFAR-10", "et", "al", "2019", "graph"]
    rows = tx.normalize_rows(rows)
    norm = {r["source_id"]: r["tokens"] for r in tx.regroup(rows).collect()}
    assert norm[1] == ["The", "graph", "be", "x", "CIFAR", "et", "al", "graph"]
    rows = tx.remove_stopword_rows(rows, tx.stop_list(stops))
    final = {r["source_id"]: r["tokens"] for r in tx.regroup(rows).collect()}
    assert final == {1: ["graph", "x", "CIFAR", "graph"], 2: [], 3: []}


def test_repeated_paper_rows_are_one_paper(spark):
    papers = spark.createDataFrame([(1, "alpha beta"), (1, "alpha beta"), (2, "gamma")], "source_id bigint, full_text string")
    assert tx.distinct_papers(papers).count() == 2


def test_vocabulary_cut_keeps_ties_by_term(spark):
    from pyspark.sql import functions as F

    from textloom.operators.features import vocabulary

    # Counts: a=5, b=3, c=3, d=3, e=1; a cut of 3 keeps a, then b and c by term order.
    tokens = ["a"] * 5 + ["b", "c", "d"] * 3 + ["e"]
    rows = spark.createDataFrame([(1, t) for t in tokens], "source_id bigint, token string").repartition(4)
    got = [(r["term_index"], r["term"], r["n"]) for r in vocabulary(rows, 3).orderBy("term_index").collect()]
    assert got == [(0, "a", 5), (1, "b", 3), (2, "c", 3)]
    assert vocabulary(rows, 10).count() == 5
    assert vocabulary(rows.where(F.lit(False)), 10).count() == 0


def test_all_stages_at_once_equal_the_single_ones(spark, monkeypatch):
    papers = spark.createDataFrame(
        [(1, "The graphs were x1, a CIFAR-10 (et al. 2019) Graph. 10 Éa-b ΣΑΣ ªβ2 ﬁne"), (2, None), (3, "the and"), (4, "")],
        "source_id bigint, full_text string",
    )
    forms = [("were", "be"), ("graphs", "graph"), ("graphs", "graphz"), ("fine", None), (None, "x"), ("2019", "two thousand")]
    lemmas = spark.createDataFrame(forms, "form string, lemma string")
    stops = spark.createDataFrame([("The",), ("be",), (None,), ("al",), ("AND",), ("σας",)], "word string")
    docs = tx.distinct_papers(papers)
    whole = tx.prepared(docs, lemmas, stops)
    # Papers stay whole rows: no row per token, which would have to be sorted and gathered again.
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "collect_list" not in plan
    got = sorted(map(tuple, whole.collect()))
    assert got == sorted(map(tuple, tx.regroup(tx.prepared_rows(docs, lemmas, stops)).collect()))
    assert got[0][1][:3] == ["graph", "x", "CIFAR"] and got[1:] == [(2, []), (3, []), (4, [])]
    monkeypatch.setattr(tx, "MAX_DICTIONARY_WORDS", 3)
    assert sorted(map(tuple, tx.prepared(docs, lemmas, stops).collect())) == got


def test_texts_are_split_without_a_pattern_search(spark, monkeypatch):
    # White space and marks of many kinds around made-up words; only ASCII white space ends a token.
    marks = " \t\n\r\x0b\x0c\x1c\x1f\x85\u00a0\u2003\u2028-.'’²½Ⅷ٣"
    texts = [f"{a}ab{b}x{a}{b}c{a}Straße{b}" for a in marks for b in marks] + ["", " ", None, "a b", "\U0001d400\U0001d401 𝟘 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "source_id bigint, full_text string")
    lemmas = spark.createDataFrame([("ab", "abc")], "form string, lemma string")
    stops = spark.createDataFrame([("straße",)], "word string")
    monkeypatch.setattr(tx, "TEXTS_AT_ONCE", 7)
    whole = tx.prepared(docs, lemmas, stops)
    assert "regexp" not in whole._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, tx.regroup(tx.prepared_rows(docs, lemmas, stops)).collect()))
