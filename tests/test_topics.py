"""Topic queries: laws of the fitted model, dominant topics and CSV round trips."""

import math
import os

import pytest
from pyspark.sql import functions as F

from textloom.plans import topics
from textloom.sources import csv as csvio
from tests.frames import duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def corpus_size(data_dir):
    return duck(data_dir).execute("SELECT count(DISTINCT source_id) FROM papers WHERE full_text IS NOT NULL").fetchone()[0]


def test_describe_topics_laws(spark, data_dir):
    rows = topics.describe_topics(spark, data_dir).collect()
    vocab = topics.fitted(spark, data_dir).corpus.vocabulary().count()
    assert sorted(r["topic"] for r in rows) == list(range(10))
    for r in rows:
        idx, w = r["termIndices"], r["termWeights"]
        assert len(idx) == min(50, vocab) == len(set(idx))
        assert all(0 <= i < vocab for i in idx)
        assert all(0 < x <= 1 for x in w)
        assert all(a >= b for a, b in zip(w, w[1:]))


def test_topic_weights_sum_to_one_over_vocabulary(spark, data_dir):
    fc = topics.fitted(spark, data_dir)
    full = fc.model.describe(fc.corpus.vocabulary().count()).collect()
    for r in full:
        assert sum(r["termWeights"]) == pytest.approx(1.0, abs=1e-6)


def test_mixtures_are_distributions(spark, data_dir):
    mix = topics.doc_topic_distribution(spark, data_dir).collect()
    counts = topics.fitted(spark, data_dir).corpus.term_frequencies()
    with_terms = {r["source_id"] for r in counts.select("source_id").distinct().collect()}
    assert len(mix) == corpus_size(data_dir)
    for r in mix:
        assert len(r["mixture"]) == 10
        assert all(0 <= x <= 1 for x in r["mixture"])
        has_terms = r["source_id"] in with_terms
        assert sum(r["mixture"]) == pytest.approx(1.0 if has_terms else 0.0, abs=1e-6)


def test_dominant_topic_is_first_argmax(spark, data_dir):
    mix = {r["source_id"]: r["mixture"] for r in topics.doc_topic_distribution(spark, data_dir).collect()}
    dom = topics.dominant_topic(spark, data_dir).collect()
    assert len(dom) == len(mix)
    for r in dom:
        m = mix[r["source_id"]]
        assert r["topic"] == m.index(max(m)) + 1


def test_documents_per_topic_covers_all_topics(spark, data_dir):
    rows = topics.documents_per_topic(spark, data_dir).collect()
    assert sorted(r["topic"] for r in rows) == list(range(1, 11))
    assert sum(r["num_papers"] for r in rows) == corpus_size(data_dir)


def test_topics_per_year_sums_to_year_counts(spark, data_dir):
    got = topics.topics_per_year(spark, data_dir).groupBy("year").agg(F.sum("num_papers").alias("n")).collect()
    want = dict(duck(data_dir).execute(
        "SELECT year, count(DISTINCT source_id) FROM papers WHERE full_text IS NOT NULL AND year IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert {r["year"]: r["n"] for r in got} == want


def test_approx_distinct_topics_is_exact_for_few_topics(spark, data_dir):
    exact = topics.dominant_topic(spark, data_dir).select("topic").distinct().count()
    est = topics.approx_distinct_dominant_topics(spark, data_dir).collect()[0]["n_topics"]
    assert round(est) == exact


def test_top_words_laws(spark, data_dir):
    rows = topics.topic_top_words(spark, data_dir).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
        assert len(r["word"]) != 1
    assert set(by_topic) <= set(range(1, 11))
    for ranked in by_topic.values():
        ranked.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) <= 20
        assert all(a["weight"] >= b["weight"] for a, b in zip(ranked, ranked[1:]))


def test_tf_weighting_laws(spark, data_dir):
    rows = topics.topic_terms_tf_weighting(spark, data_dir).collect()
    assert sorted(r["topic"] for r in rows) == list(range(10))
    for r in rows:
        assert len(set(r["termIndices"])) == len(r["termIndices"])
        assert all(a >= b for a, b in zip(r["termWeights"], r["termWeights"][1:]))


def test_assignments_export_round_trip_and_refusal(spark, data_dir, tmp_path):
    back = topics.topic_assignments_export(spark, data_dir)
    corpus = duck(data_dir).execute(
        "SELECT DISTINCT ON (source_id) year, title FROM papers WHERE full_text IS NOT NULL"
    ).fetchall()
    got = [(r["year"], r["title"]) for r in back.collect()]
    key = lambda t: (t[0] is None, t[0] or 0, t[1] is None, t[1] or "")
    assert sorted(got, key=key) == sorted(corpus, key=key)
    assert all(1 <= r["topic"] <= 10 for r in back.collect())
    path = str(tmp_path / "assignments")
    dom = topics.dominant_topic(spark, data_dir)
    csvio.write_assignments_csv(dom, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        csvio.write_assignments_csv(dom, path)
    assert sorted(os.listdir(path)) == before


def test_topic_terms_export_round_trip(spark, data_dir):
    back = {r["topic"]: r for r in topics.topic_terms_export(spark, data_dir).collect()}
    want = {r["topic"]: r for r in topics.describe_topics(spark, data_dir).collect()}
    assert set(back) == set(want) == set(range(10))
    for t, r in want.items():
        assert back[t]["termIndices"] == r["termIndices"]
        assert back[t]["termWeights"] == r["termWeights"]


def test_topic_model_job_writes_outputs(spark, data_dir):
    got = topics.topic_model_job(spark, data_dir)
    assert got.count() == corpus_size(data_dir) == got.select("source_id").distinct().count()
    assert got.where("topic < 1 OR topic > 10").count() == 0


def test_topic_count_search_reports_every_count(spark, data_dir):
    rows = topics.topic_count_search(spark, data_dir).collect()
    assert [r["k"] for r in rows] == list(topics.SEARCH_TOPIC_COUNTS)
    assert all(math.isfinite(r["train_log_perplexity"]) for r in rows)


def test_stored_idf_weights_equal_the_table_form(spark, data_dir):
    from tests.frames import assert_same_rows

    fc = topics.fitted(spark, data_dir)
    assert_same_rows(fc.model.idf_weights(), fc.corpus.idf().toPandas())


def test_text_and_topic_queries_share_the_kept_token_table(spark, sf001):
    from textloom.plans import text

    kept = set(text.prepare_text(spark, sf001).inputFiles())
    assert kept and kept == set(text.prepare_text(spark, sf001).inputFiles())
    assert set(topics.fitted(spark, sf001).docs.inputFiles()) == kept


def test_stored_model_gives_the_same_mixtures(spark, sf001):
    fc = topics.fitted(spark, sf001)
    loaded = topics.TopicModel.load(spark, f"{fc.stored_at}/model")
    before = {r["source_id"]: r["mixture"] for r in fc.mixtures().collect()}
    after = {r["source_id"]: r["mixture"] for r in loaded.transform(fc.docs).collect()}
    assert before.keys() == after.keys()
    assert all(after[i] == pytest.approx(before[i], abs=1e-3) for i in before)


def test_every_abstract_gets_a_topic(spark, data_dir):
    rows = topics.stored_topic_model_job(spark, data_dir).collect()
    ids = duck(data_dir).execute("SELECT DISTINCT source_id FROM papers WHERE abstract IS NOT NULL").fetchall()
    assert sorted(r["source_id"] for r in rows) == sorted(i for (i,) in ids)
    for r in rows:
        if r["topic"] is None:
            assert sum(r["mixture"]) == 0
        else:
            assert sum(r["mixture"]) == pytest.approx(1, abs=1e-6)
            assert r["topic"] == r["mixture"].index(max(r["mixture"])) + 1


def test_coherence_by_hand(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["a"],), (["b", "c"],), ([],)], "tokens array<string>")
    words = [(3, 1, ["a", "b", "c"]), (3, 2, ["a"]), (3, 3, [])]
    given = spark.createDataFrame(words, "n_topics int, topic int, words array<string>")
    got = {r["topic"]: r["coherence"] for r in topics.coherence(given, docs).collect()}
    # D(a) = D(b) = 2; a and b share one document, a and c none, b and c one.
    assert got[1] == pytest.approx((math.log(2 / 2) + math.log(1 / 2) + math.log(2 / 2)) / 3)
    assert got[2] is None and got[3] is None


def test_coherence_has_a_row_per_topic(spark, sf0001):
    rows = topics.topic_coherence(spark, sf0001).collect()
    assert sorted((r["n_topics"], r["topic"]) for r in rows) == [(k, t) for k in (5, 10, 15) for t in range(1, k + 1)]
    assert all(r["coherence"] is None or r["coherence"] <= math.log(2) + 1e-12 for r in rows)


def test_fit_quality_equals_the_separate_figures(spark):
    from textloom.operators.topics import TopicModel

    docs = spark.createDataFrame([(n, ["a", "b", "c", "d"][n % 3 :] * (n % 4)) for n in range(40)], "source_id bigint, tokens array<string>")
    terms = spark.createDataFrame(list(enumerate("abcd")), "term_index int, term string")
    for weighting in ("tfidf", "tf"):
        model = TopicModel.fit(docs, terms, k=2, max_iter=3, subsampling_rate=1.0, weighting=weighting)
        features = model.features(docs)
        want = model.lda.logLikelihood(features), model.lda.logPerplexity(features)
        assert model.fit_quality(docs) == pytest.approx(want, rel=1e-9)


def test_counting_papers_per_topic_infers_no_topic_again(spark, sf0001):
    counts = topics.documents_per_topic(spark, sf0001)
    assert "UDF(" not in counts._jdf.queryExecution().executedPlan().toString()
    papers = topics.fitted(spark, sf0001).docs.count()
    assert counts.count() == 10 and counts.agg({"num_papers": "sum"}).first()[0] == papers


def test_coherence_reads_the_documents_once_for_all_topics(spark):
    texts = [[w for i, w in enumerate("abcdef") if n >> i & 1] * 2 for n in range(1, 60)]
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").repartition(3)
    words = [(2, 1, ["a", "b", "f"]), (2, 2, ["f", "b", "a"]), (3, 1, ["e", "a", "c", "d"])]
    got = topics.coherence(spark.createDataFrame(words, "n_topics int, topic int, words array<string>"), docs)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    found = {(r["n_topics"], r["topic"]): r["coherence"] for r in got.collect()}
    for k, topic, top in words:
        pairs = [(u, v) for i, u in enumerate(top) for v in top[i + 1 :]]
        scores = [math.log((sum(u in t and v in t for t in texts) + 1) / sum(u in t for t in texts)) for u, v in pairs]
        assert found[k, topic] == pytest.approx(sum(scores) / len(scores))


def test_a_model_on_raw_counts_is_stored_without_a_row_per_term(spark, sf0001, monkeypatch):
    from tests.frames import assert_same_rows
    from textloom.plans.text import PreparedCorpus

    topics.release_models()
    with monkeypatch.context() as patched:
        patched.delattr(PreparedCorpus, "term_frequencies")
        fc = topics.fitted(spark, sf0001, weighting="tf")
    assert_same_rows(spark.read.parquet(f"{fc.stored_at}/idf_weights"), fc.corpus.idf().toPandas())


def test_topic_models_of_a_corpus_share_its_term_counts(spark, sf0001):
    fc = topics.fitted(spark, sf0001)
    counted = fc.corpus.counted()
    assert counted is topics.fitted(spark, sf0001, k=5).corpus.counted() and counted.is_cached
    assert sorted(fc.model.features(counted).collect()) == sorted(fc.model.features(fc.docs).collect())
