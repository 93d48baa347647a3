"""Results follow their inputs, and awkward values survive."""

import pytest
from pyspark.sql import functions as F

from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.plans import tagging, text, topics
from textloom.sources import csv as csvio


def write_corpus(spark, folder, texts, mode="overwrite"):
    rows = [(i, 2000 + i, f"t{i}", None, body) for i, body in enumerate(texts)]
    schema = "source_id bigint, year int, title string, abstract string, full_text string"
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{folder}/papers.parquet")
    spark.createDataFrame([("cats", "cat")], "form string, lemma string").write.mode(mode).parquet(f"{folder}/lemmas.parquet")
    spark.createDataFrame([("the",)], "word string").write.mode(mode).parquet(f"{folder}/stop_words.parquet")


def test_text_and_topics_follow_replaced_papers(spark, tmp_path):
    folder = str(tmp_path)
    write_corpus(spark, folder, ["the cats sleep", "dogs bark"])
    assert {t for r in text.prepare_text(spark, folder).collect() for t in r["tokens"]} == {"cat", "sleep", "dogs", "bark"}
    assert topics.dominant_topic(spark, folder).count() == 2
    write_corpus(spark, folder, ["birds sing", "fish swim", "owls watch"])
    assert {r["term"] for r in text.top_vocabulary(spark, folder).collect()} == {"birds", "sing", "fish", "swim", "owls", "watch"}
    assert topics.dominant_topic(spark, folder).count() == 3


def test_paper_made_of_common_terms_has_an_even_mixture(spark, tmp_path):
    write_corpus(spark, str(tmp_path), ["common words", "common words rare", "common words other"])
    mixtures = {r["source_id"]: r["mixture"] for r in topics.doc_topic_distribution(spark, str(tmp_path)).collect()}
    assert mixtures[0] == pytest.approx([0.1] * 10)


@pytest.mark.parametrize("first", ["a\rb", "a\r\nb", "a\nb", "", 'say "x"', " edge ", "a,b"])
def test_exported_titles_survive(spark, tmp_path, first):
    titles = [first, "q", "a\rb", "", " x ", '"', None]
    rows = [(i, 2000, title, 1) for i, title in enumerate(titles)]
    table = spark.createDataFrame(rows, "source_id bigint, year int, title string, topic int").coalesce(1)
    back = topics.export_assignments(table, str(tmp_path / "out")).collect()
    assert sorted((r["title"] or "", r["topic"]) for r in back) == sorted((t or "", 1) for t in titles)
    assert len(back) == len(titles)


def test_very_long_review_gets_the_class_that_scores_higher(spark):
    train = [(i, ["a"] * (100 + (label == 1)) + ["b"] * 100, label) for i, label in enumerate([0, 1])]
    model = NaiveBayesModel.fit(spark.createDataFrame(train, "doc_id bigint, tokens array<string>, label int"))
    new = spark.range(1).select(F.lit(9).cast("bigint").alias("doc_id"), F.array_repeat(F.lit("a"), 2_000_000).alias("tokens"))
    scores = {r["label"]: r["score"] for r in model.scores(new).collect()}
    best = max(scores, key=scores.get)
    assert abs(scores[0] - scores[1]) > 1e-3
    assert model.predict(new).first()["predicted"] == best


def test_wide_position_range(spark, tmp_path):
    rows = [(1, 0, 5), (1, 2147483647, 5)]
    spark.createDataFrame(rows, "seq_id bigint, position int, symbol int").write.parquet(f"{tmp_path}/observations.parquet")
    spark.createDataFrame([(0, 5, 1.0)], "state int, symbol int, prob double").write.parquet(f"{tmp_path}/tag_emission.parquet")
    assert tagging.sentence_profile(spark, str(tmp_path)).first()["n_gaps"] == 2147483646


def test_long_digit_strings_stay_text(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,n\n123456789012345678901234567890,1\n7,2\n")
    read = csvio.read_csv_inferred(spark, str(tmp_path / "codes.csv"))
    assert dict(read.dtypes) == {"code": "string", "n": "bigint"}
