"""Physical plans keep the properties the operators rely on at scale."""

import os

from textloom.operators import text as tx
from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.plans import reviews


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def physical(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_text_preparation_shuffles_the_text_once(spark, sf001):
    papers = spark.read.parquet(os.path.join(sf001, "papers.parquet"))
    lemmas = spark.read.parquet(os.path.join(sf001, "lemmas.parquet"))
    stops = spark.read.parquet(os.path.join(sf001, "stop_words.parquet"))
    prepared = tx.regroup(tx.prepared_rows(tx.corpus(papers), lemmas, stops))
    plan = physical(prepared)
    assert plan.count("hashpartitioning(source_id") == 1
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<source_id:bigint,full_text:string>" in plan
    assert "PushedFilters: [IsNotNull(full_text)]" in plan


def test_top_tokens_cut_each_label_before_the_shuffle(spark, sf001):
    plan = physical(reviews.nb_top_tokens_per_class(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scoring_broadcasts_a_small_model(spark, sf001):
    labelled = spark.read.parquet(os.path.join(sf001, "labelled_reviews.parquet"))
    new = spark.read.parquet(os.path.join(sf001, "new_reviews.parquet"))
    model = NaiveBayesModel.fit(labelled)
    plan = executed_plan(model.scores(new))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<doc_id:bigint,tokens:array<string>>" in physical(model.scores(new))


def test_catalog_names_every_plan_query():
    from textloom import catalog

    assert len(catalog.QUERIES) == len(catalog.BATCH) + len(catalog.STREAMS)
    assert all(callable(f) for f in catalog.QUERIES.values())


def test_large_side_tables_are_not_broadcast(spark):
    from textloom.operators.joins import broadcast_if_small, estimated_width

    wide = spark.range(5000).selectExpr("id", "repeat('x', 10) AS s")
    width = estimated_width(wide.schema)
    small = broadcast_if_small(wide, max_bytes=width * 5000)
    large = broadcast_if_small(wide, max_bytes=width * 4999)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()


def test_sentences_shuffle_raw_rows_once(spark, sf001):
    from textloom.plans import tagging

    model = tagging.model_from_folder(spark, sf001)
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    plan = physical(model.sentences(obs))
    assert plan.count("hashpartitioning(seq_id") == 1
    assert "BroadcastHashJoin" in plan
