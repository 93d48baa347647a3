"""Streams: final results equal the batch results, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.plans import tagging
from textloom.streaming import jobs
from tests.frames import assert_same_rows, duck

STREAMS = [
    "papers_per_year_stream",
    "top_institutions_stream",
    "nb_counts_stream",
    "prepare_text_stream",
    "review_classification_stream",
    "predicted_class_per_day",
    "tag_decode_stream",
]


def _arrive(df, folder, parts, seed=7):
    """Write ``df`` into ``folder`` as ``parts`` files in random order, one call per part."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(F.rand(seed)), F.lit(parts)))
    for p in range(parts):
        yield lambda p=p: shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_papers_per_year_resumes_without_double_counting(spark, sf001, tmp_path):
    papers = spark.read.parquet(os.path.join(sf001, "papers.parquet"))
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    schema = papers.schema
    for write_part in _arrive(papers, src, 3):
        write_part()
        jobs.run_papers_per_year(spark.readStream.schema(schema).parquet(src), out, cp)
    want = duck(sf001).execute("SELECT year, count(*)::BIGINT AS num_papers FROM papers WHERE NOT (full_text IS NULL OR full_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND year IS NOT NULL GROUP BY 1").fetchdf()
    assert_same_rows(jobs.latest_snapshot(spark, out, jobs.YEAR_COUNTS_SCHEMA), want)


def test_classification_drops_resent_reviews_across_restarts(spark, sf001, tmp_path):
    new = spark.read.parquet(os.path.join(sf001, "new_reviews.parquet"))
    resent = new.limit(20)
    model = NaiveBayesModel.fit(spark.read.parquet(os.path.join(sf001, "labelled_reviews.parquet")))
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    for write_part in _arrive(new, src, 3):
        write_part()
        jobs.run_review_classification(spark.readStream.schema(new.schema).parquet(src), model, out, cp)
    resent.write.mode("append").parquet(src)
    jobs.run_review_classification(spark.readStream.schema(new.schema).parquet(src), model, out, cp)
    got = spark.read.parquet(out)
    assert got.count() == got.select("doc_id").distinct().count() == new.select("doc_id").distinct().count()
    batch = model.predict(new).withColumnRenamed("predicted", "want")
    assert got.join(batch, "doc_id").where("predicted <> want").count() == 0


COMPLETE_SENTENCES = """
WITH ends AS (SELECT seq_id, min(position) AS last FROM token_feed WHERE is_last AND position >= 0 GROUP BY 1),
held AS (SELECT DISTINCT seq_id, position, symbol, arrived_at, last FROM token_feed JOIN ends USING (seq_id) WHERE position BETWEEN 0 AND last)
SELECT seq_id, max(arrived_at) AS completed_at, list(symbol ORDER BY position) AS symbols
FROM held GROUP BY seq_id, last HAVING count(DISTINCT position) = last + 1
"""


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_feed_publishes_complete_sentences_once_across_restarts(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    feed = spark.read.parquet(os.path.join(data_dir, "token_feed.parquet"))
    model = tagging.model_from_folder(spark, data_dir)
    src, out, cp = (str(tmp_path / n) for n in ("src", "out", "cp"))
    for write_part in _arrive(feed, src, 3):
        write_part()
        jobs.run_feed_tagging(spark.readStream.schema(feed.schema).parquet(src), model, out, cp)
    feed.limit(50).write.mode("append").parquet(src)
    jobs.run_feed_tagging(spark.readStream.schema(feed.schema).parquet(src), model, out, cp)
    got = {r["seq_id"]: r for r in jobs.tagged_sentences(spark, out).collect()}
    assert spark.read.parquet(out).count() == len(got)

    want = duck(data_dir).execute(COMPLETE_SENTENCES).fetchall()
    assert {(i, r["completed_at"]) for i, r in got.items()} == {(i, at) for i, at, _ in want}
    steps = [(i, p, s) for i, _, symbols in want for p, s in enumerate(symbols)]
    decoded = model.decode(spark.createDataFrame(steps, jobs.STEPS_SCHEMA)).orderBy("seq_id", "position").collect()
    paths = {}
    for r in decoded:
        paths.setdefault(r["seq_id"], []).append(r)
    for i, path in paths.items():
        possible = path[0]["log_prob"] is not None
        assert got[i]["states"] == ([r["state"] for r in path] if possible else None)
        assert got[i]["log_prob"] == (pytest.approx(path[0]["log_prob"]) if possible else None)


def test_kept_steps_are_decoded_without_emission_columns(spark, sf001, tmp_path):
    steps = str(tmp_path / "steps")
    spark.createDataFrame([(1, 0, 2), (1, 1, None)], jobs.STEPS_SCHEMA).write.parquet(steps)
    decoded = jobs.decode_kept_steps(spark, jobs.model_from_folder(spark, sf001), steps)
    assert decoded.count() == 2
    assert "log_emit" not in decoded._jdf.queryExecution().executedPlan().toString()
