"""Laws and cross-checks: idempotence, independent regex engine, Spark ML, repartitioning."""

import os

import numpy as np
import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import functions as F

from textloom.functions.text import TOKEN_PATTERN, distinct_tokens, tokenize
from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.plans import corpus, reviews
from textloom.plans.text import PreparedCorpus
from tests.frames import assert_same_rows

# Letters, digits, marks, punctuation and every white-space kind the tokenizer knows.
ALPHABET = st.sampled_from(list("aZé ﬁ7٣-.,'\t\n\r\x0b\x0c!ßΩ_"))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8))
def test_tokenizer_matches_independent_regex_engine(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: r["tokens"] for r in df.select("id", tokenize("t").alias("tokens")).collect()}
    for i, t in enumerate(texts):
        want = [m for m in regex.findall(TOKEN_PATTERN, t, flags=regex.V0) if len(m) >= 2]
        assert got[i] == want


def test_dedupe_is_idempotent(spark, sf001):
    reviews_df = spark.read.parquet(os.path.join(sf001, "labelled_reviews.parquet"))
    once = reviews_df.select("doc_id", distinct_tokens("tokens").alias("tokens"))
    twice = once.select("doc_id", distinct_tokens("tokens").alias("tokens"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_presence_prediction_ignores_repeated_tokens(spark, sf001):
    labelled = spark.read.parquet(os.path.join(sf001, "labelled_reviews.parquet"))
    new = spark.read.parquet(os.path.join(sf001, "new_reviews.parquet"))
    model = NaiveBayesModel.fit(labelled, binary=True)
    doubled = new.withColumn("tokens", F.concat("tokens", "tokens"))
    a = model.predict(new, dedupe=True).withColumnRenamed("predicted", "a")
    b = model.predict(doubled, dedupe=True).withColumnRenamed("predicted", "b")
    assert a.join(b, "doc_id").where("a <> b").count() == 0


def test_idf_matches_spark_ml(spark, sf001):
    pc = PreparedCorpus.from_folder(spark, sf001)
    terms = [r["term"] for r in pc.vocabulary().orderBy("term_index").collect()]
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf").transform(pc.tokens())
    ml_idf = IDF(inputCol="tf", outputCol="w").fit(counted).idf.toArray()
    ours = {r["term_index"]: r["idf"] for r in pc.idf().collect()}
    assert np.allclose([ours[i] for i in range(len(terms))], ml_idf, rtol=1e-12)


def test_log_likelihoods_match_spark_ml_theta(spark, sf001):
    labelled = spark.read.parquet(os.path.join(sf001, "labelled_reviews.parquet")).where("label IS NOT NULL")
    model = NaiveBayesModel.fit(labelled)
    vocab = [r["token"] for r in model.vocabulary().orderBy("token").collect()]
    counted = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features").transform(
        labelled.select(F.col("label").cast("double").alias("label"), F.filter(F.coalesce("tokens", F.array().cast("array<string>")), lambda t: t.isNotNull()).alias("tokens"))
    )
    theta = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(counted).theta.toArray()
    ours = {(r["label"], r["token"]): r["loglik"] for r in model.log_likelihoods().collect()}
    index = {t: i for i, t in enumerate(vocab)}
    for (label, token), value in ours.items():
        assert value == pytest.approx(theta[label, index[token]], rel=1e-9)


@pytest.mark.parametrize(
    "query", [corpus.top_institutions, corpus.papers_per_year, reviews.nb_class_word_counts, reviews.nb_predict]
)
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    base = query(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same_rows(query(spark, sf001), base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
