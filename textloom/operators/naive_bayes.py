"""Multinomial and binary Naive Bayes over token arrays.

The model is two tables, never collected to the driver:

* ``classes(label, n_docs, log_prior, n_tokens, vocab_size, denominator)``:
  one row per label; ``log_prior = ln(n_docs / docs)`` (unsmoothed) and
  ``denominator = n_tokens + vocab_size``.
* ``counts(label, token, n)``: occurrences of each token in each class, only
  for pairs that occur.

The add-one smoothed log-likelihood is ``ln((n + 1) / denominator)``, natural
logarithm.  Tokens are array elements compared exactly; NULL elements are
skipped and a NULL array has no tokens.  Labels are keyed by value.

Training is one shuffle on ``(label, token)`` with partial aggregation, so a
very frequent token is combined on every partition before it crosses the
network.  Scoring joins token occurrences with the log-likelihood table,
broadcast when its size is within bound, and sums per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import distinct_tokens, non_null_tokens
from textloom.operators.dedupe import without_copies
from textloom.operators.joins import broadcast_if_small
from textloom.session import join_path

# Distance under which two class scores count as a tie, whatever their size.
TIE_TOLERANCE = 1e-8

# Scores are summed as decimals, so the order of the terms cannot change them.
SCORE_SUM = "decimal(38,15)"


def _tokens(tokens: Column | str, dedupe: bool) -> Column:
    return distinct_tokens(tokens) if dedupe else non_null_tokens(tokens)


class NaiveBayesModel:
    """A fitted Naive Bayes model held as two DataFrames."""

    def __init__(self, classes: DataFrame, counts: DataFrame):
        self.classes = classes
        self.counts = counts

    # -- training -----------------------------------------------------------------

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str = "label",
        tokens_col: str = "tokens",
        binary: bool = False,
        cache: bool = True,
    ) -> "NaiveBayesModel":
        """Train on rows with a non-NULL label; every row counts, copies included.

        With ``binary=True`` each document first keeps only the first
        occurrence of each token, so counts become document frequencies.
        """
        train = df.where(F.col(label_col).isNotNull()).select(
            F.col(label_col).alias("label"), _tokens(tokens_col, binary).alias("tokens")
        )
        counts = (
            train.select("label", F.explode("tokens").alias("token"))
            .groupBy("label", "token")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        if cache:
            counts = counts.cache()
        docs = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
        total = docs.agg(F.sum("n_docs").alias("all_docs"))
        n_tokens = counts.groupBy("label").agg(F.sum("n").alias("n_tokens"))
        vocab_size = counts.agg(F.count_distinct("token").cast("bigint").alias("vocab_size"))
        classes = (
            docs.join(n_tokens, "label", "left")
            .crossJoin(F.broadcast(total))
            .crossJoin(F.broadcast(vocab_size))
            .select(
                "label",
                "n_docs",
                F.log(F.col("n_docs") / F.col("all_docs")).alias("log_prior"),
                F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
                "vocab_size",
            )
            .withColumn("denominator", F.col("n_tokens") + F.col("vocab_size"))
        )
        if cache:
            classes = classes.cache()
        return cls(classes, counts)

    # -- model tables -------------------------------------------------------------

    def vocabulary(self) -> DataFrame:
        """``(token, n)``: every training token with its total occurrences."""
        return self.counts.groupBy("token").agg(F.sum("n").alias("n"))

    def log_likelihoods(self) -> DataFrame:
        """``(token, label, loglik)`` for every vocabulary token and every class.

        One shuffle on token gathers each token's per-class counts into a
        small map (at most one entry per class); the classes travel as one
        broadcast row and are expanded per token.
        """
        by_token = self.counts.groupBy("token").agg(
            F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_class")
        )
        per_class = by_token.crossJoin(self._class_list("label", "denominator")).select(
            "token", "by_class", F.explode("classes").alias("c")
        )
        return per_class.select(
            "token",
            F.col("c.label").alias("label"),
            F.log(
                (F.coalesce(F.try_element_at(F.col("by_class"), F.col("c.label")), F.lit(0)) + 1)
                / F.col("c.denominator")
            ).alias("loglik"),
        )

    def _class_list(self, *columns: str) -> DataFrame:
        """One broadcast row holding every class as an array."""
        return F.broadcast(self.classes.agg(F.collect_list(F.struct(*columns)).alias("classes")))

    # -- scoring ------------------------------------------------------------------

    def scores(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        tokens_col: str = "tokens",
        dedupe: bool = False,
        distinct_ids: bool = True,
    ) -> DataFrame:
        """``(doc_id, label, score)`` for every document and class.

        ``score = log_prior + sum of loglik over the document's known token
        occurrences``; unknown tokens add nothing, so a document without known
        tokens scores its prior.  With ``dedupe=True`` each token of a
        document counts once.  ``distinct_ids`` treats rows sharing an id as
        copies of one document.
        """
        d = docs.select(F.col(id_col).alias("doc_id"), _tokens(tokens_col, dedupe).alias("tokens"))
        if distinct_ids:
            d = without_copies(d, "doc_id")
        occurrences = (
            d.select("doc_id", F.explode("tokens").alias("token"))
            .groupBy("doc_id", "token")
            .agg(F.count(F.lit(1)).alias("k"))
        )
        loglik = broadcast_if_small(self.log_likelihoods())
        contributions = occurrences.join(loglik, "token").select(
            "doc_id", "label", (F.col("k") * F.col("loglik")).alias("value")
        )
        priors = (
            d.select("doc_id")
            .crossJoin(self._class_list("label", "log_prior"))
            .select("doc_id", F.explode("classes").alias("c"))
            .select("doc_id", F.col("c.label").alias("label"), F.col("c.log_prior").alias("value"))
        )
        return (
            priors.unionByName(contributions)
            .groupBy("doc_id", "label")
            .agg(F.sum(F.col("value").cast(SCORE_SUM)).cast("double").alias("score"))
            .withColumnRenamed("doc_id", id_col)
        )

    @staticmethod
    def best_class(scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """``(doc_id, predicted)``: the highest-scoring label, ties to the smallest.

        Scores within ``TIE_TOLERANCE`` of the best count as tied, so the
        rounding of single terms cannot decide a tie.
        Each document's group holds one entry per class.
        """
        per_doc = scores.groupBy(id_col).agg(F.collect_list(F.struct("label", "score")).alias("s"))
        best = F.array_max(F.transform("s", lambda x: x["score"]))
        predicted = F.array_min(
            F.transform(F.filter("s", lambda x: x["score"] >= best - TIE_TOLERANCE), lambda x: x["label"])
        )
        return per_doc.select(id_col, predicted.alias("predicted"))

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens", dedupe: bool = False
    ) -> DataFrame:
        return self.best_class(self.scores(docs, id_col, tokens_col, dedupe), id_col)

    # -- storage ------------------------------------------------------------------

    def save(self, path: str) -> "NaiveBayesModel":
        """Write both tables under ``path``; returns the model read back."""
        self.classes.write.mode("errorifexists").parquet(join_path(path, "classes"))
        self.counts.write.mode("errorifexists").parquet(join_path(path, "counts"))
        return NaiveBayesModel.load(self.classes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        return cls(spark.read.parquet(join_path(path, "classes")), spark.read.parquet(join_path(path, "counts")))

    def unpersist(self) -> None:
        self.classes.unpersist()
        self.counts.unpersist()
