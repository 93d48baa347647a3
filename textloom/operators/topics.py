"""Topic models: LDA over prepared paper tokens.

Features are built by Spark ML in the JVM: a ``CountVectorizerModel`` over a
fixed vocabulary (term ``i`` of the vocabulary is vector index ``i``), then
optionally ``IDF`` (``ln((D + 1) / (df + 1))``, D counting every document,
empty ones included), then ``LDA`` with the online variational optimizer.

The vocabulary is capped (50,000 terms by default) and is the only table the
driver holds; the LDA model itself is a k x V matrix on the driver, as in
Spark ML.  Documents are sorted by id inside their partitions so that the
optimizer's per-partition sampling sees a stable row order.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import IDF, CountVectorizerModel, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.session import join_path
from textloom.sources.tables import path_exists

DEFAULT_TOPICS = 10
DEFAULT_SEED = 123
DEFAULT_ITERATIONS = 20
DEFAULT_SUBSAMPLING = 0.05


def term_counter(vocabulary: DataFrame) -> CountVectorizerModel:
    """Counts the terms of ``vocabulary(term_index, term)`` in token arrays."""
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf")


def counted_terms(docs: DataFrame, counter: CountVectorizerModel) -> DataFrame:
    """``(source_id, tf)``: the term counts of ``docs(source_id, tokens)`` as vectors."""
    return counter.transform(docs.select("source_id", "tokens")).select("source_id", "tf")


def fitted_idf(counted: DataFrame) -> IDFModel:
    """The inverse document frequencies of the terms in ``counted(source_id, tf)``."""
    return IDF(inputCol="tf", outputCol="tfidf").fit(counted)


def idf_table(spark: SparkSession, idf: IDFModel) -> DataFrame:
    """``(term_index, df, idf)``: one row per vocabulary term."""
    rows = [(i, int(d), float(w)) for i, (d, w) in enumerate(zip(idf.docFreq, idf.idf.toArray()))]
    return spark.createDataFrame(rows, "term_index int, df bigint, idf double")


class TopicModel:
    """A fitted topic model with the vocabulary and feature stages it needs."""

    def __init__(self, vocabulary: DataFrame, counter: CountVectorizerModel, idf: IDFModel | None, lda: LocalLDAModel):
        self.vocabulary = vocabulary
        self.counter = counter
        self.idf = idf
        self.lda = lda

    @property
    def weighting(self) -> str:
        return "tfidf" if self.idf is not None else "tf"

    @property
    def k(self) -> int:
        return self.lda.getK()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame,
        k: int = DEFAULT_TOPICS,
        seed: int = DEFAULT_SEED,
        max_iter: int = DEFAULT_ITERATIONS,
        subsampling_rate: float = DEFAULT_SUBSAMPLING,
        weighting: str = "tfidf",
    ) -> "TopicModel":
        """Fit on ``docs(source_id, tokens)`` with ``vocabulary(term_index, term)``.

        ``weighting`` is ``'tfidf'`` (counts times IDF) or ``'tf'`` (raw counts).
        Here and below, documents that ``counted_terms`` has counted with this
        vocabulary may be given instead, so several fits count them once.
        """
        if weighting not in ("tfidf", "tf"):
            raise ValueError("weighting must be 'tfidf' or 'tf'")
        model = cls(vocabulary, term_counter(vocabulary), None, None)
        if weighting == "tfidf":
            model.idf = fitted_idf(model._counted(docs))
        features = model.features(docs).sortWithinPartitions("source_id")
        lda = LDA(
            k=k,
            seed=seed,
            maxIter=max_iter,
            subsamplingRate=subsampling_rate,
            optimizer="online",
            featuresCol="features",
        )
        # LDA persists its own vector input for the iterations when the
        # DataFrame is not cached.
        model.lda = lda.fit(features)
        return model

    def _counted(self, docs: DataFrame) -> DataFrame:
        return docs.select("source_id", "tf") if "tf" in docs.columns else counted_terms(docs, self.counter)

    def features(self, docs: DataFrame) -> DataFrame:
        """``(source_id, features)`` vectors for ``docs(source_id, tokens)``."""
        counted = self._counted(docs)
        if self.idf is None:
            return counted.select("source_id", F.col("tf").alias("features"))
        return self.idf.transform(counted).select("source_id", F.col("tfidf").alias("features"))

    def fit_quality(self, docs: DataFrame) -> tuple[float, float]:
        """Log likelihood bound of ``docs`` and their log perplexity, which is that bound per unit of weight.

        The topics of every document are inferred once for both.
        """
        features = self.features(docs).persist()
        try:
            likelihood = float(self.lda.logLikelihood(features))
            total = features.agg(Summarizer.sum(F.col("features")).alias("weights")).first()["weights"]
            weight = float(total.toArray().sum()) if total is not None else 0.0
            return likelihood, -likelihood / weight if weight else float("nan")
        finally:
            features.unpersist()

    def idf_weights(self) -> DataFrame:
        """``(term_index, df, idf)`` of the fitted IDF stage (one row per vocabulary term)."""
        if self.idf is None:
            raise ValueError("the model was fitted on raw counts and has no IDF stage")
        return idf_table(self.vocabulary.sparkSession, self.idf)

    def transform(self, docs: DataFrame) -> DataFrame:
        """``(source_id, mixture)``: each document's weights over the k topics.

        A document whose terms all have weight 0, because every document has
        them, says nothing about its topics and gets the same share of each.
        Without any vocabulary term the mixture is all zeros.
        """
        spread = F.array_repeat(F.lit(1.0 / self.k), self.k)
        counted = self._counted(docs)
        features = F.col("tf") if self.idf is None else F.col("tfidf")
        weighted = counted if self.idf is None else self.idf.transform(counted)
        dist = self.lda.transform(weighted.select("source_id", "tf", features.alias("features")))
        mixture = vector_to_array("topicDistribution")
        has_terms = F.exists(vector_to_array(F.col("tf")), lambda n: n > 0)
        unknown = ~F.exists(mixture, lambda share: share > 0) & has_terms
        return dist.select("source_id", F.when(unknown, spread).otherwise(mixture).alias("mixture"))

    def describe(self, max_terms: int = 50) -> DataFrame:
        """``(topic, termIndices, termWeights)``: heaviest terms per topic, 0-based topics."""
        return self.lda.describeTopics(max_terms).select(
            F.col("topic").cast("int").alias("topic"),
            F.col("termIndices").cast("array<int>").alias("termIndices"),
            F.col("termWeights").cast("array<double>").alias("termWeights"),
        )

    def top_words(self, n: int = 20, max_terms: int = 50, skip_words: tuple[str, ...] = ()) -> DataFrame:
        """``(topic, rank, word, weight)``: per topic the first ``n`` of its
        ``max_terms`` heaviest words that are longer than one character and not
        in ``skip_words`` (case-sensitive); topics and ranks are 1-based."""
        terms = self.describe(max_terms).select(
            "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t")
        )
        vocab = F.broadcast(self.vocabulary.select(F.col("term_index").alias("idx"), F.col("term").alias("word")))
        words = terms.join(vocab, F.col("t.termIndices") == F.col("idx")).where(F.length("word") != 1)
        if skip_words:
            words = words.where(~F.col("word").isin(*skip_words))
        w = Window.partitionBy("topic").orderBy("pos")
        ranked = words.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
        return ranked.select(
            (F.col("topic") + 1).cast("int").alias("topic"), "rank", "word", F.col("t.termWeights").alias("weight")
        )

    def save(self, path: str) -> None:
        """Store the vocabulary table and the fitted stages under ``path``."""
        self.vocabulary.write.mode("errorifexists").parquet(join_path(path, "vocabulary"))
        self.counter.save(join_path(path, "counter"))
        if self.idf is not None:
            self.idf.save(join_path(path, "idf"))
        self.lda.save(join_path(path, "lda"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """The model that ``save`` stored under ``path``."""
        idf = join_path(path, "idf")
        return cls(
            spark.read.parquet(join_path(path, "vocabulary")),
            CountVectorizerModel.load(join_path(path, "counter")),
            IDFModel.load(idf) if path_exists(spark, idf) else None,
            LocalLDAModel.load(join_path(path, "lda")),
        )


def dominant_topic(mixture: str = "mixture"):
    """1-based position of the largest weight; the first one wins a tie."""
    return F.array_position(F.col(mixture), F.array_max(F.col(mixture))).cast("int")
