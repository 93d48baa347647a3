"""Topic modelling of the paper corpus.

A 10-topic LDA model (seed 123, online optimizer, 20 iterations, 5% of the
corpus sampled per iteration) is fitted on TF-IDF features of the prepared
tokens over the 50,000-term vocabulary.  Queries describe the topics, give
each paper its topic mixture and dominant topic, and summarise topics over
the corpus and over time.

Fitting is the expensive step, so within one Spark application the fitted
model of a data folder and setting is kept and shared by the queries that
need it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import text as tx
from textloom.operators.factorisation import factorised
from textloom.operators.topics import DEFAULT_TOPICS, TopicModel, dominant_topic as dominant_col, fitted_idf, idf_table
from textloom.plans.text import PreparedCorpus, prepared_corpus, release_corpora
from textloom.session import join_path, run_dir
from textloom.sources import csv as csvio
from textloom.sources.sinks import write_table
from textloom.sources.tables import load_table

DESCRIBE_TERMS = 50
TOP_WORDS = 20
SEARCH_TOPIC_COUNTS = (5, 10, 15, 20)
COHERENCE_TOPIC_COUNTS = (5, 10, 15)
SKETCH_RSD = 0.01

_FITTED: dict = {}


class FittedCorpus:
    """A prepared corpus, its paper metadata and the topic model fitted on it."""

    def __init__(self, corpus: PreparedCorpus, docs: DataFrame, meta: DataFrame, model: TopicModel):
        self.corpus = corpus
        self.docs = docs
        self.meta = meta
        self.model = model
        self.stored_at: str | None = None
        self._mixtures: DataFrame | None = None

    def mixtures(self) -> DataFrame:
        """``(source_id, mixture)`` for every corpus paper.

        They are inferred once and kept as a table: a filter on the topic
        would otherwise repeat the inference for every mention of the mixture.
        """
        if self._mixtures is None:
            out_dir = run_dir(self.docs.sparkSession, "topic_mixtures")
            self._mixtures = write_table(self.model.transform(self.corpus.counted()), out_dir, "mixtures")
        return self._mixtures

    def topics(self) -> DataFrame:
        """``(source_id, topic)``: the dominant topic of every corpus paper."""
        return self.mixtures().select("source_id", dominant_col().alias("topic"))

    def dominant(self) -> DataFrame:
        """``(source_id, year, title, topic)`` for every corpus paper."""
        return self.meta.join(self.topics(), "source_id").select("source_id", "year", "title", "topic")


def fit_corpus(
    papers: DataFrame,
    lemmas: DataFrame,
    stop_words: DataFrame,
    k: int = DEFAULT_TOPICS,
    weighting: str = "tfidf",
    store_dir: str | None = None,
    corpus: PreparedCorpus | None = None,
    **lda_options,
) -> FittedCorpus:
    """Prepare the corpus (or take ``corpus``, already prepared) and fit a topic model on it.

    With ``store_dir`` the prepared tokens are kept as a table there.
    """
    corpus = corpus or PreparedCorpus(papers, lemmas, stop_words, store_dir=store_dir)
    docs = corpus.tokens()
    meta = tx.corpus(papers, ("source_id", "year", "title"))
    model = TopicModel.fit(corpus.counted(), corpus.vocabulary(), k=k, weighting=weighting, **lda_options)
    return FittedCorpus(corpus, docs, meta, model)


def keep_model(fc: FittedCorpus, out_dir: str) -> None:
    """Store the fitted stages, the vocabulary and the IDF weights under ``out_dir``.

    A model stored once is not written again: later outputs get a one-row
    ``model_location`` table naming the folder that holds it.
    """
    if fc.stored_at is None:
        fc.model.save(join_path(out_dir, "model"))
        idf = fc.model.idf or fitted_idf(fc.corpus.counted())
        write_table(idf_table(fc.docs.sparkSession, idf), out_dir, "idf_weights")
        fc.stored_at = out_dir
    elif fc.stored_at != out_dir:
        spark = fc.docs.sparkSession
        write_table(spark.createDataFrame([(fc.stored_at,)], "folder string"), out_dir, "model_location")


def fitted(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOPICS, weighting: str = "tfidf") -> FittedCorpus:
    """The topic model of a data folder, fitted once per application and stored on first fit."""
    key = (spark.sparkContext.applicationId, data_dir, k, weighting)
    corpus = prepared_corpus(spark, data_dir)
    # A corpus prepared anew, because its tables changed, needs a new fit.
    if key not in _FITTED or _FITTED[key].corpus is not corpus:
        out_dir = run_dir(spark, f"topic_model_{weighting}_{k}")
        fc = fit_corpus(
            load_table(spark, data_dir, "papers"),
            load_table(spark, data_dir, "lemmas"),
            load_table(spark, data_dir, "stop_words"),
            k=k,
            weighting=weighting,
            corpus=corpus,
        )
        keep_model(fc, out_dir)
        _FITTED[key] = fc
    return _FITTED[key]


def release_models() -> None:
    """Forget every shared topic model and prepared corpus; later queries fit and prepare anew."""
    _FITTED.clear()
    release_corpora()


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).model.describe(DESCRIBE_TERMS)


def topic_terms_tf_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model fitted on raw term counts instead of TF-IDF."""
    return fitted(spark, data_dir, weighting="tf").model.describe(DESCRIBE_TERMS)


def doc_topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).mixtures()


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).dominant()


def papers_per_topic(dominant: DataFrame, k: int) -> DataFrame:
    """Papers per dominant topic, every topic 1..k present (0 when none)."""
    spark = dominant.sparkSession
    counts = dominant.groupBy("topic").agg(F.count(F.lit(1)).alias("num_papers"))
    topics = spark.range(1, k + 1).select(F.col("id").cast("int").alias("topic"))
    return topics.join(counts, "topic", "left").select("topic", F.coalesce("num_papers", F.lit(0)).alias("num_papers"))


def documents_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = fitted(spark, data_dir)
    return papers_per_topic(fc.topics(), fc.model.k)


def topics_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    dominant = fitted(spark, data_dir).dominant().where(F.col("year").isNotNull())
    return dominant.groupBy("year", "topic").agg(F.count(F.lit(1)).alias("num_papers"))


def approx_distinct_dominant_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    dominant = fitted(spark, data_dir).dominant()
    return dominant.agg(F.approx_count_distinct("topic", SKETCH_RSD).cast("double").alias("n_topics"))


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).model.top_words(TOP_WORDS, DESCRIBE_TERMS)


def topic_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for several topic counts and compare their fit.

    Papers whose id hashes to bucket 0 of 5 are held out.  For every topic
    count the model is fitted on the rest over one shared vocabulary (built
    from the whole corpus, so every model scores the same terms); the table
    reports the training log likelihood and perplexity bound and the held-out
    perplexity bound (lower is better).
    """
    corpus = prepared_corpus(spark, data_dir)
    docs = corpus.counted().withColumn("held_out", F.pmod(F.xxhash64("source_id"), F.lit(5)) == 0)
    train, test = docs.where(~F.col("held_out")), docs.where(F.col("held_out"))
    has_test = bool(test.head(1))
    rows = []
    for k in SEARCH_TOPIC_COUNTS:
        model = TopicModel.fit(train, corpus.vocabulary(), k=k)
        held_out = model.fit_quality(test)[1] if has_test else None
        rows.append((k, *model.fit_quality(train), held_out))
    return spark.createDataFrame(
        rows, "k int, train_log_likelihood double, train_log_perplexity double, holdout_log_perplexity double"
    )


def run_topic_model(fc: FittedCorpus, out_dir: str) -> DataFrame:
    """Write the outputs of a fitted corpus under ``out_dir``.

    * ``assignments_csv``: headerless CSV of ``(year, title, topic)``; the
      write fails if the folder already exists.
    * ``topic_terms_csv``: headed CSV of the 50 heaviest terms per topic.
    * ``vocabulary``, ``idf_weights`` and ``model``: kept for reuse (or
      ``model_location`` when this fit was already stored).
    * ``assignments``: ``(source_id, year, title, topic)``, returned.
    """
    assignments = write_table(fc.dominant(), out_dir, "assignments")
    csvio.write_assignments_csv(assignments, join_path(out_dir, "assignments_csv"))
    csvio.write_topics_csv(fc.model.describe(DESCRIBE_TERMS), join_path(out_dir, "topic_terms_csv"))
    keep_model(fc, out_dir)
    return assignments


def topic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_topic_model(fitted(spark, data_dir), run_dir(spark, "topic_model"))


def export_assignments(assignments: DataFrame, path: str) -> DataFrame:
    """Write assignments as headerless CSV (refusing an existing folder) and read them back."""
    csvio.write_assignments_csv(assignments, path)
    return csvio.read_assignments_csv(assignments.sparkSession, path)


def topic_assignments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = join_path(run_dir(spark, "topic_assignments_export"), "assignments_csv")
    return export_assignments(fitted(spark, data_dir).dominant(), path)


def export_topics(topics: DataFrame, path: str) -> DataFrame:
    """Write topic terms as headed CSV with bracketed arrays and read them back."""
    csvio.write_topics_csv(topics, path)
    return csvio.read_topics_csv(topics.sparkSession, path)


def topic_terms_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = join_path(run_dir(spark, "topic_terms_export"), "topic_terms_csv")
    return export_topics(fitted(spark, data_dir).model.describe(DESCRIBE_TERMS), path)


def topics_from_csv(spark: SparkSession, path: str, lemmas: DataFrame, out_dir: str) -> DataFrame:
    """Fit a topic model on a CSV export of papers and give every paper its topic.

    Papers whose text is only white space are left out.  The stop words are
    the built-in ones.  Outputs are those of ``run_topic_model``.
    """
    papers = csvio.read_papers_csv(spark, path).withColumnRenamed("texts", "full_text")
    papers = write_table(papers.where(F.col("full_text").rlike(r"[^ \t\r\n]")), out_dir, "papers")
    return run_topic_model(fit_corpus(papers, lemmas, tx.default_stop_words(spark), store_dir=out_dir), out_dir)


def abstract_topics(model: TopicModel, papers: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(source_id, mixture, topic)`` of every abstract under a fitted model.

    An abstract without any word of the model has a mixture of zeros and no topic.
    """
    abstracts = papers.where("abstract is not null").select("source_id", F.col("abstract").alias("full_text"))
    docs = tx.prepared(tx.distinct_papers(abstracts), lemmas, stop_words)
    known = F.exists("mixture", lambda share: share > 0)
    return model.transform(docs).withColumn("topic", F.when(known, dominant_col()))


def stored_topic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics of all abstracts with the stored model, so papers without full text get one too."""
    model = TopicModel.load(spark, join_path(fitted(spark, data_dir).stored_at, "model"))
    tables = (load_table(spark, data_dir, name) for name in ("papers", "lemmas", "stop_words"))
    return abstract_topics(model, *tables)


def _held_together(words: list[str]):
    """Counts, for every two of ``words``, the documents with both (``n``) and with the first (``n_u``)."""
    known = pa.array(words, pa.string())

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((len(words), len(words)), np.int64)
        for batch in batches:
            places = pc.index_in(pc.list_flatten(batch["tokens"]), value_set=known)
            found = places.is_valid()
            held = np.zeros((batch.num_rows, len(words)), np.float32)
            held[pc.list_parent_indices(batch["tokens"]).filter(found).to_numpy(), places.filter(found).to_numpy()] = 1
            together += (held.T @ held).astype(np.int64)
        single = together.diagonal()
        u, v = np.nonzero(np.broadcast_to(single[:, None] > 0, together.shape))
        columns = [known.take(pa.array(u)), known.take(pa.array(v)), pa.array(together[u, v]), pa.array(single[u])]
        yield pa.RecordBatch.from_arrays(columns, names=["u", "v", "n", "n_u"])

    return counts


def coherence(topics: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to ``topics(n_topics, topic, words)`` how well the words of each occur together.

    ``coherence`` is the mean of ``ln((D(u, v) + 1) / D(u))`` over all pairs
    with ``u`` before ``v``; D counts the rows of ``docs(tokens)`` that hold the
    words.  With fewer than two words it is NULL.

    Topics share many words, so the documents are read once for all of them.
    """
    key = ["n_topics", "topic"]
    words = sorted({word for row in topics.select("words").collect() for word in row["words"]})
    counts = docs.select("tokens").mapInArrow(_held_together(words), "u string, v string, n bigint, n_u bigint")
    counts = counts.groupBy("u", "v").agg(F.sum("n").alias("n"), F.sum("n_u").alias("n_u"))
    following = F.transform("words", lambda u, i: F.transform(F.slice("words", i + 2, F.size("words")), lambda v: F.struct(u.alias("u"), v.alias("v"))))
    pairs = topics.select(*key, F.inline(F.flatten(following)))
    score = F.log((F.col("n") + 1) / F.col("n_u"))
    means = pairs.join(counts, ["u", "v"]).groupBy(*key).agg(F.avg(score).alias("coherence"))
    return topics.join(means, key, "left").select(*key, "words", "coherence")


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherence of every topic's top words, for models with several topic counts."""
    tables = []
    for k in COHERENCE_TOPIC_COUNTS:
        words = fitted(spark, data_dir, k).model.top_words(TOP_WORDS, DESCRIBE_TERMS).groupBy("topic")
        ordered = words.agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("words"))
        numbers = spark.range(1, k + 1).select(F.lit(k).alias("n_topics"), F.col("id").cast("int").alias("topic"))
        filled = F.coalesce("words", F.array().cast("array<string>")).alias("words")
        tables.append(numbers.join(ordered, "topic", "left").select("n_topics", "topic", filled))
    topics = write_table(reduce(DataFrame.unionByName, tables), run_dir(spark, "topic_coherence"), "topic_words")
    return coherence(topics, prepared_corpus(spark, data_dir).tokens())


def nmf_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics by non-negative matrix factorisation, to set beside the probabilistic ones."""
    return factorised(prepared_corpus(spark, data_dir).tfidf(), run_dir(spark, "nmf_topics"))
