"""Text preparation and feature queries over the paper corpus.

The corpus is the set of papers with a non-NULL ``full_text``, one row per
``source_id``.  Stage queries (tokenize, lemmatize, normalize, remove stop
words) return one token array per distinct paper; feature queries work on the
prepared token arrays and the capped vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import features as feat
from textloom.operators import text as tx
from textloom.operators.related import related_documents
from textloom.operators.topics import counted_terms, term_counter
from textloom.session import run_dir
from textloom.sources.sinks import write_table
from textloom.sources.tables import load_table, table_versions

TOP_TERMS_PER_PAPER = 5
TOP_TERMS_PER_YEAR = 10
# Relative standard deviation asked of the distinct-count sketch.
SKETCH_RSD = 0.01


class PreparedCorpus:
    """Prepared tokens of a corpus with its vocabulary and weights.

    The prepared token arrays (one row per paper) are read several times: by
    the vocabulary, the term frequencies, the document count and the topic
    features; they are far smaller than the raw text.  With ``store_dir`` they
    are written once as table ``prepared_tokens`` in that (shared) folder and
    read back, which cuts the lineage so a lost executor never re-runs the
    text preparation; without it they are cached.
    """

    def __init__(
        self,
        papers: DataFrame,
        lemmas: DataFrame,
        stop_words: DataFrame,
        vocab_size: int = feat.VOCABULARY_SIZE,
        store_dir: str | None = None,
    ):
        self.docs = tx.corpus(papers)
        prepared = tx.prepared(self.docs, lemmas, stop_words)
        self.prepared = write_table(prepared, store_dir, "prepared_tokens") if store_dir else prepared.cache()
        self.vocab_size = vocab_size
        self.versions: tuple = ()
        self._vocab = None
        self._tf = None
        self._idf = None
        self._counted = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **kw) -> "PreparedCorpus":
        return cls(
            load_table(spark, data_dir, "papers"),
            load_table(spark, data_dir, "lemmas"),
            load_table(spark, data_dir, "stop_words"),
            **kw,
        )

    def tokens(self) -> DataFrame:
        """``(source_id, tokens)`` per corpus paper."""
        return self.prepared

    def terms(self) -> DataFrame:
        """``(source_id, token)``: one row per prepared token occurrence."""
        return self.prepared.select("source_id", F.explode("tokens").alias("token"))

    def vocabulary(self) -> DataFrame:
        if self._vocab is None:
            self._vocab = feat.vocabulary(self.terms(), self.vocab_size).cache()
        return self._vocab

    def term_frequencies(self) -> DataFrame:
        if self._tf is None:
            self._tf = feat.term_frequencies(self.terms(), self.vocabulary()).cache()
        return self._tf

    def counted(self) -> DataFrame:
        """``(source_id, tf)``: the term frequencies as one vector per paper, counted once for all topic models."""
        if self._counted is None:
            self._counted = counted_terms(self.prepared, term_counter(self.vocabulary())).persist()
        return self._counted

    def idf(self) -> DataFrame:
        if self._idf is None:
            self._idf = feat.idf_weights(self.term_frequencies(), self.prepared).cache()
        return self._idf

    def tfidf(self) -> DataFrame:
        return feat.tfidf(self.term_frequencies(), self.idf())

    def unpersist(self) -> None:
        for df in (self.prepared, self._vocab, self._tf, self._idf, self._counted):
            if df is not None:
                df.unpersist()


_PREPARED: dict = {}


def prepared_corpus(spark: SparkSession, data_dir: str) -> PreparedCorpus:
    """The prepared corpus of a data folder, shared by the feature and topic queries.

    The prepared tokens are stored once per Spark application and folder as
    table ``prepared_tokens`` under the work folder; every later feature or
    topic query reads that table (and shares its vocabulary, term frequencies
    and IDF weights) instead of preparing the text again.  When the files of
    the papers, lemmas or stop words change, the corpus is prepared anew.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    versions = table_versions(spark, data_dir, "papers", "lemmas", "stop_words")
    if key not in _PREPARED or _PREPARED[key].versions != versions:
        if key in _PREPARED:
            _PREPARED.pop(key).unpersist()
        corpus = PreparedCorpus.from_folder(spark, data_dir, store_dir=run_dir(spark, "prepared_corpus"))
        corpus.versions = versions
        _PREPARED[key] = corpus
    return _PREPARED[key]


def release_corpora() -> None:
    """Forget every shared prepared corpus and free its cached tables."""
    while _PREPARED:
        _PREPARED.popitem()[1].unpersist()


def _papers(spark, data_dir):
    return tx.distinct_papers(load_table(spark, data_dir, "papers"))


def _lemmas(spark, data_dir):
    return tx.lexicon(load_table(spark, data_dir, "lemmas"))


def _stops(spark, data_dir):
    return tx.stop_list(load_table(spark, data_dir, "stop_words"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every distinct paper; NULL text gives an empty array."""
    return tx.tokenized(_papers(spark, data_dir))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tx.lemmatize_rows(tx.token_rows(_papers(spark, data_dir)), _lemmas(spark, data_dir))
    return tx.regroup(rows)


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tx.lemmatize_rows(tx.token_rows(_papers(spark, data_dir)), _lemmas(spark, data_dir))
    return tx.regroup(tx.normalize_rows(rows))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tx.lemmatize_rows(tx.token_rows(_papers(spark, data_dir)), _lemmas(spark, data_dir))
    rows = tx.remove_stopword_rows(tx.normalize_rows(rows), _stops(spark, data_dir))
    return tx.regroup(rows)


def prepare_papers(papers: DataFrame, lemmas: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Prepare every corpus paper and keep the result as table ``prepared_tokens``."""
    return write_table(tx.prepared(tx.corpus(papers), lemmas, stop_words), out_dir, "prepared_tokens")


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept ``prepared_tokens`` table of the folder's corpus."""
    return prepared_corpus(spark, data_dir).tokens()


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_corpus(spark, data_dir).vocabulary()


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_corpus(spark, data_dir).term_frequencies()


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_corpus(spark, data_dir).idf()


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_corpus(spark, data_dir).tfidf()


def tfidf_top_terms_per_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paper's five vocabulary terms of largest TF-IDF, ties by term index."""
    pc = prepared_corpus(spark, data_dir)
    top = feat.top_per_group(
        pc.tfidf(), ["source_id"], [F.col("tfidf").desc(), F.col("term_index").asc()], TOP_TERMS_PER_PAPER
    )
    vocab = F.broadcast(pc.vocabulary().select("term_index", "term"))
    return top.join(vocab, "term_index").select("source_id", "rank", "term", "tfidf")


def top_terms_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent prepared terms among each year's papers."""
    docs = tx.corpus(load_table(spark, data_dir, "papers"), ("source_id", "year", "full_text"))
    rows = tx.prepared_rows(
        docs.where(F.col("year").isNotNull()),
        load_table(spark, data_dir, "lemmas"),
        load_table(spark, data_dir, "stop_words"),
        keep=("year",),
    )
    counts = (
        rows.where(F.col("token").isNotNull())
        .groupBy("year", F.col("token").alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = feat.top_per_group(counts, ["year"], [F.col("n").desc(), F.col("term").asc()], TOP_TERMS_PER_YEAR)
    return top.select("year", "rank", "term", "n")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct prepared terms (HyperLogLog sketch)."""
    pc = prepared_corpus(spark, data_dir)
    return pc.terms().agg(F.approx_count_distinct("token", SKETCH_RSD).cast("double").alias("n_terms"))


def bigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring prepared words, scored by how much more often than chance they meet."""
    return feat.bigram_scores(prepared_corpus(spark, data_dir).tokens(), run_dir(spark, "bigram_scores"))


def related_papers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten papers whose text is most similar to each paper's, as suggestions for further reading."""
    return related_documents(prepared_corpus(spark, data_dir).tfidf(), run_dir(spark, "related_papers"))
