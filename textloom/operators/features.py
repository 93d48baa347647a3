"""Vocabulary, term frequencies, IDF and TF-IDF in long form.

Input is the prepared long form ``(source_id, pos, token)`` of
``textloom.operators.text``, partitioned by ``source_id``.  The vocabulary is
capped (50,000 terms by default), which bounds every table joined against it,
so those joins broadcast the vocabulary without a further check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.operators.joins import broadcast_if_small
from textloom.sources.sinks import write_table

VOCABULARY_SIZE = 50_000


def vocabulary(rows: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """``(term_index, term, n)``: the ``size`` most frequent terms, ties by term.

    Terms are counted with a partial aggregation.  Before the ordered cut, a
    histogram of the counts (one row per distinct count value) gives the
    count of the ``size``-th term, and only terms at least that frequent are
    kept, so the final top-``size`` selection sees about ``size`` rows
    instead of ``size`` rows from every partition.
    """
    counts = rows.where(F.col("token").isNotNull()).groupBy(F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("n")
    )
    histogram = counts.groupBy("n").agg(F.count(F.lit(1)).alias("terms"))
    at_least = F.sum("terms").over(Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0))
    cut = (
        histogram.withColumn("at_least", at_least)
        .agg(
            F.coalesce(F.max(F.when(F.col("at_least") >= size, F.col("n"))), F.min("n"), F.lit(0)).alias("cut")
        )
    )
    candidates = counts.crossJoin(F.broadcast(cut)).where(F.col("n") >= F.col("cut")).drop("cut")
    top = candidates.orderBy(F.col("n").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "n")


def term_rows(rows: DataFrame, vocab: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(source_id, term_index)`` per occurrence of a vocabulary term."""
    v = F.broadcast(vocab.select(F.col("term").alias("token"), "term_index"))
    return rows.join(v, "token").select("source_id", *keep, "term_index")


def term_frequencies(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(source_id, term_index, tf)`` for every vocabulary term a paper holds."""
    return (
        term_rows(rows, vocab)
        .groupBy("source_id", "term_index")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def idf_weights(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """``(term_index, df, idf)`` with ``idf = ln((D + 1) / (df + 1))``.

    ``D`` counts every paper of ``docs``, including papers without terms.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    df = tf.groupBy("term_index").agg(F.count(F.lit(1)).alias("df"))
    return df.crossJoin(F.broadcast(n_docs)).select(
        "term_index",
        "df",
        F.log((F.col("n_docs") + 1) / (F.col("df") + 1)).alias("idf"),
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(source_id, term_index, tfidf)``: ``tf * idf``, not normalized."""
    return tf.join(F.broadcast(idf.select("term_index", "idf")), "term_index").select(
        "source_id", "term_index", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows on every
    partition before the shuffle (a window group limit).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def bigram_scores(docs: DataFrame, out_dir: str) -> DataFrame:
    """``(first_word, second_word, n, pmi)`` of every pair of neighbouring tokens.

    ``pmi = ln(n * N / (a * b))``: ``n`` occurrences of the pair among ``N`` of
    all pairs, ``a`` with this first word and ``b`` with this second word.  The
    counts are kept as tables under ``out_dir``, so Spark can split the join
    of a word that begins or ends very many pairs.
    """
    following = F.slice("tokens", F.lit(2), F.size("tokens"))
    pairs = docs.select(F.inline(F.arrays_zip("tokens", following))).toDF("first_word", "second_word")
    counts = pairs.where("second_word is not null").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(counts, out_dir, "bigrams")
    first = write_table(counts.groupBy("first_word").agg(F.sum("n").alias("a")), out_dir, "first_words")
    second = write_table(counts.groupBy("second_word").agg(F.sum("n").alias("b")), out_dir, "second_words")
    total = counts.agg(F.sum("n").cast("double").alias("total"))
    return (
        counts.join(broadcast_if_small(first), "first_word")
        .join(broadcast_if_small(second), "second_word")
        .crossJoin(F.broadcast(total))
        .select("first_word", "second_word", "n", F.log(F.col("n") * F.col("total") / (F.col("a").cast("double") * F.col("b"))).alias("pmi"))
    )
