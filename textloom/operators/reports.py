"""Group counts and top-k reports over the corpus tables.

Counts use ``groupBy().agg(count)``, which Spark aggregates partially on every
partition before the shuffle, so a hot key (one institution holding a large
share of rows) reaches the reducer as one partial count per partition.  Top-k
cuts use ``orderBy().limit()``, planned as a per-partition top-k and a small
merge (TakeOrderedAndProject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.sources.sinks import write_table


def group_counts(df: DataFrame, keys: list[str], count_name: str = "num_papers") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def top_groups(df: DataFrame, keys: list[str], k: int, count_name: str = "num_papers") -> DataFrame:
    """The ``k`` groups with the most rows; ties broken by the keys ascending."""
    counts = group_counts(df, keys, count_name)
    order = [F.col(count_name).desc()] + [F.col(key).asc() for key in keys]
    return counts.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: list, rank_name: str = "rank") -> DataFrame:
    """Add a 1-based rank over an already small result (a top-k or per-year table)."""
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def papers_per_year(papers: DataFrame) -> DataFrame:
    """Row count per non-null year."""
    return group_counts(papers.where(F.col("year").isNotNull()), ["year"])


def distinct_papers(papers: DataFrame, key: str = "source_id") -> DataFrame:
    """One row per paper; repeated rows of a paper are identical copies."""
    return papers.dropDuplicates([key])


def first_papers(papers: DataFrame, n: int, key: str = "source_id") -> DataFrame:
    """The ``n`` papers with the smallest ids, one row each, columns unchanged.

    Only the ids are shuffled and sorted: the distinct ids are cut to the
    first ``n``, then the (at most ``n`` times the copies) matching rows are
    picked with a broadcast semi join and deduplicated.  The text columns never
    cross the network before the cut.
    """
    ids = papers.select(key).distinct().orderBy(key).limit(n)
    picked = papers.join(F.broadcast(ids), key, "left_semi")
    return picked.dropDuplicates([key])


def institution_papers_per_year(clean_authors: DataFrame, papers: DataFrame) -> DataFrame:
    """Authorship rows per (institution, year), each row taking its paper's year.

    Authors are counted per paper and institution before the join, so a paper
    with very many authors brings one row per institution.
    """
    years = papers.where(F.col("year").isNotNull()).select("source_id", "year").dropDuplicates(["source_id"])
    per_paper = clean_authors.groupBy("source_id", "institution").agg(F.count(F.lit(1)).alias("n"))
    return per_paper.join(years, "source_id").groupBy("institution", "year").agg(F.sum("n").alias("num_papers"))


def paper_institutions(clean_authors: DataFrame) -> DataFrame:
    """Distinct ``(source_id, institution)``, names in lower case and without spaces at their ends."""
    name = F.lower(F.trim("institution"))
    return clean_authors.select("source_id", name.alias("institution")).where("institution <> ''").distinct()


def institution_collaborations(clean_authors: DataFrame, out_dir: str) -> DataFrame:
    """``(institution_a, institution_b, n_papers)``: papers that two institutions share.

    Names are compared in lower case and without spaces at their ends.  The
    distinct names per paper are kept as a table under ``out_dir``, so Spark
    can split the join of a paper with very many institutions.
    """
    named = write_table(paper_institutions(clean_authors), out_dir, "paper_institutions")
    a = named.withColumnRenamed("institution", "institution_a")
    b = named.withColumnRenamed("institution", "institution_b")
    pairs = a.join(b, "source_id").where("institution_a < institution_b")
    return pairs.groupBy("institution_a", "institution_b").agg(F.count(F.lit(1)).alias("n_papers"))
