"""Corpus reports: missing-value profiles, cleaning and the chart tables.

These answer what is missing in the paper and authorship tables, who
publishes most, and how many papers appear per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import cleaning, networks, reports
from textloom.session import run_dir
from textloom.sources.sinks import write_table
from textloom.sources.tables import load_table

TOP_INSTITUTIONS = 20
TOP_AUTHORS = 10
SAMPLE_SIZE = 100


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "papers")


def _authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "authors")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of papers and authors as loaded."""
    return cleaning.null_profile(_papers(spark, data_dir), "papers").unionByName(
        cleaning.null_profile(_authors(spark, data_dir), "authors")
    )


def null_profile_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the cleaned tables, to show what gaps remain."""
    papers = cleaning.clean_papers(_papers(spark, data_dir))
    authors = cleaning.with_full_name(cleaning.clean_authors(_authors(spark, data_dir)))
    return cleaning.null_profile(papers, "papers").unionByName(cleaning.null_profile(authors, "authors"))


def fill_missing_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_missing_authors(_authors(spark, data_dir))


def fill_missing_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_missing_abstract(_papers(spark, data_dir))


def drop_incomplete_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_authors(_authors(spark, data_dir))


def drop_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_text(_papers(spark, data_dir))


def author_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = cleaning.with_full_name(cleaning.clean_authors(_authors(spark, data_dir)))
    return authors.select("source_id", "full_name", "institution")


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = cleaning.clean_authors(_authors(spark, data_dir))
    return reports.top_groups(authors, ["institution"], TOP_INSTITUTIONS)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = cleaning.with_full_name(cleaning.clean_authors(_authors(spark, data_dir)), "author")
    return reports.top_groups(authors, ["author", "institution"], TOP_AUTHORS)


def papers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.papers_per_year(cleaning.drop_missing_text(_papers(spark, data_dir)))


def corpus_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first papers by id, a small sample for trying the text preparation."""
    return reports.first_papers(_papers(spark, data_dir), SAMPLE_SIZE)


def institution_papers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = cleaning.clean_authors(_authors(spark, data_dir))
    return reports.institution_papers_per_year(authors, _papers(spark, data_dir))


def institution_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many papers each pair of institutions wrote together."""
    authors = cleaning.clean_authors(_authors(spark, data_dir))
    return reports.institution_collaborations(authors, run_dir(spark, "institution_collaborations"))


def institution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every institution's score in the network of shared papers."""
    authors = cleaning.clean_authors(_authors(spark, data_dir))
    return networks.institution_scores(authors, run_dir(spark, "institution_ranking"))


REPORT_COLUMNS = "report string, rank int, institution string, author string, year int, num_papers bigint"


def corpus_report(papers: DataFrame, authors: DataFrame, out_dir: str) -> DataFrame:
    """The whole report job over given tables, writing every stage under ``out_dir``.

    Writes the missing-value profiles before and after cleaning, the cleaned
    author and paper tables, and one report table holding the data of the
    three charts.  Downstream reports read the cleaned tables back from
    storage rather than recomputing the cleaning.
    """
    before = cleaning.null_profile(papers, "papers").unionByName(cleaning.null_profile(authors, "authors"))
    write_table(before, out_dir, "null_profile_before")

    clean_a = write_table(cleaning.with_full_name(cleaning.clean_authors(authors)), out_dir, "clean_authors")
    clean_p = write_table(cleaning.clean_papers(papers), out_dir, "clean_papers")

    after = cleaning.null_profile(clean_p, "papers").unionByName(cleaning.null_profile(clean_a, "authors"))
    write_table(after, out_dir, "null_profile_after")

    inst = reports.ranked(
        reports.top_groups(clean_a, ["institution"], TOP_INSTITUTIONS),
        [F.col("num_papers").desc(), F.col("institution").asc()],
    ).select(
        F.lit("institutions").alias("report"),
        "rank",
        "institution",
        F.lit(None).cast("string").alias("author"),
        F.lit(None).cast("int").alias("year"),
        "num_papers",
    )
    auth = reports.ranked(
        reports.top_groups(clean_a.withColumnRenamed("full_name", "author"), ["author", "institution"], TOP_AUTHORS),
        [F.col("num_papers").desc(), F.col("author").asc(), F.col("institution").asc()],
    ).select(
        F.lit("authors").alias("report"),
        "rank",
        "institution",
        "author",
        F.lit(None).cast("int").alias("year"),
        "num_papers",
    )
    years = reports.ranked(reports.papers_per_year(clean_p), [F.col("year").asc()]).select(
        F.lit("years").alias("report"),
        "rank",
        F.lit(None).cast("string").alias("institution"),
        F.lit(None).cast("string").alias("author"),
        "year",
        "num_papers",
    )
    return write_table(inst.unionByName(auth).unionByName(years), out_dir, "reports")


def corpus_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and report on the corpus in a fresh output folder."""
    return corpus_report(_papers(spark, data_dir), _authors(spark, data_dir), run_dir(spark, "corpus_report"))
