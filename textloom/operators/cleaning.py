"""Cleaning of the paper and authorship tables for reporting.

Each function is a narrow DataFrame transformation (no shuffle), so Spark fuses
it with the scan and with whatever follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textloom.functions.missing import MISSING_MARKERS, is_missing

# Placeholders written into gaps by the report cleaning.
UNKNOWN_FIRST = "unknown_first"
UNKNOWN_LAST = "unknown_last"
EMPTY_ABSTRACT = "empty abstract"


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def missing(df: DataFrame, name: str, markers=MISSING_MARKERS):
    """Missing-value condition for a column, markers applied to text columns only."""
    return is_missing(F.col(name), markers, text=_is_text(df, name))


def fill_missing(df: DataFrame, values: dict[str, str], markers=MISSING_MARKERS) -> DataFrame:
    """Replace missing values of the given columns by fixed placeholders."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in values:
            cols.append(F.when(missing(df, name, markers), F.lit(values[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def null_out_missing(df: DataFrame, columns: list[str], markers=MISSING_MARKERS) -> DataFrame:
    """Turn missing markers of the given text columns into NULL."""
    return df.select(
        *[
            F.when(~missing(df, f.name, markers), F.col(f.name)).alias(f.name) if f.name in columns else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_missing_authors(authors: DataFrame) -> DataFrame:
    """Missing names become placeholders; a missing institution becomes NULL."""
    filled = fill_missing(authors, {"first_name": UNKNOWN_FIRST, "last_name": UNKNOWN_LAST})
    return null_out_missing(filled, ["institution"])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None, markers=MISSING_MARKERS) -> DataFrame:
    """Keep rows with no missing value in ``columns`` (all columns by default)."""
    names = columns or df.columns
    cond = reduce(lambda a, b: a | b, [missing(df, n, markers) for n in names])
    return df.where(~cond)


def clean_authors(authors: DataFrame) -> DataFrame:
    """Fill missing names, then drop rows that still miss a value."""
    filled = fill_missing(authors, {"first_name": UNKNOWN_FIRST, "last_name": UNKNOWN_LAST})
    return drop_incomplete(filled)


def with_full_name(authors: DataFrame, name: str = "full_name") -> DataFrame:
    """Add ``first_name || ' ' || last_name`` exactly as stored."""
    return authors.withColumn(name, F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


def fill_missing_abstract(papers: DataFrame) -> DataFrame:
    return fill_missing(papers, {"abstract": EMPTY_ABSTRACT})


def drop_missing_text(papers: DataFrame, column: str = "full_text") -> DataFrame:
    """Keep papers whose text is present; white space alone counts as present."""
    return papers.where(~missing(papers, column))


def clean_papers(papers: DataFrame) -> DataFrame:
    """Report cleaning of papers: placeholder abstracts, rows without text dropped."""
    return drop_missing_text(fill_missing_abstract(papers))


def null_profile(df: DataFrame, table_name: str, markers=MISSING_MARKERS) -> DataFrame:
    """One row per column: ``(table_name, column_name, n_missing)``.

    A single aggregation pass computes every column's count (partial
    aggregation on each partition), then the one-row result is unpivoted.
    """
    aggs = [F.count_if(missing(df, n, markers)).alias(n) for n in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot([], df.columns, "column_name", "n_missing")
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("column_name"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
    )
