"""CSV ingest and CSV exports.

Readers and writers agree on one dialect: comma separated, fields quoted with
``"`` where needed and quotes inside fields doubled, so text with commas,
quotes and line breaks survives a round trip.  Writers keep leading and
trailing white space (Spark's CSV writer trims by default) and refuse to
write into an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from textloom.functions.missing import CSV_NA_MARKERS

# The paper export: columns by position, the body column named ``texts``.
PAPERS_CSV_SCHEMA = StructType(
    [
        StructField("source_id", LongType()),
        StructField("year", IntegerType()),
        StructField("title", StringType()),
        StructField("abstract", StringType()),
        StructField("texts", StringType()),
    ]
)

ASSIGNMENTS_SCHEMA = "year int, title string, topic int"


def _writer(df: DataFrame, header: bool):
    return (
        df.write.mode("errorifexists")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_papers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed paper export with its declared schema.

    Quoted fields may span lines; quotes inside fields are doubled; trailing
    white space of unquoted values is trimmed.  An unescaped quote inside a
    quoted field fails the read instead of producing shifted rows.
    """
    return (
        spark.read.schema(PAPERS_CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreTrailingWhiteSpace", True)
        .option("unescapedQuoteHandling", "RAISE_ERROR")
        .option("mode", "FAILFAST")
        .csv(path)
    )


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_inferred(spark: SparkSession, path: str, na_values=CSV_NA_MARKERS) -> DataFrame:
    """Read a headed CSV, turn missing markers into NULL, then infer column types.

    Every field is first read as exact text (no trimming).  A field whose
    whole value is one of ``na_values`` becomes NULL.  One aggregation pass
    then checks each column: all remaining values integral gives ``bigint``,
    all numeric gives ``double``, anything else stays ``string``.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cleaned = raw.select(*[F.when(~F.col(c).isin(*na_values), F.col(c)).alias(c) for c in raw.columns])
    checks = []
    for c in cleaned.columns:
        v = F.col(c)
        # Digits beyond the range of bigint are no number but a code, and keep their column as text.
        fits = v.try_cast("bigint").isNotNull()
        checks.append(F.bool_and(v.isNull() | (v.rlike(_INTEGER) & fits)).alias(f"{c}__int"))
        checks.append(F.bool_and(v.isNull() | (v.rlike(_DECIMAL) & (fits | ~v.rlike(_INTEGER)))).alias(f"{c}__num"))
        checks.append(F.count(v).alias(f"{c}__n"))
    found = cleaned.agg(*checks).collect()[0]
    cols = []
    for c in cleaned.columns:
        if found[f"{c}__n"] and found[f"{c}__int"]:
            cols.append(F.col(c).cast("bigint").alias(c))
        elif found[f"{c}__n"] and found[f"{c}__num"]:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return cleaned.select(*cols)


def write_assignments_csv(assignments: DataFrame, path: str) -> None:
    """Write ``(year, title, topic)`` as headerless CSV parts; fails if ``path`` exists."""
    _writer(assignments.select("year", "title", "topic"), header=False).csv(path)


def read_assignments_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(ASSIGNMENTS_SCHEMA)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # Else the reader guesses the separator from the first line break it meets, which may be a title's.
        .option("lineSep", "\n")
        # A character that no title has, so that an empty title stays one.
        .option("nullValue", "\u0001")
        .csv(path)
    )


def _bracketed(col: str) -> F.Column:
    return F.concat(F.lit("["), F.array_join(F.transform(F.col(col), lambda x: x.cast("string")), ", "), F.lit("]"))


def write_topics_csv(topics: DataFrame, path: str) -> None:
    """Write ``(topic, termIndices, termWeights)`` as one headed CSV file.

    Arrays become bracketed text such as ``[64, 679, 662]``.  The topic table
    has one row per topic, so it is written as a single part.
    """
    text = topics.select("topic", _bracketed("termIndices").alias("termIndices"), _bracketed("termWeights").alias("termWeights"))
    _writer(text.coalesce(1), header=True).csv(path)


def read_topics_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.schema("topic int, termIndices string, termWeights string")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return raw.select(
        "topic",
        F.from_json("termIndices", ArrayType(IntegerType())).alias("termIndices"),
        F.from_json("termWeights", ArrayType(DoubleType())).alias("termWeights"),
    )
