"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.session import run_dir
from textloom.sources.tables import load_table


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or the named columns of it."""
    table = load_table(spark, data_dir, "documents")
    return table.select(*columns) if columns else table


class Workspace:
    """A new shared folder for the intermediate tables of one run.

    A kept table cuts the lineage: losing an executor never repeats the steps
    before it, and joins read it as a plain table, which adaptive execution
    can split where one key holds many rows.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self._n = 0

    def keep(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write a table, with the given options of the Parquet writer, and read it back."""
        self._n += 1
        path = f"{self.path}/{self._n:03d}-{name}"
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
