"""Writing job outputs.

Jobs write their results as Parquet tables into a folder of their own and
return the table read back, so the returned DataFrame has a short lineage and
later stages restart from storage instead of recomputing after an executor
loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from textloom.session import join_path


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet table ``name`` under ``folder`` and read it back."""
    path = join_path(folder, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
