"""Reading the Parquet tables a job works on.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads are lazy; Catalyst pushes column selections and
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_versions(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Path, size and modification time of every file of the named tables.

    Results that are kept from a folder's tables stay valid while this is
    unchanged.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        for status in path.getFileSystem(hadoop).listStatus(path):
            found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with the table's own schema.

    A table stored as a folder is streamed as that folder, so files added to
    it later arrive as new micro-batches.  A table stored as one file is
    streamed from the data folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
