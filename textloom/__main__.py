"""Run one named query over a folder of tables and write its result.

    python -m textloom QUERY DATA_DIR OUTPUT [--format parquet|csv|json]

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` options and ``spark.checkpoint.dir`` apply.  ``--list``
prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from textloom.catalog import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m textloom", description="Run a textloom query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if not (args.query and args.data_dir and args.output):
        parser.error("query, data_dir and output are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; --list shows the names")
    spark = SparkSession.builder.appName(f"textloom-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True).option("escape", '"')
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
