"""Sources and sinks: Parquet tables, CSV ingest and CSV exports."""

from textloom.sources.tables import load_table, stream_table, table_path

__all__ = ["load_table", "stream_table", "table_path"]
