"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (see ``textloom.sources.tables``).
Some queries have a DuckDB statement of the same result beside their module
(``<name>.sql``), used by the test suite as an independent check.
"""

from __future__ import annotations

from importlib import resources


def oracle_statement(name: str) -> str:
    """The SQL check for query ``name``, stored beside the plans."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
