"""Removing copies of rows that share a key.

Tables promise that rows equal in their key are identical copies.
``dropDuplicates`` on the key aggregates partially on every partition before
the shuffle, so even a key whose copies make up a large share of all rows
reaches the reducer as at most one row per input partition; the result is
partitioned by the key, so per-key stages that follow need no new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def without_copies(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])
