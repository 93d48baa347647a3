"""Joins against small side tables.

A side table (a lexicon, a stop-word list, a model) is broadcast only after
its size has been checked: its row count, and its row count times an
estimated row width from the schema.  Above either bound the join stays a
shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StringType, StructType

# Side tables up to this many rows, and up to this many estimated bytes, are
# shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Assumed sizes for the estimate: a string value and the elements of an array or map.
STRING_BYTES = 32
COLLECTION_ELEMENTS = 16


def estimated_width(data_type: DataType) -> int:
    """Estimated bytes of one value of ``data_type``."""
    if isinstance(data_type, StructType):
        return sum(estimated_width(f.dataType) for f in data_type.fields)
    if isinstance(data_type, ArrayType):
        return 8 + COLLECTION_ELEMENTS * estimated_width(data_type.elementType)
    if isinstance(data_type, MapType):
        return 8 + COLLECTION_ELEMENTS * (estimated_width(data_type.keyType) + estimated_width(data_type.valueType))
    if isinstance(data_type, StringType):
        return STRING_BYTES
    if isinstance(data_type, BooleanType):
        return 1
    return 8


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within both bounds, else ``df``.

    Counting runs a job, so pass tables that are cheap to count (read from
    storage, cached, or small aggregates).
    """
    limit = min(max_rows, max(1, max_bytes // max(1, estimated_width(df.schema))))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
