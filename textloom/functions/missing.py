"""Missing values.

Exported corpora write gaps in several ways.  A value is missing when it is
NULL or its whole text is one of the markers below; the comparison is exact,
so ``' NA'`` or ``'na'`` are ordinary values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value texts that the corpus reports treat as missing.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Whole-value texts that the CSV reader turns into NULL: the markers above
# plus the two further defaults of common dataframe CSV readers.
CSV_NA_MARKERS = MISSING_MARKERS + ("<NA>", "#N/A")


def is_missing(col: Column | str, markers=MISSING_MARKERS, text: bool = True) -> Column:
    """True when the value is NULL or, for text columns, a missing marker."""
    c = F.col(col) if isinstance(col, str) else col
    if not text:
        return c.isNull()
    return c.isNull() | c.isin(*markers)


def present_or_null(col: Column | str, markers=MISSING_MARKERS) -> Column:
    """The value itself, or NULL where it is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_missing(c, markers), c)
