"""Text functions on Columns.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a whitespace-delimited chunk trimmed to start and end on a letter
# or digit.  \p{L} is any Unicode letter, \p{N} any Unicode number and \S any
# character except space, tab, line feed, carriage return, form feed and
# vertical tab (Java regular-expression classes).
TOKEN_PATTERN = r"[\p{L}\p{N}](?:\S*[\p{L}\p{N}])?"

# Everything that is not a Unicode letter.
NON_LETTER_PATTERN = r"[^\p{L}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str, min_length: int = 2) -> Column:
    """Tokens of ``text`` in order, at least ``min_length`` characters, case kept.

    NULL text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    if min_length <= 1:
        return raw
    return F.filter(raw, lambda t: F.length(t) >= min_length)


def strip_non_letters(token: Column | str) -> Column:
    """The token with every non-letter character removed."""
    return F.regexp_replace(_col(token), NON_LETTER_PATTERN, "")


def non_null_tokens(tokens: Column | str) -> Column:
    """The array without NULL elements; a NULL array becomes empty."""
    return F.filter(F.coalesce(_col(tokens), F.array().cast("array<string>")), lambda t: t.isNotNull())


def distinct_tokens(tokens: Column | str) -> Column:
    """First occurrence of each token, in order; NULL elements dropped."""
    return F.array_distinct(non_null_tokens(tokens))
