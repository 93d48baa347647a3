"""Column-level helpers: missing-value markers and text functions."""

from textloom.functions.missing import MISSING_MARKERS, CSV_NA_MARKERS, is_missing, present_or_null
from textloom.functions.text import (
    TOKEN_PATTERN,
    NON_LETTER_PATTERN,
    tokenize,
    strip_non_letters,
    distinct_tokens,
    non_null_tokens,
)

__all__ = [
    "MISSING_MARKERS",
    "CSV_NA_MARKERS",
    "is_missing",
    "present_or_null",
    "TOKEN_PATTERN",
    "NON_LETTER_PATTERN",
    "tokenize",
    "strip_non_letters",
    "distinct_tokens",
    "non_null_tokens",
]
