"""Fingerprints of texts by locally consistent parsing.

A text is cut into short phrases, the phrases into longer phrases, and so on.
Where a phrase ends depends only on a few symbols around that place: every
symbol gets a small label by deterministic coin tossing, which notes the
lowest bit in which it differs from the symbol before it, and a phrase starts
at each label above both of its neighbours.  Equal passages are therefore cut
alike wherever they stand in a text, but for a few phrases at their ends, and
a phrase's name is a hash of the symbols in it.

The fingerprint keeps the names of one level of phrases and of the level below
it: the longest phrases of which the text has enough.  Texts of similar length
share a level, and the share of equal names on it tells how alike they are.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from textloom.llm import words

# The level is the highest on which a text has this many phrases.
LEAST_PHRASES = 32
# Of more names than this on a level, the smallest are kept.
NAMES_PER_LEVEL = 64

_random = np.random.default_rng(20_250_311)
# Phrases have at most 11 symbols: between two peaks, the labels 0 to 5 fall and rise once.
_PLACES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_RUN, _RUN_LENGTH = _random.integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)


def _tossed(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Labels for symbols: twice the lowest place where they differ from those before, plus their bit there."""
    differing = symbols ^ before
    place = np.bitwise_count(~differing & (differing - np.uint64(1))).astype(np.uint64)
    return (np.uint64(2) * place + ((symbols >> place) & np.uint64(1))).astype(np.uint8)


_small = np.arange(128, dtype=np.uint64)
_TOSSED_LABELS = _tossed(np.repeat(_small, 128), np.tile(_small, 128)).reshape(128, 128)


def _starts(rows: np.ndarray) -> np.ndarray:
    """Marks the first symbol of every row."""
    first = np.zeros(rows[-1], dtype=bool)
    first[rows[:-1][np.diff(rows) > 0]] = True
    return first


def longer_phrases(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the symbols of every row to phrases; returns their names and the new offsets of the rows."""
    if not len(names):
        return names, rows
    # A run of equal symbols becomes one symbol, so neighbours always differ.
    new = _starts(rows)
    new[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
    names = names[starts]
    names = np.where(lengths > 1, words.mix(names * _RUN + lengths * _RUN_LENGTH), names)
    rows = np.searchsorted(starts, rows)

    # The first symbol of a row is compared with its own opposite.
    first = _starts(rows)
    before = np.roll(names, 1)
    before[first] = ~names[first]
    labels = _tossed(names, before)
    # 64 bits give 128 labels; three more tosses leave 14, 8 and 6.
    for _ in range(3):
        before = np.roll(labels, 1)
        before[first] = labels[first] ^ 1
        labels = _TOSSED_LABELS[labels, before]

    # Neither the first nor the last symbol of a row is a peak.
    cut = first.copy()
    inner = ~first[1:-1] & ~first[2:]
    cut[1:-1] |= inner & (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    starts = np.flatnonzero(cut)
    place = np.arange(len(names)) - starts[np.cumsum(cut) - 1]
    return words.mix(np.add.reduceat(names * _PLACES[place], starts)), np.searchsorted(starts, rows)


def _kept(names: np.ndarray) -> str:
    """The smallest names, shortened to 32 bits, in base 64."""
    return base64.b64encode(np.unique(names >> np.uint64(32))[:NAMES_PER_LEVEL].astype("<u4").tobytes()).decode()


def _fingerprints(texts: list[str]) -> list[str]:
    rows = np.cumsum([0, *map(len, texts)])
    below = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64), rows
    here = longer_phrases(*below)
    found: list[str] = [""] * len(texts)
    open_rows, level = np.arange(len(texts)), 1
    while len(open_rows):
        above = longer_phrases(*here)
        enough = np.diff(above[1])[open_rows] >= LEAST_PHRASES
        for row in open_rows[~enough].tolist():
            levels = (here, below) if level > 1 else (here,)
            found[row] = ":".join([str(level), *(_kept(names[ends[row] : ends[row + 1]]) for names, ends in levels)])
        open_rows, level, below, here = open_rows[enough], level + 1, here, above
    return found


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column: the level and the names kept of it and of the one below.

    Equal texts have equal fingerprints.  NULL counts as the empty text.
    """
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    found = (_fingerprints([text or "" for text in block["text"].to_pylist()]) for block in words.blocks(batch))
    return pa.array([value for values in found for value in values], pa.string())


def _names(value: str) -> dict[int, np.ndarray]:
    level, *kept = value.split(":")
    return {int(level) - i: np.frombuffer(base64.b64decode(names), dtype="<u4") for i, names in enumerate(kept)}


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    left, right = _names(a), _names(b)
    shared = left.keys() & right.keys()
    if not shared:
        return 0.0
    left, right = left[max(shared)], right[max(shared)]
    # A full list says nothing about names above its last one.
    full = [names[-1] for names in (left, right) if len(names) == NAMES_PER_LEVEL]
    if full:
        left, right = left[left <= min(full)], right[right <= min(full)]
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / max(1, len(left) + len(right) - common)


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike the texts of two fingerprint columns are, from 0 to 1 for equal ones.

    It estimates the share of phrases that both texts have.  Texts that differ
    so much in length that their fingerprints share no level get 0.  It is
    NULL where a fingerprint is.
    """
    pairs = zip(left.to_pylist(), right.to_pylist())
    return pa.array([None if a is None or b is None else _alike(a, b) for a, b in pairs], pa.float64())
