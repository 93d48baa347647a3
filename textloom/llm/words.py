"""Words and word shingles of Arrow text columns, as 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All words of a block of texts
are hashed together with NumPy, from the UTF-8 bytes: the hash of a word joins
two polynomials of its bytes, modulo two primes, each taken as the difference
of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# A prime below 2**31 and a base for each of the two polynomials of a hash.
_PRIMES = ((2_147_483_647, 1_340_165_273), (2_147_483_629, 987_654_103))
_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(1, 1 << 30, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo ``prime``."""
    found = np.ones(1, dtype=np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found[:n].astype(np.uint32)


@lru_cache(maxsize=1)
def _block_powers() -> list[tuple[np.ndarray, np.ndarray]]:
    return [(_powers(b, p, BLOCK_BYTES + 1), _powers(pow(b, -1, p), p, BLOCK_BYTES + 1)) for p, b in _PRIMES]


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each range of ``codes``, which are numbers from 1 to 2**30."""
    halves = []
    for which, (prime, base) in enumerate(_PRIMES):
        n = len(codes) + 1
        if n <= BLOCK_BYTES + 1:
            power, inverse = _block_powers()[which]
        else:
            power, inverse = _powers(base, prime, n), _powers(pow(base, -1, prime), prime, n)
        sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(codes * power[: n - 1] % np.uint64(prime), out=sums[1:])
        halves.append((sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime))
    return mix(halves[0] + (halves[1] << np.uint64(32)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the offsets of its rows; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of each row's words."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    last = inside[:-1] & ~(inside[1:] & ~first[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, in order, and the offsets of each row's words.

    With ``lower`` the letters A to Z count as a to z.
    """
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_bounds(data, offsets)
    return _hashes(_BYTE_CODES[_LOWER[data] if lower else data], starts, ends), rows


def hashed_runs(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for every run of code points; each run reaches to the next start or the end."""
    return _hashes(points.astype(np.uint64) + np.uint64(1), starts, np.append(starts[1:], len(points)))


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of word shingles as sorted distinct hashes, and the offsets of the rows.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    words, rows = hashed_words(texts)
    counts = np.diff(rows)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(words), dtype=np.uint64)
    left = np.repeat(rows[1:], counts) - np.arange(len(words))
    for place in range(size):
        shingles += np.where(left > place, padded[place : place + len(words)] * _PLACE_CODES[place], np.uint64(0))
    # A short text keeps the shingle at its first word, and its length counts.
    full = left >= size
    whole = np.zeros(len(words), dtype=bool)
    whole[rows[:-1][(counts > 0) & (counts < size)]] = True
    shingles[whole] += left[whole].astype(np.uint64) * _PLACE_CODES[size]
    keep = full | whole
    values = mix(shingles[keep])
    ends = np.concatenate([[0], np.cumsum(keep)])[rows]
    for a, b in zip(ends[:-1], ends[1:]):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[ends[:-1][np.diff(ends) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[ends]
