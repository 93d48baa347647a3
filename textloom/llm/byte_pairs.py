"""Byte-level BPE encoding and decoding with recursive queries.

Texts are cut into pieces by the split pattern that belongs to the rank files.
Inside each Spark task a DuckDB query encodes the distinct pieces: its rows are
(piece, position, token) and start from single bytes.  Every step joins
neighbouring tokens with the merge table and contracts the leftmost pair of
lowest rank in each piece, until no piece has a pair left to merge.  Pieces are
first cut between bytes that are neighbours in no token of the vocabulary: no
merge can cross such a place, so both sides encode on their own.  Decoding
joins token ids with the vocabulary and concatenates their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import words
from textloom.llm.tables import documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# A contraction, else letters, digits or other signs with one space before them, else white space;
# of white space before a word the last character stands apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Pieces that one query encodes, pieces whose tokens a worker remembers, and ids that one query decodes.
PIECES_PER_QUERY = 20_000
REMEMBERED_PIECES = 200_000
# Longer pieces are encoded by the query that contracts many pairs at a time.
LONG_PIECE_BYTES = 64
IDS_PER_QUERY = 1_000_000
# Texts are encoded in blocks of about this many bytes; the arrays of a block take many times as much.
BLOCK_BYTES = 512 << 10

# A pair's rank is the id of its joined bytes.  All its occurrences in a piece can be contracted at once,
# with the same result as one by one from the left, unless the merged token and a neighbour can join into
# a token of lower rank: those pairs are `careful` and contract once per step.
MERGE_TABLE = """
CREATE TABLE merges AS
WITH cuts AS (
    SELECT id, spelled, unnest(range(2, length(spelled), 2)) AS cut FROM vocabulary
), halves AS (
    SELECT a.id AS first, b.id AS second, c.id AS merged
    FROM cuts c
    JOIN vocabulary a ON a.spelled = left(c.spelled, c.cut)
    JOIN vocabulary b ON b.spelled = substr(c.spelled, c.cut + 1)
), early AS (
    SELECT first AS id FROM halves WHERE merged < first UNION SELECT second FROM halves WHERE merged < second
)
SELECT (first::BIGINT << 32) + second AS pair, merged, merged IN (SELECT id FROM early) AS careful FROM halves
"""

# One step on all pieces that are still open; `{chosen}` marks the tokens that join the one after them.
_ENCODE = """
WITH RECURSIVE steps AS (
    SELECT piece, position, token, true AS open FROM bytes
    UNION ALL
    (
    WITH neighbours AS (
        SELECT piece, position, token, CASE WHEN lead(piece) OVER place = piece THEN lead(token) OVER place END AS next
        FROM steps WHERE open WINDOW place AS (ORDER BY position)
    ), pairs AS (
        SELECT n.piece, n.position, n.token, m.merged, m.careful
        FROM neighbours n LEFT JOIN merges m ON m.pair = (n.token::BIGINT << 32) + n.next
    ), best AS (
        SELECT piece AS of_piece, min((merged::BIGINT << 32) + position) AS best FROM pairs GROUP BY piece
    ), {chosen}, contracted AS (
        SELECT *, lag(joined, 1, false) OVER (ORDER BY position) AS taken FROM chosen
    )
    SELECT piece, position, CASE WHEN joined THEN merged ELSE token END, open FROM contracted WHERE NOT taken
    )
)
SELECT piece, token FROM steps WHERE NOT open ORDER BY piece, position
"""

ENCODE_PIECES = _ENCODE.format(
    chosen="""chosen AS (
        SELECT piece, position, token, merged, best IS NOT NULL AS open,
            coalesce(position = best & 4294967295, false) AS joined
        FROM pairs JOIN best ON of_piece = piece
    )"""
)

# For long pieces, which would take as many steps as they have pairs: contracts every pair with none of lower
# rank within `reach` tokens, twice the length of the longest token.  A merge that takes one of its tokens first,
# or one of those that join it at once, would have to come from such a pair.  Of overlapping pairs of equal rank
# every other one is contracted; a careful pair waits for those of equal rank before it.
ENCODE_LONG_PIECES = _ENCODE.format(
    chosen="""lowest AS (
        SELECT piece, position, token, merged, best IS NOT NULL AS open, row_number() OVER (ORDER BY position) AS row,
            merged IS DISTINCT FROM lag(merged) OVER (ORDER BY position) AS fresh,
            coalesce(merged <= min(merged) OVER (ORDER BY position ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING) AND NOT
                (careful AND merged IS NOT DISTINCT FROM min(merged) OVER (ORDER BY position ROWS BETWEEN $reach PRECEDING AND 1 PRECEDING)), false) AS safe
        FROM pairs JOIN best ON of_piece = piece
    ), runs AS (
        SELECT *, max(CASE WHEN fresh THEN row END) OVER before AS first, max(CASE WHEN NOT safe THEN row END) OVER before AS unsafe
        FROM lowest WINDOW before AS (ORDER BY position ROWS UNBOUNDED PRECEDING)
    ), chosen AS (
        SELECT piece, position, token, merged, open, safe AND coalesce(unsafe < first, true) AND (row - first) % 2 = 0 AS joined
        FROM runs
    )"""
)

DECODE_IDS = """
SELECT document, unhex(string_agg(spelled, '' ORDER BY position)) AS bytes
FROM ids JOIN vocabulary USING (id)
GROUP BY document
"""

_OTHER, _LETTER, _NUMBER, _SPACE, _BLANK, _EDGE = range(6)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    places = np.array(points)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_BLANK, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            classes[places[found.start() : found.end()]] = kind
    classes[0x20] = _SPACE
    return classes


def split_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts by the split pattern.

    Returns the joined code points, where each text is followed by one more
    character, the start of every piece, and the offsets of each text's
    pieces.  A piece ends where the next starts; the one after each text's
    last piece is the added character.
    """
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype=np.uint32)
    edges = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds = _character_classes()[points]
    kinds[edges] = _EDGE
    before = np.concatenate([[np.uint8(_EDGE)], kinds[:-1]])
    after = np.concatenate([kinds[1:], [np.uint8(_EDGE)]])
    white, white_before = (kinds == _SPACE) | (kinds == _BLANK), (before == _SPACE) | (before == _BLANK)
    first = np.where(white, ~white_before | (after <= _NUMBER), (before != _SPACE) & (before != kinds))
    first[edges] = True
    marks = np.flatnonzero(first & (points == ord("'")) & (after == _LETTER))
    for ending in CONTRACTIONS:
        fits = marks[marks + len(ending) < len(points)]
        for place, letter in enumerate(ending, 1):
            fits = fits[points[fits + place] == ord(letter)]
        first[fits + 1] = False
        first[fits + 1 + len(ending)] = True
    starts = np.flatnonzero(first)
    return points, starts, np.concatenate([[0], np.searchsorted(starts, edges) + 1])


class BytePairCodec:
    """Encodes and decodes Arrow columns with the ranks of one vocabulary."""

    def __init__(self, vocabulary: pa.Table):
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1; SET memory_limit = '300MB'; SET preserve_insertion_order = true")
        self.db.register("given", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT id, hex(bytes) AS spelled FROM given")
        self.db.execute(MERGE_TABLE)
        self.long_pieces = ENCODE_LONG_PIECES.replace("$reach", str(2 * pc.max(pc.binary_length(vocabulary["bytes"])).as_py()))
        self.decimals = pa.array(map(str, range(pc.max(vocabulary["id"]).as_py() + 1)))
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.neighbours = np.zeros(1 << 16, dtype=bool)
        for token in vocabulary["bytes"].to_pylist():
            for pair in zip(token, token[1:]):
                self.neighbours[(pair[0] << 8) + pair[1]] = True
        for token, spelled in self.db.execute("SELECT id, spelled FROM vocabulary WHERE length(spelled) = 2").fetchall():
            self.byte_ids[int(spelled, 16)] = token
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.tokens = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _encode_pieces(self, points: np.ndarray, sizes: np.ndarray) -> None:
        """Append the tokens of new pieces, given as joined code points, to the remembered ones."""
        widths = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
        ends = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[np.cumsum(sizes)]
        # Parts that no token reaches beyond, and the piece of each.
        first = np.zeros(len(data) + 1, dtype=bool)
        first[1:-1] = ~self.neighbours[(data[:-1].astype(np.uint16) << 8) + data[1:]]
        first[np.concatenate([[0], ends])] = True
        bounds = np.flatnonzero(first)
        piece_of = np.searchsorted(ends, bounds[:-1], side="right")
        lengths = np.diff(bounds)
        counts = np.zeros(len(sizes), dtype=np.int64)
        tokens = []
        for start in range(0, len(lengths), PIECES_PER_QUERY):
            size = lengths[start : start + PIECES_PER_QUERY]
            part = np.repeat(np.arange(start, start + len(size), dtype=np.int32), size)
            token = self.byte_ids[data[bounds[start] : bounds[start] + len(part)]]
            long = lengths[part] > LONG_PIECE_BYTES
            found = [self._contracted(ENCODE_PIECES, part[~long], token[~long])]
            if long.any():
                found.append(self._contracted(self.long_pieces, part[long], token[long]))
            parts = np.concatenate([f["piece"] for f in found])
            counts += np.bincount(piece_of[parts], minlength=len(sizes))
            tokens.append(np.concatenate([f["token"] for f in found])[np.argsort(parts, kind="stable")])
        self.tokens = np.concatenate([self.tokens, *tokens]).astype(np.int32)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _contracted(self, query: str, piece: np.ndarray, token: np.ndarray) -> dict[str, np.ndarray]:
        rows = pa.table({"piece": piece, "position": np.arange(len(piece), dtype=np.int32), "token": token})
        self.db.register("bytes", rows)
        found = self.db.execute(query).fetchnumpy()
        self.db.unregister("bytes")
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; NULL counts as empty."""
        points, starts, rows = split_pieces([text or "" for text in texts.to_pylist()])
        keys = words.hashed_runs(points, starts)
        keys[rows[1:] - 1] = 0
        distinct, first, codes = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_PIECES:
            self._forget()
        places = np.array([self.known.get(key, -1) for key in distinct.tolist()], dtype=np.int64)
        new = np.flatnonzero(places < 0)
        places[new] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(distinct[new].tolist(), places[new].tolist()))
        sizes = np.diff(np.append(starts, len(points)))[first[new]] * (distinct[new] != 0)
        self._encode_pieces(points[_ranges(starts[first[new]], sizes)], sizes)
        begins, sizes = self.ends[:-1][places], np.diff(self.ends)[places]
        counts = sizes[codes]
        offsets = np.concatenate([[0], np.cumsum(counts)])[rows].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.tokens[_ranges(begins[codes], counts)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; an id outside the vocabulary is an error."""
        flat, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        parts, start = [], 0
        while start < len(ids):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + IDS_PER_QUERY, side="right")) - 1)
            sizes = np.diff(offsets[start : stop + 1])
            rows = pa.table(
                {
                    "document": np.repeat(np.arange(stop - start, dtype=np.int32), sizes),
                    "position": np.arange(sizes.sum(), dtype=np.int32),
                    "id": flat[offsets[start] : offsets[stop]],
                }
            )
            self.db.register("ids", rows)
            found = self.db.execute(DECODE_IDS).fetchall()
            self.db.unregister("ids")
            whole = [b""] * (stop - start)
            for document, value in found:
                whole[document] = value
            parts += whole
            start = stop
        return pa.array(parts, pa.binary())


    def listed(self, ids: pa.ListArray) -> pa.Array:
        """Every list of ids as decimal numbers joined by commas."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.decimals.take(ids.values)), ",")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file: one line per token, its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    lines = [line.split() for line in ranks.splitlines() if line]
    ids, tokens = [int(rank) for _, rank in lines], [base64.b64decode(token) for token, _ in lines]
    return BytePairCodec(pa.table({"id": pa.array(ids, pa.int32()), "bytes": pa.array(tokens, pa.binary())}))


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs(doc_id, text)``; a NULL text has no ids."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch, limit=BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([block["doc_id"], _codec(ranks).encode(block["text"])], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, bytes)`` per row of ``encoded(doc_id, ids)``."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _codec(ranks).decode(batch["ids"])], names=["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, bytes binary")


def digests(docs: DataFrame, ranks: bytes, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text of ``docs(doc_id, text)`` and return the digests of both.

    ``ids_sha256`` is that of the decimal ids joined by commas,
    ``decoded_sha256`` that of the decoded bytes, which are the text's own.
    Every row returns one row, whatever its ``doc_id``; a NULL text is empty.
    With ``keep_ids`` the ids themselves follow in a column ``ids``.
    """

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch, limit=BLOCK_BYTES):
                ids = _codec(ranks).encode(block["text"])
                texts = _codec(ranks).decode(ids)
                listed = _codec(ranks).listed(ids).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_id"],
                        pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64)),
                        *(pa.array([hashlib.sha256(x).hexdigest() for x in values.to_pylist()]) for values in (listed, texts)),
                        *([ids] if keep_ids else []),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if keep_ids else [])],
                )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digested, schema)


def default_ranks() -> bytes:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids and return both digests."""
    return digests(documents(spark, data_dir, "doc_id", "text"), default_ranks())
