"""Byte pairs of long runs without a break, made up for the tests."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from textloom.llm import byte_pairs, words


@pytest.fixture(scope="module")
def plain():
    lines = map(bytes.split, byte_pairs.default_ranks().splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encoded(*texts):
    return byte_pairs._codec(byte_pairs.default_ranks()).encode(pa.array(texts)).to_pylist()


@pytest.mark.parametrize("letters", ["0123456789", "01", "x", "etaoin", "abcdefghijklmnopqrstuvwxyz", "=-_*", "éèa", "中文字"])
def test_long_runs_equal_tiktoken(plain, letters):
    rng = random.Random(letters)
    texts = ["".join(rng.choices(letters, k=size)) for size in (70, 400, 401, 3000)]
    assert encoded(*texts) == [plain.encode_ordinary(text) for text in texts]


def test_a_word_of_a_million_letters_is_encoded():
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    ids = encoded(text)[0]
    codec = byte_pairs._codec(byte_pairs.default_ranks())
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == text.encode()


def test_mirrored_patterns_keep_their_own_ids(plain):
    # Running sums modulo a power of two give these two words the same value.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    assert encoded(*texts) == [plain.encode_ordinary(text) for text in texts]
    assert len(np.unique(words.hashed_words(pa.array(texts))[0])) == 2


def test_working_memory_does_not_follow_the_batch():
    """Made-up texts of 4 MB in one batch are encoded a small block at a time."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": ["some words" * 100] * 4000})
    sizes = [sum(map(len, block["text"].to_pylist())) for block in words.blocks(batch, limit=byte_pairs.BLOCK_BYTES)]
    assert sum(sizes) == 4_000_000 and max(sizes) <= 512 << 10
