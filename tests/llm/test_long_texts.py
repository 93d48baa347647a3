"""Long texts full of matches; all numbers and credentials are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from textloom.llm import personal_data, secrets
from textloom.llm.spans import SPAN, replaced, running_sums


def table(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_running_sums(spark):
    rng = random.Random(2)
    lists = [[rng.randint(0, 9) for _ in range(n)] for n in (0, 1, 2, 3, 10, 101)]
    found = spark.createDataFrame([(x,) for x in lists], "x array<int>").select("x", running_sums(F.col("x")).alias("sums"))
    for row in found.collect():
        assert row["sums"] == [sum(row["x"][: i + 1]) for i in range(len(row["x"]))]


def test_overlapping_spans_are_replaced_once(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(60):
        text = "".join(rng.choices("aé中😀 ", k=rng.choice((20, 3000))))
        starts = sorted(rng.randrange(len(text) - 5) for _ in range(rng.randint(0, 12)))
        spans = [(start, 0, start + rng.randint(1, 5 if rng.random() < 0.8 else len(text) - start), "") for start in starts]
        rows.append((text, spans))
    found = spark.createDataFrame(rows, f"text string, spans array<{SPAN}>").select(
        "*", replaced(F.col("text"), F.col("spans"), "#").alias("after")
    )
    for row in found.collect():
        at, out = 0, ""
        for start, _, end, _ in row["spans"]:
            if start >= at:
                out += row["text"][at:start] + "#"
            at = max(at, end)
        assert row["after"] == out + row["text"][at:]


def test_a_long_text_of_numbers(spark):
    text = " ".join(str(100 + i % 900) for i in range(100_000)) + " mail a.b@example.org"
    found = personal_data.with_personal_data(table(spark, text)).first()["spans"]
    # Numbers with single spaces between them are one match, too long for a card.
    assert [(s["start"], s["value"]) for s in found] == [(len(text) - 15, "a.b@example.org")]


def test_a_long_text_of_secrets(spark):
    text = "".join(f"é token=abc{i:07d}\n" for i in range(40_000))
    docs = table(spark, text, "no such thing")
    found = {r["doc_id"]: r["secrets"] for r in secrets.with_secrets(docs).collect()}
    assert [(s["start"], s["end"]) for s in found[0]] == [m.span() for m in re.finditer("token=[a-z0-9]+", text)]
    after = {r["doc_id"]: r["text"] for r in secrets.redacted(docs).collect()}
    assert after == {0: "é [secret]\n" * 40_000, 1: "no such thing"}
