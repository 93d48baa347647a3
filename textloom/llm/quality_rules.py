"""Quality rules applied as a short-circuit cascade.

Every rule is a Boolean expression on the text that rejects a document.  Rules
differ in what they cost and in how much they reject, so both are measured on
a sample, and the cascade tries first what rejects most per unit of time.  A
document leaves the cascade with the first rule that rejects it; the rules
after that are not evaluated for it.  The order changes the time and the rule
that is named, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import Workspace, documents

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SAMPLE_ROWS = 500


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL)).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _with_value(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint")


def _with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in an array of words.

    Windows are sorted by their hash and then their position, so equal windows
    become neighbours; neighbours count when their words are equal.
    """
    windows = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(
        windows,
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def covered(ordered: Column) -> Column:
        """Words in the windows whose key is followed by that of an equal window, and in those windows."""
        places = F.filter(
            F.transform(
                ordered,
                lambda key, i: F.when(key["hash"] == F.get(ordered, i + 1)["hash"], F.array(key["at"], F.get(ordered, i + 1)["at"])),
            ),
            lambda p: p.isNotNull(),
        )
        equal = F.filter(
            places, lambda p: F.slice(words, p[0] + 1, 3) == F.slice(words, p[1] + 1, 3)
        )
        inside = F.transform(F.flatten(equal), lambda place: F.array(place, place + 1, place + 2))
        return F.size(F.array_distinct(F.flatten(inside)))

    return _with_value(F.sort_array(keys), covered).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """A name and the expression that is true for the texts it rejects."""

    name: str
    rejects: Column


def standard_rules() -> tuple[Rule, ...]:
    """Rules for the rows that ``counted`` returns."""
    text, letters = F.col("text"), F.col("word_chars")
    return (
        Rule("symbols", F.col("n_symbols") * 10 > letters),
        Rule("capitals", (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}+", ""))) * 2 > letters),
        Rule("long_words", letters > F.col("n_words") * 25),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n"))),
    )


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by rejected share per second, measured on the rows of ``sample``."""

    def measured(rule: Rule) -> float:
        counted = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int")))
        counted.first()  # compiles the expression
        begin = time.perf_counter()
        rejected = counted.first()[0] or 0.0
        return rejected / (time.perf_counter() - begin)

    return sorted(rules, key=measured, reverse=True)


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects a row, else NULL; later rules are not evaluated."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.rejects, F.lit(rule.name))
    return cascade.otherwise(F.lit(None).cast("string"))


def counted(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, words)`` and the counts of every text; a NULL text counts as empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    return docs.select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
    )


def judged(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with its counts, the verdict and the rule behind it.

    Texts under 50 words, or with more than half their words in repeated
    windows, fail whatever the cascade says.  Every row returns one row.
    """
    docs = docs.select("doc_id", "text")
    # ``take`` reads only as many partitions as it needs; the sample sets an order, not a result.
    sample = docs.sparkSession.createDataFrame(docs.take(SAMPLE_ROWS), docs.schema)
    sample = Workspace(docs.sparkSession, "quality_rules").keep(counted(sample), "sample")
    rule = first_rejection(order_rules(sample, standard_rules()))
    rows = counted(docs)
    rows = rows.withColumn("n_repeat_words", repeated_words(F.col("words"))).withColumn("rule", rule).drop("text", "words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what the quality rules look at in every document, and decide whether to keep it."""
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    return judged(documents(spark, data_dir, "doc_id", "text")).select(*columns)
