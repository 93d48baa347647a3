"""Personal data in texts: fixed patterns, and identifiers learnt from their contexts.

Mail addresses, network addresses, card and phone numbers are found by their
form.  They are also the seeds of a bootstrap: the two words before a seed are
a lexical pattern, and patterns and the words with a digit that follow them form
a graph.  A pattern is trusted as far as what follows it is trusted, and a word
as far as the best pattern before it is; both are scored in turn.  Patterns that
end with a high confidence mark the words with a digit after them as
identifiers, whatever their form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.spans import NO_SPANS, bound, count_of, listed, match_spans, passage, text_blocks
from textloom.llm.tables import Workspace, documents

KINDS = ("email", "ip", "card", "phone", "identifier")
IDENTIFIER = KINDS.index("identifier")

# The patterns are possessive, and start where a run of their characters starts or the last match
# ended: they match the same text as plain ones, in time proportional to its length.
LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A whole word of letters, digits, hyphens and underscores with a digit in it.  Marks between two
# digits belong to it, as in 12/345/678, so that no identifier is found in part.
INSIDE = r"\p{L}\p{M}\p{N}_\-"
NUMBERED = (
    rf"(?<![{INSIDE}])[\p{{L}}\p{{M}}\p{{Nl}}\p{{No}}_\-]*+\p{{Nd}}[{INSIDE}]*+"
    rf"(?:(?<=\p{{Nd}})[.,:/](?=\p{{Nd}})[{INSIDE}]++)*+"
)

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

SPACE = r"[\s\p{Z}]"
CONTEXT = r"(?<=[\s\p{Z}])([^\s\p{Z}]++[\s\p{Z}]++[^\s\p{Z}]++)[\s\p{Z}]*+$"
# The two words are looked for in so many characters first, then in all the text before the span.
NEAR = (64, 1024, 16_384)
# Longer patterns are kept as a digest.
LONG_PATTERN = 64
ROUNDS = 3
TRUSTED = 0.8
# A pattern needs this many different things after it; the imaginary untrusted one holds down rare patterns.
LEAST_INSTANCES = 4


def passes_luhn(match: Column) -> Column:
    """Whether 12 to 19 digits, other characters aside, have a valid check digit."""
    digits = F.reverse(F.regexp_replace(match, "[^0-9]", ""))
    doubled = F.expr("array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)")
    values = F.transform(
        F.split(digits, ""), lambda d, i: F.when(i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int"))
    )
    total = F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def is_address(match: Column) -> Column:
    return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")


def is_phone(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)


def known_spans(text: Column) -> Column:
    """Sorted spans of the four fixed kinds."""
    always = lambda match: F.lit(True)
    return F.array_sort(
        F.concat(
            match_spans(text, EMAIL, 0, always, text.contains("@")),
            match_spans(text, IP, 1, is_address, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")),
            match_spans(text, CARD, 2, passes_luhn, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
            match_spans(text, PHONE, 3, is_phone, text.contains("+")),
        )
    )


def _with_context(blocks: Column, span: Column) -> Column:
    """A span with the two words before it, in lower case; NULL unless both are there.

    White space of any length and kind counts as one space.
    """

    def within(characters: Column) -> Column:
        begin = F.greatest(span["start"] - characters, F.lit(0))
        # The start of the text ends a word like white space does.
        edge = F.when(begin == 0, " ").otherwise("")
        before = F.concat(edge, passage(blocks, begin, span["start"]))
        return F.nullif(F.regexp_extract(before, CONTEXT, 1), F.lit(""))

    farther = [F.when(span["start"] > near, within(F.lit(after))) for near, after in zip(NEAR, NEAR[1:])]
    last = F.when(span["start"] > NEAR[-1], within(span["start"]))
    found = F.lower(F.regexp_replace(F.coalesce(within(F.lit(NEAR[0])), *farther, last), f"{SPACE}+", " "))
    pattern = F.when(F.char_length(found) > LONG_PATTERN, F.sha2(found, 256)).otherwise(found)
    return F.struct(span.alias("span"), pattern.alias("pattern"))


def trusted_patterns(mentions: DataFrame, space: Workspace) -> DataFrame:
    """``(pattern, confidence)`` of the patterns that mostly stand before personal data.

    ``mentions(pattern, value, seed)`` are the edges of the graph; repeated
    edges count once, so copies of a document add no confidence.
    """
    edges = mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    edges = space.keep(edges, "edges")
    # Only a pattern with enough neighbours can become trusted; the others have no part in the scores.
    large = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.max("seed").alias("seed")).where(f"n >= {LEAST_INSTANCES} and seed")
    edges = space.keep(edges.join(space.keep(large.select("pattern"), "frequent-patterns"), "pattern"), "graph")
    trust = edges.select("pattern", "value", F.col("seed").cast("double").alias("trust"))
    for last in reversed(range(ROUNDS)):
        patterns = trust.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 1)).alias("confidence"))
        patterns = space.keep(patterns, "patterns")
        if last:
            scored = edges.join(patterns, "pattern")
            # The best pattern counts. In a sum, numbers such as 5 would gain trust from many weak patterns.
            best = scored.groupBy("value").agg(F.max("confidence").alias("best"))
            trust = edges.join(space.keep(best, "instances"), "value").select(
                "pattern", "value", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("trust")
            )
    return patterns.where(F.col("confidence") >= TRUSTED)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs(doc_id, text)``.

    The spans of the fixed kinds are always there; identifiers found by
    context never overlap them.  A NULL text has no spans.  Rows without a
    ``doc_id`` or with a repeated one are treated like the others.
    """
    space = Workspace(docs.sparkSession, "personal_data")
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumn("known", known_spans(F.col("text")))
    numbered = match_spans(
        F.col("text"), NUMBERED, IDENTIFIER, lambda match: F.lit(True), F.col("text").rlike(r"\p{Nd}")
    )
    free = F.filter(
        numbered, lambda n: ~F.exists("known", lambda k: (k["start"] < n["end"]) & (n["start"] < k["end"]))
    )
    scanned = space.keep(
        found.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "known",
            bound(
                text_blocks(F.col("text")),
                lambda blocks: F.transform(F.concat("known", free), lambda s: _with_context(blocks, s)),
            ).alias("mentions"),
        ),
        "scanned",
    )
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.span", "m.pattern")
    edges = mentions.select("pattern", F.col("span.value").alias("value"), (F.col("span.kind") < IDENTIFIER).alias("seed"))
    patterns = space.keep(trusted_patterns(edges, space), "trusted")
    new = mentions.where(F.col("span.kind") == IDENTIFIER).join(patterns, "pattern")
    new = space.keep(new.groupBy("row").agg(F.collect_list("span").alias("new")), "identifiers")
    return scanned.join(new, "row", "left").select(
        "doc_id", F.array_sort(F.concat("known", F.coalesce("new", F.expr(NO_SPANS)))).alias("spans")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in every document."""
    found = with_personal_data(documents(spark, data_dir, "doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < IDENTIFIER)
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), i).alias(f"n_{name}") for i, name in enumerate(KINDS[:IDENTIFIER])),
        F.sha2(listed(known, KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
