"""Secret scanning with a trigram index.

Each rule is a regular expression.  Its syntax tree tells which strings every
match must contain, and so which trigrams: a rule becomes alternatives, each a
set of trigrams that all have to occur.  An inverted index lists the documents
in which each of these trigrams occurs; intersecting its lists leaves the few
documents that a rule has to search.  A rule without mandatory trigrams, such
as a long hexadecimal number, searches every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.spans import count_of, listed, match_spans, replaced
from textloom.llm.tables import Workspace, documents
from textloom.operators.joins import broadcast_if_small

# Sets of more strings than this are not followed while deriving trigrams.
MOST_STRINGS = 32
REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A secret's pattern, and what must hold for a match to count."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""

RULES = (
    Rule("assign", ASSIGNED, lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= 6),
    Rule("access", r"AKIA[A-Z0-9]++", lambda match: F.length(match) >= 20),
    Rule("hex", r"[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
)


def _strings(tree) -> tuple[set[str] | None, list[set[str]]]:
    """All strings a pattern can match, if they are few, and sets of which every match has a member inside."""
    exact: set[str] | None = {""}
    inside: list[set[str]] = []
    for kind, value in tree:
        found: set[str] | None = None
        if kind is syntax.LITERAL:
            found = {chr(value)}
        elif kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            found = {chr(v) for _, v in value}
        elif kind is syntax.SUBPATTERN:
            found, more = _strings(value[3])
            inside += more
        elif kind is syntax.BRANCH:
            branches = [_strings(branch)[0] for branch in value[1]]
            found = None if None in branches else set().union(*branches)
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            low, high, repeated = value
            once, more = _strings(repeated)
            if low > 0:
                inside += more
            if high == 1 and once is not None:
                found = once | {""}
        joined = {a + b for a, b in product(exact, found)} if exact is not None and found else None
        if joined is not None and len(joined) <= MOST_STRINGS:
            exact = joined
            continue
        # The strings gathered so far end here; what follows starts anew.
        inside.append(exact or set())
        exact = found if found and len(found) <= MOST_STRINGS else {""}
        if not found:
            inside.append(set())
    inside.append(exact or set())
    whole = exact if all(not part or part == {""} for part in inside[:-1]) and _is_finite(tree) else None
    return whole, inside


def _is_finite(tree) -> bool:
    """Whether a pattern is built of characters, choices and optional parts only."""
    for kind, value in tree:
        if kind is syntax.SUBPATTERN and not _is_finite(value[3]):
            return False
        if kind is syntax.BRANCH and not all(map(_is_finite, value[1])):
            return False
        if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT) and value[1] != 1:
            return False
        if kind is syntax.IN and not all(k is syntax.LITERAL for k, _ in value):
            return False
        if kind not in (syntax.LITERAL, syntax.IN, syntax.SUBPATTERN, syntax.BRANCH, syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            return False
    return True


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case, of which each match of ``pattern`` contains one in full.

    An empty list means that no trigram is mandatory.
    """
    choices = []
    for strings in _strings(_parser.parse(pattern))[1]:
        grams = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        if grams and frozenset() not in grams:
            choices.append(grams)
    # The part with the longest shortest string is the most selective one.
    best = max(choices, key=lambda grams: min(map(len, grams)), default=set())
    return sorted(best, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...], space: Workspace) -> DataFrame:
    """``(doc_id, rules)``: the rules, one bit each, whose trigrams a document's text has."""
    wanted = [(i, c, gram) for i, rule in enumerate(rules) for c, grams in enumerate(trigram_query(rule.pattern)) for gram in grams]
    every = sorted({gram for _, _, gram in wanted})
    lowered = docs.where("text is not null").select("doc_id", F.lower("text").alias("text"))
    occurring = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in every)))
    index = space.keep(lowered.select("doc_id", F.explode(occurring).alias("trigram")), "trigram-index")
    clauses = docs.sparkSession.createDataFrame(wanted, "rule int, clause int, trigram string")
    sizes = clauses.groupBy("rule", "clause").agg(F.count("*").alias("size"))
    met = (
        index.distinct()
        .join(F.broadcast(clauses), "trigram")
        .groupBy("doc_id", "rule", "clause")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(sizes), ["rule", "clause"])
        .where("n = size")
    )
    return space.keep(met.groupBy("doc_id").agg(F.expr("bit_or(shiftleft(1L, rule))").alias("rules")), "candidates")


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: the sorted spans of every rule's matches.

    Every row returns one row.  Rows without ``doc_id`` or with a repeated one
    are searched like the others.  A NULL text has no spans.  A column that is
    already called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    found = candidates(docs, rules, Workspace(docs.sparkSession, "secrets"))
    found = broadcast_if_small(found.select(F.col("doc_id").alias("_found_id"), F.col("rules").alias("_found_rules")))
    searched = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")
    text = F.coalesce("text", F.lit(""))
    spans = []
    for i, rule in enumerate(rules):
        indexed = F.coalesce(F.col("_found_rules").bitwiseAND(F.lit(1 << i)) != 0, F.lit(False))
        present = indexed if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        spans.append(match_spans(text, rule.pattern, i, rule.valid, present))
    return searched.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_found_id", "_found_rules")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars`` brought up to date.

    All rows stay.  Texts without secrets and all other columns are unchanged.
    """
    found = with_secrets(docs)
    text = found.select("*", replaced(F.col("text"), F.col("secrets"), REDACTED).alias("_text"))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        length = F.char_length("_text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("secrets") > 0, length).otherwise(F.col("n_chars"))
    return text.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    names, basic = [rule.name for rule in RULES], ("assign", "access", "hex")
    found = with_secrets(documents(spark, data_dir, "doc_id", "text"))
    first = F.filter("secrets", lambda s: s["kind"] < len(basic))
    return found.select(
        "doc_id",
        *(count_of(F.col("secrets"), i).alias(f"n_{name}") for i, name in enumerate(basic)),
        F.sha2(listed(first, names), 256).alias("base_sha256"),
        listed(F.col("secrets"), names).alias("spans"),
    )
