"""Spans of pattern matches in a text column, with built-in functions only.

A span is ``(start, kind, end, value)``: code points from 0, ``end``
exclusive, and the number of its kind in a list of kinds, so that sorted spans
follow the order of their starts, then of their kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int,value:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


# Code points in each block of a long text.
BLOCK = 1024


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it within a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it.

    Sums grow within rows of about the square root of all numbers, then the
    rows are shifted: each step of a fold copies its array, and so these stay short.
    """

    def last(sums: Column) -> Column:
        return F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))

    def folded(values: Column, number: Callable[[Column], Column]) -> Column:
        start = F.expr("cast(array() as array<int>)")
        return F.aggregate(values, start, lambda sums, v: F.concat(sums, F.array(last(sums) + number(v))))

    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    rows = F.transform(F.sequence(F.lit(1), F.size(numbers), width), lambda at: folded(F.slice(numbers, at, width), lambda v: v))

    def shifted(rows: Column) -> Column:
        return bound(
            folded(rows, last),
            lambda ends: F.flatten(
                F.transform(rows, lambda row, i: F.transform(row, lambda v: v + F.coalesce(F.get(ends, i - 1), F.lit(0))))
            ),
        )

    return F.when(F.size(numbers) > 0, bound(rows, shifted)).otherwise(F.expr("cast(array() as array<int>)"))


def match_spans(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column], present: Column) -> Column:
    """Spans of the leftmost matches of ``pattern`` that do not overlap.

    A match for which ``valid`` is false is dropped and its characters are not
    tried again.  Texts for which ``present`` is false are known to have no
    match and are not searched.
    """
    # Every match with the text between it and the match before.
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    parts = F.transform(
        F.filter(parts, lambda part: part["value"].isNotNull()),
        lambda part: F.struct((F.char_length(part["gap"]) + F.char_length(part["value"])).alias("size"), part["value"].alias("value")),
    )

    def placed(parts: Column) -> Column:
        return bound(running_sums(parts["size"]), lambda ends: F.transform(parts, lambda part, i: span(part["value"], F.get(ends, i))))

    def span(value: Column, end: Column) -> Column:
        begin = end - F.char_length(value)
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))

    spans = F.filter(bound(parts, placed), lambda s: F.coalesce(valid(s["value"]), F.lit(False)))
    return F.when(present, spans).otherwise(F.expr(NO_SPANS))


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` code points, for ``passage``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def passage(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end``, found without counting from the start of the text."""
    first = F.floor(start / BLOCK).cast("int")
    around = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.substring(around, start - first * BLOCK + 1, end - start)


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """Sorted spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    )


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def replaced(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    nothing = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def merged(ranges: Column, span: Column) -> Column:
        """Only the last range can reach into the next span, as spans are sorted."""
        last = F.get(ranges, F.size(ranges) - 1)
        range_ = F.struct(span["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.concat(ranges, F.array(range_))

    # Ends that never fall, in rows as short as those of running sums.
    width = F.ceil(F.sqrt(F.size(spans))).cast("int")
    rows = F.transform(
        F.sequence(F.lit(1), F.size(spans), width), lambda at: F.aggregate(F.slice(spans, at, width), nothing, merged)
    )

    def reached(rows: Column) -> Column:
        tops = F.aggregate(
            rows,
            F.expr("array(0)"),
            lambda tops, row: F.concat(
                tops, F.array(F.greatest(F.get(tops, F.size(tops) - 1), F.get(row, F.size(row) - 1)["end"]))
            ),
        )
        raised = lambda tops: F.transform(
            rows,
            lambda row, i: F.transform(
                row, lambda r: F.struct(r["start"].alias("start"), F.greatest(r["end"], F.get(tops, i)).alias("end"))
            ),
        )
        return F.flatten(bound(tops, raised))

    def rebuilt(ranges: Column, blocks: Column) -> Column:
        def piece(range_: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ranges, i - 1)["end"], F.lit(0))
            between = F.when(range_["start"] > before, passage(blocks, before, range_["start"])).otherwise("")
            return F.when((range_["start"] >= before), F.concat(between, F.lit(mark))).otherwise("")

        end = F.get(ranges, F.size(ranges) - 1)["end"]
        return F.concat(F.array_join(F.transform(ranges, piece), ""), F.substring(text, end + 1, F.char_length(text)))

    changed = bound(bound(rows, reached), lambda ranges: bound(text_blocks(text), lambda blocks: rebuilt(ranges, blocks)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
