"""Positions of pattern matches, with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches are placed in blocks, so that a text with very many of them does not
# copy one growing array per match.
BLOCK = 256


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as array<struct<start, end, value, before>>.

    ``start`` and ``end`` count code points from 0, ``end`` exclusive, and
    ``before`` holds up to 60 characters between the match and the last one.  The
    pattern must not match the empty string.  A text without matches gives an
    empty array.
    """
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda g, m: F.struct(
        F.length(g).cast("long").alias("gap"), F.substr(g, F.lit(-60)).alias("before"), m.alias("value")))
    steps = F.filter(steps, lambda s: s["value"].isNotNull())
    placed = bound(steps, lambda s: F.flatten(_shifted(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(s) - 1, F.lit(0)), F.lit(BLOCK)),
        lambda first: _placed(F.slice(s, first + 1, BLOCK))))))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def _placed(steps: Column) -> Column:
    """Spans of one block, counted from the block's own start, and the block's length."""
    def place(acc, s):
        start = acc["length"] + s["gap"]
        end = start + F.length(s["value"])
        span = F.struct(start.alias("start"), end.alias("end"), s["value"].alias("value"), s["before"].alias("before"))
        return F.struct(end.alias("length"), F.array_append(acc["spans"], span).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("length"), F.array().cast(SPANS).alias("spans")), place)


def _shifted(blocks: Column) -> Column:
    """The blocks' spans, each moved by the length of the blocks before it."""
    def shift(acc, b):
        moved = F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + acc["length"]).alias("start"), (s["end"] + acc["length"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((acc["length"] + b["length"]).alias("length"), F.array_append(acc["blocks"], moved).alias("blocks"))

    start = F.struct(F.lit(0).cast("long").alias("length"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    return F.aggregate(blocks, start, shift, lambda acc: acc["blocks"])


def written(spans: Column) -> Column:
    """Spans with a kind as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, kind: str, rank: int) -> Column:
    """Spans with their kind and its rank, as array<struct<rank, start, end, kind>>."""
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def overlapped(start: Column, end: Column, spans: Column) -> Column:
    """Whether any of the spans shares a character with ``[start, end)``."""
    return F.exists(spans, lambda b: (b["start"] < end) & (start < b["end"]))
