"""Positions of pattern matches as column expressions.

Spark can list the matches of a pattern and the text between them, but not
their positions.  Both lists come in the same order, so running sums of
their lengths give the positions, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 24
"""Characters kept on either side of a match."""
BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def totals_before(values: Column) -> Column:
    """For each value of a non-empty array the sum of those before it.

    Blocks are summed on their own first, so that long arrays don't take
    time with the square of their length.
    """
    def summed(items: Column, of: Callable[[Column], Column]) -> Column:
        return F.aggregate(items, F.array(F.lit(0)),
                           lambda s, x: F.array_append(s, F.element_at(s, -1) + of(x)))

    def blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int"))
        return F.transform(starts, lambda b: summed(F.slice(v, b * BLOCK + 1, BLOCK), lambda x: x))

    def placed(b: Column) -> Column:
        before = summed(b, lambda x: F.element_at(x, -1))
        return F.flatten(F.zip_with(b, F.slice(before, F.lit(1), F.size(b)), lambda x, o: F.transform(
            F.slice(x, F.lit(1), F.size(x) - 1), lambda y: y + o)))

    return bind(values, lambda v: bind(blocks(v), placed))


def has(text: Column, pattern: str, needs: str) -> Column:
    """Whether a text matches ``pattern``.

    ``needs`` has characters of which a match has at least one, or is
    empty; texts without any are told apart by a fast search.
    """
    some = F.lit(not needs)
    for c in needs:
        some = some | F.contains(text, F.lit(c))
    return some & text.rlike(pattern)


def find(text: Column, kind: str, pattern: str, needs: str = "") -> Column:
    """The leftmost matches that don't overlap, in order; ``needs`` is as for ``has``.

    An array of structs ``kind, start, end, match, before, after``;
    ``end`` is exclusive and the last two have the text around the match.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def rows(b: Column) -> Column:
        m, t = b["matches"], b["between"]
        lengths = F.zip_with(m, F.slice(t, F.lit(1), F.size(m)), lambda x, y: F.length(x) + F.length(y))
        return bind(totals_before(lengths), lambda sums: F.transform(m, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), (sums[i] + F.length(t[i])).alias("start"),
            (sums[i] + F.length(t[i]) + F.length(x)).alias("end"), x.alias("match"),
            F.right(t[i], F.lit(CONTEXT)).alias("before"), F.left(t[i + 1], F.lit(CONTEXT)).alias("after"))))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,before:string,after:string>>")
    return F.when(has(text, pattern, needs), bind(
        F.struct(matches.alias("matches"), between.alias("between")), rows)).otherwise(none)


def replace(text: Column, pattern: str, new: Callable[[Column], Column], needs: str = "") -> Column:
    """The text with each match of a pattern replaced by what ``new`` makes of it."""
    def joined(b: Column) -> Column:
        return F.array_join(F.zip_with(b["between"], b["matches"], lambda t, m: F.concat(
            t, F.coalesce(new(m), F.lit("")))), "")

    def replaced(t: Column) -> Column:
        parts = F.struct(F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("matches"),
                         F.split(t, pattern, -1).alias("between"))
        return F.when(has(t, pattern, needs), bind(parts, joined)).otherwise(t)

    return bind(text, replaced)


def written(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by start and then kind as listed."""
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
