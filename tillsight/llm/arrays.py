"""Small expressions over arrays and words, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def only(text: Column, chars: str) -> Column:
    """``text`` reduced to the characters of a regular-expression class."""
    return F.regexp_replace(text, f"[^{chars}]+", "")


def indexes(count: Column) -> Column:
    """0 to ``count`` - 1; empty if there are none."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def running_totals(values: Column) -> Column:
    """For each number the sum of those before it.

    Works in blocks, as appending to a long array copies it each time.
    """
    block = 256

    def sums(numbers: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(numbers, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(parts: Column) -> Column:
        return let(sums(F.transform(parts, lambda p: F.element_at(p, -1))), lambda before: F.flatten(F.transform(
            parts, lambda p, n: F.transform(F.slice(p, 1, F.size(p) - 1), lambda x: x + F.get(before, n)))))

    def blocks(all_values: Column) -> Column:
        count = F.ceil(F.size(all_values) / F.lit(block))
        return F.transform(indexes(count), lambda n: sums(F.slice(all_values, n * block + 1, F.lit(block))))

    return let(let(values, blocks), joined)


def spans(text: Column, pattern: str) -> Column:
    """Matches of a regular expression, leftmost first and not overlapping: ``start``, ``end``, ``found``.

    Positions count code points, the end is exclusive.  The pattern must not
    match the empty string.
    """
    def placed(s: Column) -> Column:
        hits, gaps = s["hits"], s["gaps"]
        steps = F.transform(hits, lambda h, i: (F.length(h) + F.length(F.get(gaps, i))).cast("long"))
        return let(running_totals(steps), lambda before: F.transform(hits, lambda h, i: F.struct(
            (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
            (F.get(before, i) + F.length(F.get(gaps, i)) + F.length(h)).alias("end"), h.alias("found"))))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(hits, lambda h: F.when(F.size(h) > 0, let(
        F.struct(h.alias("hits"), F.split(text, pattern, -1).alias("gaps")), placed)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")))
