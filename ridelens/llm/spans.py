"""Finding and replacing stretches of a text with built-in functions alone.

Positions count code points from 0, and an end is exclusive. The work stays near linear in the length of the text
even if it has a great many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 64

_CHUNK_CHARACTERS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even if the body uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running aggregate of an array, in a logarithmic number of passes that each double their reach."""

    def double(so_far: Column, reach: Column) -> Column:
        return F.transform(
            so_far,
            lambda own, i: F.coalesce(combine(F.get(so_far, i - reach), own), own),
        )

    def scan(start: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(start) + 1)))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            start,
            double,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches of a pattern that cannot match the empty string; null if there are none.

    Each has its ``start``, ``end`` and ``value``, and some characters ``before`` and ``after`` it.
    """

    def locate(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            running(strides, lambda earlier, own: earlier + own),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate(values, gaps)),
        ),
    )


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column, Column], Column]
) -> Column:
    """The text with ``filler(span, width)`` in place of each span. The spans are sorted by ``start``.

    Of spans that overlap, the later one covers just what the earlier ones left over, if anything.
    """

    def rebuild(chunks: Column, ordered: Column, reached: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            width = span["end"] - F.greatest(span["start"], before)
            return F.when(
                width > 0,
                F.concat(
                    _substring_from_chunks(chunks, before, span["start"]),
                    filler(span, width),
                ),
            )

        rest = _substring_from_chunks(
            chunks, F.array_max(reached), F.size(chunks) * _CHUNK_CHARACTERS
        )
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    def replace(ordered: Column) -> Column:
        chunks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
        )
        ends = running(ordered["end"], F.greatest)
        replaced = let(
            chunks,
            lambda parts: let(ends, lambda reached: rebuild(parts, ordered, reached)),
        )
        return F.when(F.size(ordered) > 0, replaced).otherwise(text)

    return let(spans, replace)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """A substring. Taking it from the whole text would count all the characters before it every time."""
    first, last = (
        F.floor(position / _CHUNK_CHARACTERS).cast("int") for position in (start, end)
    )
    nearby = F.array_join(
        F.slice(chunks, first + 1, F.greatest(last - first + 1, F.lit(0))), ""
    )
    return F.substr(nearby, start % _CHUNK_CHARACTERS + 1, end - start)
