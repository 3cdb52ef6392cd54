"""Finding and replacing spans of a text with built-in functions, in about linear time.

Positions count code points from 0, and a span's ``end`` is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Finding a position in a string means walking to it, so long texts are addressed by pages.
_PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of an array with all before it, doubling the reach in every pass."""

    def widen(so_far: Column, reach: Column) -> Column:
        return transform(
            so_far,
            lambda value, i: when(i < reach, value).otherwise(
                combine(so_far[i - reach], value)
            ),
        )

    def scan(start: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(start), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2.0, n).cast("int")), start, widen
        )

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as structs of ``start``, ``end`` and ``value``.

    The pattern must not match the empty string.
    """

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        steps = zip_with(gaps, found, lambda gap, value: length(gap) + length(value))
        return zip_with(
            found,
            prefix_scan(steps, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def drop_nested_spans(spans: Column) -> Column:
    """The spans that lie inside no other, in the order of the text."""
    keyed = transform(
        spans,
        lambda span: struct(
            span["start"], (-span["end"]).alias("far"), span.alias("span")
        ),
    )

    def without_inner(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], greatest),
            lambda reach: F.filter(
                ordered,
                lambda span, i: span["end"] > coalesce(get(reach, i - 1), lit(0)),
            ),
        )

    return let(sort_array(keyed)["span"], without_inner)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first, last = ((position / _PAGE_CHARS).cast("int") for position in (start, end))
    around = array_join(transform(sequence(first, last), lambda i: get(pages, i)), "")
    return when(
        start < end, substr(around, start % _PAGE_CHARS + 1, end - start)
    ).otherwise("")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place; spans may overlap or nest."""

    def rebuilt(pages: Column, ordered: Column) -> Column:
        def after(i: Column, until: Column) -> Column:
            return _paged_substring(
                pages, coalesce(get(ordered, i)["end"], lit(0)), until
            )

        parts = transform(
            ordered,
            lambda span, i: concat(after(i - 1, span["start"]), span["replacement"]),
        )
        return concat(array_join(parts, ""), after(size(ordered) - 1, length(text)))

    paged = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        paged,
        lambda pages: let(
            drop_nested_spans(spans), lambda ordered: rebuilt(pages, ordered)
        ),
    )
