"""Spans of a text, as arrays of structs with `start` and `end`, in SQL functions only.

Offsets count code points from 0, and an end is exclusive. No step takes time that grows with the
square of a text's length or of its number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used, even inside a loop."""
    return transform(array(value), lambda bound: use(bound))[0]


def indexes(values: Column) -> Column:
    """0, 1, ... for the elements of an array."""
    return transform(values, lambda _, index: index)


def doubling_strides(values: Column) -> Column:
    """1, 2, 4, ... up to the first power of two that reaches the size of an array."""
    exponents = sequence(lit(0), ceil(log2(greatest(size(values), lit(1)))))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in a logarithmic number of sweeps."""

    def sweep(partial: Column, stride: Column) -> Column:
        return transform(
            partial,
            lambda own, at: when(at < stride, own).otherwise(
                combine(partial[at - stride], own)
            ),
        )

    return let(values, lambda bound: aggregate(doubling_strides(bound), bound, sweep))


def find_all(text: Column, pattern: Column | str) -> Column:
    """The `start`, `end` and `match` of each leftmost, non-overlapping, non-empty match."""
    pattern = lit(pattern)

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        advances = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(advances, lambda before, own: before + own),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda matches: array_or_empty(size(matches) > 0, located(matches)),
    )


def array_or_empty(condition: Column, values: Column) -> Column:
    """An array that is computed where `condition` holds, and is empty elsewhere."""
    return when(condition, values).otherwise(array())


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each stretch of overlapping or touching spans, which are sorted by `start`."""

    def between(characters: Column) -> Column:
        ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
        gaps = zip_with(
            array_prepend(ends, 0),
            array_append(
                transform(spans, lambda span: span["start"]), size(characters)
            ),
            lambda start, end: struct(
                start.alias("start"), (end - start).alias("length")
            ),
        )
        real = F.filter(
            gaps, lambda gap, at: (gap["length"] > 0) | at.isin(0, size(spans))
        )
        return transform(
            real,
            lambda gap: array_join(
                F.slice(characters, gap["start"] + 1, gap["length"]), ""
            ),
        )

    return array_join(let(split(text, ""), between), replacement)
