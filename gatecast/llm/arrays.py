"""Column expressions for arrays, spans and strings that run in near-linear time in the input length.

A span is a struct of zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"

_SCAN_BLOCK = 256
# The UTF-32 decoder strips a leading byte order mark, so prepend one to each slice to preserve its content.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def empty(array_type: str) -> Column:
    return F.array().cast(array_type)


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        empty("array<int>")
    )


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: like ``aggregate``, but return the accumulator after each element.

    Appending copies the whole array, so intermediate states are collected in small blocks.
    """

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), value)))

    def append_block(acc: Column, block: Column) -> Column:
        carry = F.slice(F.element_at(acc, -1), -1, 1)
        return F.concat(
            acc,
            F.array(F.slice(F.aggregate(block, carry, append_state), 2, _SCAN_BLOCK)),
        )

    def scan_blocks(items: Column) -> Column:
        block_indices = indices(F.ceil(F.size(items) / _SCAN_BLOCK).cast("int"))
        blocks = F.transform(
            block_indices, lambda i: F.slice(items, i * _SCAN_BLOCK + 1, _SCAN_BLOCK)
        )
        return F.slice(
            F.flatten(F.aggregate(blocks, F.array(F.array(initial)), append_block)),
            2,
            F.size(items),
        )

    return bind_once(values, scan_blocks)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    endpoints = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return bind_once(endpoints, lambda pair: merge_sorted(pair[0], pair[1]))


def complement_spans(merged_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans. The first and last may be empty."""
    starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
    return F.zip_with(starts, F.concat(merged_spans["start"], F.array(length)), span)


def total_span_length(merged_spans: Column) -> Column:
    """Return the number of positions covered by merged spans."""
    return F.aggregate(
        merged_spans,
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + s["end"] - s["start"],
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, with offsets measured in code points.

    ``substring`` on a string rescans from the start for each span; fixed-width UTF-32 allows direct indexing.
    """

    def extract_span(utf32: Column, text_span: Column) -> Column:
        span_bytes = F.substring(
            utf32,
            text_span["start"] * 4 + 1,
            (text_span["end"] - text_span["start"]) * 4,
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
