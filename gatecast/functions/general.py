"""General-purpose column expressions that are not specific to flights or weather."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip_upper(value: Column, limit: float) -> Column:
    """Cap ``value`` at ``limit``. Unlike ``least``, this preserves nulls."""
    return F.when(value > limit, float(limit)).otherwise(value)


def floor_to_multiple(value: Column, width: Column) -> Column:
    """Round ``value`` down to the nearest multiple of ``width``."""
    remainder = value % width
    return value - remainder - F.when(remainder < 0, width).otherwise(0.0)


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def evaluate_once(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so Spark does not inline it into downstream filters and projections.

    Inlining repeats the computation, and planning a filter on many aliased columns takes exponential time.
    """
    return F.explode_outer(F.array(value))


def row_hash(columns: Iterable[str]) -> Column:
    """Hash the given columns. Unlike plain ``xxhash64``, the result depends on which columns are null."""
    return F.xxhash64(
        *[expr for name in columns for expr in (F.isnull(name), F.col(name))]
    )


def aggregate_checksum(hash_col: str) -> Column:
    """Aggregate row hashes into a checksum that is order-independent, duplicate-sensitive and overflow-safe."""
    chunks = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(0xFFFF)
        for shift in range(0, 64, 16)
    ]
    return F.xxhash64(*map(F.sum, chunks))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array, sending the values to the JVM in one call (``lit`` makes one per element)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
