"""Validate the key and text-length constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.schemas import Table


class ConstraintError(ValueError):
    """Raised when constraints are violated, with the number of offending rows per rule."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        details = ", ".join(
            f"{rule} ({count} rows)" for rule, count in violations.items()
        )
        super().__init__(f"Rows for {table} break its rules: {details}")
        self.violations = dict(violations)


def length_rules(text_limits: Mapping[str, int]) -> dict[str, Column]:
    """Map each length rule's name to its violation condition. Null values are not violations."""
    return {
        f"{name}_too_long": F.length(name) > limit
        for name, limit in text_limits.items()
    }


def count_violations(
    df: DataFrame, key: str | None = None, text_limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per rule with its ``violations`` count, scanning the relevant columns once."""
    counts = {
        rule: F.count_if(is_violated)
        for rule, is_violated in length_rules(text_limits or {}).items()
    }
    if key is not None:
        counts[f"{key}_null"] = F.count_if(F.col(key).isNull())
        counts[f"{key}_repeated"] = F.count(key) - F.count_distinct(key)
    totals = df.agg(*[count.alias(rule) for rule, count in counts.items()])
    return totals.unpivot([], list(counts), "rule", "violations")


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise :class:`ConstraintError` if ``df`` violates any constraint of ``table``."""
    if table.key is None and not table.text_limits:
        return
    report = count_violations(df, table.key, table.text_limits).collect()
    violations = {rule: count for rule, count in report if count}
    if violations:
        raise ConstraintError(table.name, violations)
