"""Distributed row numbers and running totals for orderings too large for one task.

An unpartitioned window, or one partitioned by a skewed key, sends its rows through a single task.
Both operators here range-partition the data, compute within each partition, and add an offset from
the preceding partitions. Spark samples the data to choose range boundaries, so the partitioned rows
are checkpointed: every later step, and every retry after an executor loss, sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatecast.functions.general import constant_array
from gatecast.session import checkpoint_rows

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keep_cols: Sequence[str],
    first: int = 1,
) -> DataFrame:
    """Return ``keep_cols`` with consecutive row numbers in ascending ``order_by`` order, nulls first.

    The source partition ID is part of the range partitioning key, so that even a large number of
    identical rows is spread across tasks.
    """
    partitioned_df = checkpoint_rows(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            *keep_cols,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    row_number = constant_array(offsets, "bigint")[F.col("_range")] + F.col("_row")
    return partitioned_df.select(row_number.alias(output_col), *keep_cols)


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and an overall ``<col>_total`` per group.

    ``order_by`` must be unique within a group, as it is for rows aggregated by those columns.
    """
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    n_partitions = max(1, partitioned_df.rdd.getNumPartitions())
    window = Window.partitionBy("_range", *groups).orderBy(*order_by)
    sums = _window_sums(value_cols, window, so_far_ends=Window.currentRow)
    local_sums_df = partitioned_df.repartitionById(n_partitions, "_range").withColumns(
        sums
    )
    if n_partitions == 1:
        return local_sums_df.drop("_range")

    # Only a partition's first and last group can span partitions, so at most two rows each are broadcast.
    offsets_df = F.broadcast(
        _compute_range_offsets(partitioned_df, groups, value_cols)
    ).alias("carried")
    join_condition = [
        F.col(f"within.{key}").eqNullSafe(F.col(f"carried.{key}"))
        for key in ("_range", *groups)
    ]
    joined_df = local_sums_df.alias("within").join(offsets_df, join_condition, "left")
    return joined_df.select(
        *[f"within.{name}" for name in df.columns],
        *[
            (F.col(f"within.{name}") + F.zeroifnull(f"carried.{name}")).alias(name)
            for name in sums
        ],
    )


def _window_sums(
    value_cols: Sequence[str], window: WindowSpec, so_far_ends: int
) -> dict[str, Column]:
    frame_ends = {"so_far": so_far_ends, "total": Window.unboundedFollowing}
    return {
        f"{name}_{suffix}": F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name in value_cols
        for suffix, end in frame_ends.items()
    }


def _compute_range_offsets(
    partitioned_df: DataFrame, groups: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum its preceding and all its other partitions."""
    subtotals_df = partitioned_df.groupBy("_range", *groups).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    # A group has at most one subtotal row per partition, so this window is small.
    window = Window.partitionBy(*groups).orderBy("_range")
    spans_partitions = F.coalesce(
        F.lag("_range").over(window), F.lead("_range").over(window)
    ).isNotNull()
    return (
        subtotals_df.withColumns(
            {
                **_window_sums(value_cols, window, so_far_ends=-1),
                "_spans": spans_partitions,
            }
        )
        .where("_spans")
        .withColumns(
            {
                f"{name}_total": F.col(f"{name}_total") - F.col(name)
                for name in value_cols
            }
        )
    )
