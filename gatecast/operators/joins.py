"""Join a derived table of any size to a large table, handling skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gatecast.functions.general import constant_array, total
from gatecast.session import checkpoint_rows

BROADCAST_LIMIT_SETTING = "spark.gatecast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Keys are hashed into this many buckets to measure skew, which bounds the data collected to the driver.
_LOAD_BUCKETS = 1 << 15
# Splits are assigned to tasks by hash, so each task needs several for the load to balance.
_SPLITS_PER_TASK = 8
_WORD_BYTES = 8
# Approximate cap on the rows sorted by one shuffle join task, regardless of shuffle compression.
_ROWS_PER_TASK = 250_000
# A key with fewer output pairs is not worth splitting, regardless of its share of the total.
_MIN_PAIRS_TO_SPLIT = 20_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics, reusable across multiple joins."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Checkpoint ``rows`` and compute its size statistics."""
        return cls.of_stored(checkpoint_rows(rows))

    @classmethod
    def of_stored(cls, rows: DataFrame) -> Lookup:
        """Compute size statistics without checkpointing, for a DataFrame that is cheap to re-read."""
        row_bytes = total(
            _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
        )
        n_rows, n_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
        return cls(rows, n_rows, n_bytes or 0)

    @property
    def fits_broadcast(self) -> bool:
        conf = self.rows.sparkSession.conf
        return self.n_bytes <= int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def with_constant(self, name: str, value: str | bool) -> Lookup:
        """Add a short literal column that identifies the matched fact rows after a left join."""
        rows = self.rows.withColumn(name, F.lit(value))
        return Lookup(
            rows,
            self.n_rows,
            self.n_bytes + self.n_rows * (_WORD_BYTES + len(str(value))),
        )

    def attach(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        salt_by: Sequence[str] | None = None,
        cluster_by: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Equi-join to ``facts`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        A small table is broadcast to avoid shuffling ``facts``. A large one uses a shuffle
        join, with the hot keys of ``facts`` salted across several tasks.
        ``cluster_by`` clusters the shuffle output for a partitioned write; see :func:`salted_join`.
        """
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(
            facts, self.rows, keys, how, salt_by, self.n_rows, cluster_by
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``facts``, choosing the strategy by its size; see :meth:`Lookup.attach`."""
    return Lookup.of(table).attach(facts, keys, how)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str] | None = None,
    n_table_rows: int = 0,
    cluster_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each key in proportion to its share of ``facts``.

    Only ``table`` rows in the same hash bucket as a hot key are replicated, so the only overhead for
    unskewed input is one pass over its key columns. The salt is a hash of the ``salt_by`` columns (all
    columns by default), which prevents Spark from pruning them. The task count scales with the row
    count of both sides, keeping per-task memory bounded.

    ``cluster_by`` maps columns of ``facts`` to the expressions that derive them from the join keys.
    Rows with the same values in those columns are co-located in as few tasks as their count allows,
    so a write partitioned by those columns needs no further shuffle.
    """
    spark = facts.sparkSession
    bucket = _key_bucket(keys)
    bucket_counts = dict(facts.groupBy(bucket).count().collect())
    min_tasks = math.ceil((sum(bucket_counts.values()) + n_table_rows) / _ROWS_PER_TASK)
    if cluster_by:
        # Rows are wider here and every task writes files, so use only the row and core counts.
        n_tasks = max(2 * min_tasks, spark.sparkContext.defaultParallelism)
    else:
        n_tasks = max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if cluster_by:
            return _clustered_join(
                left,
                right.withColumns(dict(cluster_by)),
                on,
                how,
                list(cluster_by),
                n_tasks,
            )
        if min_tasks > 1:
            # An explicit partition count stops AQE from coalescing partitions by their compressed size.
            left = left.repartition(n_tasks, *on)
            right = right.repartition(n_tasks, *on)
        return left.join(right, on, how)

    salt_counts = _compute_salt_counts(bucket_counts, n_tasks)
    if max(salt_counts) == 1:
        return shuffle_join(facts, table, list(keys))
    salt_count = constant_array(salt_counts, "int")[bucket]
    # The partition id spreads duplicate rows across salts and is stable across task retries.
    hash_columns = facts.columns if salt_by is None else salt_by
    salt = F.pmod(F.xxhash64(*hash_columns, F.spark_partition_id()), salt_count).cast(
        "int"
    )
    salt_column = unique_column_name(facts, "_salt")
    replicated_df = table.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return shuffle_join(
        facts.withColumn(salt_column, salt), replicated_df, [*keys, salt_column]
    ).drop(salt_column)


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting each key in proportion to its share of the *output* rows.

    Adaptive query execution (AQE) only sees a join's input size, but a key's output is the product of
    its row counts on both sides. Hot keys are therefore salted on both sides, forming a grid of splits.
    """
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left").cast("double")
    right_count = F.count_if(~F.col("_left"))
    key_counts = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(left_count.alias("_n"), right_count.alias("_m"))
        .where("_n * _m > 0")
    )
    pair_count = F.col("_n") * F.col("_m")
    bucket = _key_bucket(keys)
    hot_bucket = F.when(pair_count >= _MIN_PAIRS_TO_SPLIT, bucket)
    bucket_stats = (
        key_counts.groupBy(hot_bucket)
        .agg(F.sum(pair_count), F.max("_n"), F.max("_m"))
        .collect()
    )

    split_size = sum(stats[1] for stats in bucket_stats) / (_SPLITS_PER_TASK * n_tasks)
    left_splits = [1] * _LOAD_BUCKETS
    right_splits = [1] * _LOAD_BUCKETS
    for bucket_id, n_pairs, n_left, n_right in bucket_stats:
        if bucket_id is not None and n_pairs > split_size:
            # Roughly square splits minimise row replication.
            left_splits[bucket_id] = math.ceil(
                min(
                    n_left,
                    n_pairs / split_size,
                    math.sqrt(n_pairs / split_size * n_left / n_right),
                )
            )
            right_splits[bucket_id] = math.ceil(
                n_pairs / split_size / left_splits[bucket_id]
            )
    if max(left_splits) == max(right_splits) == 1:
        return left.join(right, list(keys))

    def salt_and_replicate(
        rows: DataFrame,
        salt_column: str,
        salt_counts: list[int],
        replica_column: str,
        replica_counts: list[int],
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(*rows.columns, F.spark_partition_id()),
            constant_array(salt_counts, "int")[bucket],
        )
        replica_id = F.explode(
            F.sequence(F.lit(0), constant_array(replica_counts, "int")[bucket] - 1)
        )
        salted_df = rows.withColumn(salt_column, salt.cast("int")).withColumn(
            replica_column, replica_id
        )
        # An explicit partition count stops AQE from coalescing splits whose input looks small.
        return salted_df.repartition(n_tasks, *keys, "_row", "_column")

    salted_left = salt_and_replicate(left, "_row", left_splits, "_column", right_splits)
    salted_right = salt_and_replicate(
        right, "_column", right_splits, "_row", left_splits
    )
    return salted_left.join(salted_right, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _clustered_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    cluster_by: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Join in evenly sized partitions, giving each cluster a contiguous range proportional to its row count."""
    # Putting the cluster columns first also leaves the join output in the sort order the write needs.
    join_keys = list(dict.fromkeys([*cluster_by, *keys]))
    all_keys_df = left.select(join_keys).union(right.select(join_keys))

    def hash_columns(names: Sequence[str]) -> Column:
        return F.xxhash64(
            *[F.col(name).cast(all_keys_df.schema[name].dataType) for name in names]
        )

    cluster_bucket = F.pmod(hash_columns(cluster_by), _LOAD_BUCKETS)
    bucket_counts = dict(all_keys_df.groupBy(cluster_bucket).count().collect())
    sizes = [bucket_counts.get(bucket_id, 0) for bucket_id in range(_LOAD_BUCKETS)]
    start = constant_array(accumulate(sizes, initial=0), "bigint")[cluster_bucket]
    offset = F.pmod(
        hash_columns(join_keys),
        F.greatest(constant_array(sizes, "bigint")[cluster_bucket], F.lit(1)),
    )
    partition_id = ((start + offset) * n_tasks / max(1, sum(sizes))).cast("int")
    partition_column = unique_column_name(left, "_task")
    left, right = (
        df.withColumn(partition_column, partition_id).repartitionById(
            n_tasks, partition_column
        )
        for df in (left, right)
    )
    return left.join(right, [*join_keys, partition_column], how).drop(partition_column)


def _key_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*[F.col(key).cast("string") for key in keys]), _LOAD_BUCKETS
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing = {name.lower() for name in rows.columns}
    while base_name in existing:
        base_name += "_"
    return base_name


def _compute_salt_counts(bucket_counts: Mapping[int, int], n_tasks: int) -> list[int]:
    """Return the number of salts each bucket needs to keep every split well below the average task size."""
    split_size = max(
        1.0,
        sum(bucket_counts.values())
        / min(_SPLITS_PER_TASK * n_tasks, _LOAD_BUCKETS // 2),
    )
    return [
        max(1, math.ceil(bucket_counts.get(bucket_id, 0) / split_size))
        for bucket_id in range(_LOAD_BUCKETS)
    ]


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in a broadcast row."""
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return word_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return word_bytes + total(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, word_bytes, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return F.coalesce(array_bytes, word_bytes)
    return word_bytes
