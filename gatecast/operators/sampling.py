"""Exact-size random samples, splits and folds that are independent of partitioning and row order.

Each row gets a seeded 64-bit hash of its ID. For a given seed the hash is one-to-one, so distinct
IDs never collide, and a random sample of m rows from a class is the m rows with the lowest hashes.
The m-th hash is found by radix selection: counting hashes by increasingly long prefixes. This takes
a few scans of two columns and no sort; applying the threshold is a per-row comparison with no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.general import any_of, total
from gatecast.schemas import DEFAULT_SEED, ID, LABEL

TRAIN, TEST, VALIDATION = SPLITS = ("train", "test", "validation")
HOLDOUT_FRACTION = 0.2
VALIDATION_FRACTION_OF_HOLDOUT = 0.2

# Number of additional leading bits of a hash threshold resolved by each scan.
_BITS_PER_SCAN = 11
_MAX_CLASSES = 64

# Row count per class label.
ClassSizes = Mapping[int, int]


def sampling_hash(seed: int, key: str = ID) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))


def first_rows(df: DataFrame, n: int = 5, key: str = ID) -> DataFrame:
    return df.orderBy(key).limit(n)


def sample_rows(df: DataFrame, n: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement. Each task emits only its ``n`` lowest hashes."""
    return df.orderBy(sampling_hash(seed)).limit(n)


def allocate_proportionally(n: int, sizes: ClassSizes) -> dict[int, int]:
    """Allocate ``n`` rows across classes by the largest remainder method; ties go to the lower label."""
    population = max(sum(sizes.values()), 1)
    allocation = {label: n * size // population for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n * sizes[label] % population), label)
    )
    for label in by_remainder[: n - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def stratified_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    holdout_fraction: float = HOLDOUT_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION_OF_HOLDOUT,
) -> DataFrame:
    """Add a ``split`` column. ``validation_fraction`` is relative to the holdout, not to all rows."""

    def allocate_fraction(sizes: ClassSizes, fraction: float) -> ClassSizes:
        return allocate_proportionally(
            math.ceil(Fraction(str(fraction)) * sum(sizes.values())), sizes
        )

    def compute_ranks(sizes: ClassSizes) -> list[ClassSizes]:
        holdout_sizes = allocate_fraction(sizes, holdout_fraction)
        return [holdout_sizes, allocate_fraction(holdout_sizes, validation_fraction)]

    return df.withColumn(
        "split", F.lit(list(SPLITS))[_count_thresholds_above(df, seed, compute_ranks)]
    )


def stratified_sample(
    df: DataFrame, n: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows, or all if there are fewer, preserving class proportions."""

    def compute_ranks(sizes: ClassSizes) -> list[ClassSizes]:
        return [allocate_proportionally(min(n, sum(sizes.values())), sizes)]

    return df.where(_count_thresholds_above(df, seed, compute_ranks) == 1)


def stratified_folds(
    df: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one row."""

    def compute_ranks(sizes: ClassSizes) -> list[ClassSizes]:
        return [
            {label: n * i // n_folds for label, n in sizes.items()}
            for i in range(1, n_folds)
        ]

    return df.withColumn("fold", _count_thresholds_above(df, seed, compute_ranks))


@dataclass
class _HashThreshold:
    """Search state for the threshold just above the ``rank`` lowest hashes of a class.

    ``prefix`` holds the leading bits resolved so far, and ``rank`` is relative to the first hash with it.
    """

    label: int
    rank: int
    prefix: int = -1
    unknown_bits: int = 63

    def narrow(self, counts: Mapping[int, int], unknown_bits: int) -> None:
        """Advance to the longer prefix that contains the rank, or to one past the last prefix."""
        prefixes = sorted(counts)
        offsets = accumulate((counts[prefix] for prefix in prefixes), initial=0)
        buckets = zip(offsets, [*prefixes, prefixes[-1] + 1])
        offset, self.prefix = max(
            bucket for bucket in buckets if bucket[0] <= self.rank
        )
        self.rank -= offset
        self.unknown_bits = unknown_bits


def _count_thresholds_above(
    df: DataFrame,
    seed: int,
    compute_ranks: Callable[[ClassSizes], Sequence[ClassSizes]],
) -> Column:
    """Return a column counting the thresholds of a row's class that are above the row's hash.

    ``compute_ranks`` maps the class sizes to thresholds, each given as the row count below it per class.
    """
    label = F.col(LABEL)

    def hash_prefix(unknown_bits: int) -> Column:
        return F.shiftright(sampling_hash(seed), unknown_bits)

    remaining_bits = 64 - _BITS_PER_SCAN
    counts = _count_by_class(
        df.where(label.isNotNull()), hash_prefix(remaining_bits), _MAX_CLASSES
    )
    sizes = {
        value: sum(prefix_counts.values()) for value, prefix_counts in counts.items()
    }
    thresholds = [
        _HashThreshold(*label_rank)
        for ranks in compute_ranks(sizes)
        for label_rank in ranks.items()
    ]
    for threshold in thresholds:
        threshold.narrow(counts[threshold.label], remaining_bits)

    while unresolved := [threshold for threshold in thresholds if threshold.rank]:
        if remaining_bits == 0:
            raise ValueError(f"Exact sampling needs a different {ID} in every row")
        matches_prefix = any_of(
            (label == t.label) & (hash_prefix(remaining_bits) == t.prefix)
            for t in unresolved
        )
        step = min(remaining_bits, _BITS_PER_SCAN)
        remaining_bits -= step
        counts = _count_by_class(
            df.where(matches_prefix), hash_prefix(remaining_bits), len(unresolved)
        )
        for t in unresolved:
            prefix_counts = counts[t.label].items()
            t.narrow(
                {
                    prefix: n
                    for prefix, n in prefix_counts
                    if prefix >> step == t.prefix
                },
                remaining_bits,
            )

    below_conditions = [
        (label == t.label) & (hash_prefix(t.unknown_bits) < t.prefix)
        for t in thresholds
    ]
    return total([F.lit(0), *[condition.cast("int") for condition in below_conditions]])


def _count_by_class(
    df: DataFrame, prefix: Column, n_ranges: int
) -> dict[int, dict[int, int]]:
    max_buckets = n_ranges << _BITS_PER_SCAN
    buckets = df.groupBy(LABEL, prefix).count().limit(max_buckets + 1).collect()
    if len(buckets) > max_buckets:
        raise ValueError(f"Cannot stratify by more than {_MAX_CLASSES} classes")
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for label, leading_bits, n in buckets:
        counts[label][leading_bits] = n
    return counts
