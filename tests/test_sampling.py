from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatecast.operators import sampling
from tests.building import values
from tests.comparing import assert_rows_equal


def make_labelled_df(spark, n_on_time: int, n_delayed: int):
    return spark.range(n_on_time + n_delayed).selectExpr(
        "id AS flight_id", f"int(id >= {n_on_time}) AS delay_flag"
    )


@settings(database=None)
@given(
    st.dictionaries(st.integers(0, 5), st.integers(1, 10**13), min_size=1),
    st.floats(0, 1),
)
def test_allocations_sum_to_total_and_are_within_one_of_exact(sizes, fraction):
    population = sum(sizes.values())
    n = int(fraction * population)
    allocations = sampling.allocate_proportionally(n, sizes)
    assert sum(allocations.values()) == n
    assert all(
        abs(allocations[label] * population - n * size) < population
        for label, size in sizes.items()
    )


def test_allocation_breaks_remainder_ties_by_lowest_label():
    assert sampling.allocate_proportionally(1, {1: 5, 0: 5}) == {0: 1, 1: 0}


def test_split_sizes_are_exact_in_every_class(spark):
    counts_df = (
        sampling.stratified_split(make_labelled_df(spark, 20_860, 5_610))
        .groupBy("split", "delay_flag")
        .count()
    )
    holdout_counts = [
        ("test", 0, 3337),
        ("test", 1, 898),
        ("validation", 0, 835),
        ("validation", 1, 224),
    ]
    assert_rows_equal(
        counts_df, [("train", 0, 16_688), ("train", 1, 4488), *holdout_counts]
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    df = make_labelled_df(spark, 3000, 0)

    def get_holdout_ids(source_df, seed):
        return values(
            sampling.stratified_split(source_df, seed).where("split != 'train'"),
            "flight_id",
        )

    ids = get_holdout_ids(df, 42)
    assert ids == get_holdout_ids(
        df.repartition(5).sortWithinPartitions(F.desc("flight_id")), 42
    )
    assert ids != get_holdout_ids(df, 43)
    assert sum(ids) / len(ids) == pytest.approx(1500, abs=120)


@pytest.mark.parametrize(
    ("n", "expected"), [(0, []), (1, ["validation"]), (2, ["train", "validation"])]
)
def test_split_handles_empty_and_tiny_tables(spark, n, expected):
    assert (
        values(sampling.stratified_split(make_labelled_df(spark, n, 0)), "split")
        == expected
    )


def test_stratified_sample_selects_lowest_hashes_per_class(spark):
    df = make_labelled_df(spark, 1_600_000, 400_000)
    rank = F.row_number().over(
        Window.partitionBy("delay_flag").orderBy(sampling.sampling_hash(42))
    )
    ranked_df = df.withColumn("rank", rank).where("rank <= 4000")
    expected_df = ranked_df.where("delay_flag = 0 OR rank <= 1000").drop("rank")
    assert_rows_equal(sampling.stratified_sample(df), expected_df.collect())


def test_sample_returns_all_rows_when_table_is_smaller_than_sample_size(spark):
    assert sampling.stratified_sample(make_labelled_df(spark, 30, 3)).count() == 33
    assert sampling.sample_rows(make_labelled_df(spark, 2, 1)).count() == 3


def test_sample_rows_returns_five_rows_determined_by_seed(spark):
    sample, same_seed_sample, other_seed_sample = [
        sampling.sample_rows(make_labelled_df(spark, 900, 0), seed=seed).collect()
        for seed in (1, 1, 2)
    ]
    assert len(set(sample)) == 5
    assert sample == same_seed_sample != other_seed_sample


def test_folds_are_balanced_within_each_class(spark):
    counts_df = (
        sampling.stratified_folds(make_labelled_df(spark, 1003, 7))
        .groupBy("delay_flag", "fold")
        .count()
    )
    assert values(counts_df, "count") == [1, 1, 1, 2, 2, 200, 200, 201, 201, 201]


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="different flight_id"):
        sampling.stratified_split(
            make_labelled_df(spark, 10, 0).withColumn("flight_id", F.lit(1))
        )
