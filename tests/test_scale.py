"""Check that core operators return exact results and keep partitions balanced under key skew."""

from __future__ import annotations

from itertools import accumulate, groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.ml.passes import tree_reduce_partials
from gatecast.operators import joins, matching
from gatecast.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, lookup_join
from gatecast.operators.ordering import add_row_numbers, add_running_totals
from gatecast.queries.matching import read_flights_and_weather
from gatecast.session import checkpoint_rows, create_small_df
from tests.building import session_settings
from tests.comparing import assert_rows_equal


def largest_partition_share(df: DataFrame) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed_facts(spark) -> DataFrame:
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 1000
    )
    return spark.range(0, 8000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_on_a_cluster, skewed_facts, how):
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, name string"
    )
    assert_rows_equal(
        lookup_join(skewed_facts, lookup_df, ["key"], how),
        skewed_facts.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, as_on_a_cluster, skewed_facts
):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_share(skewed_facts.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_share(lookup_join(skewed_facts, lookup_df, ["key"], "inner"))
        < 0.25
    )


def test_shuffled_lookup_scales_task_count_with_row_count(
    spark, skewed_facts, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 250)
    lookup_df = spark.range(1, 500).toDF("key")
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        unmatched_df = lookup_join(skewed_facts, lookup_df, ["key"], "left_anti")
        assert largest_partition_share(unmatched_df) < 0.1
        assert_rows_equal(
            unmatched_df, skewed_facts.join(lookup_df, "key", "left_anti").collect()
        )


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    small_df, large_df = [
        create_small_df(spark, [(["x" * n],)], "texts array<string>")
        for n in (10, 5000)
    ]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup.of(small_df).fits_broadcast
        assert not Lookup.of(large_df).fits_broadcast


def test_row_numbering_spreads_duplicates_across_partitions(
    as_on_a_cluster, skewed_facts
):
    numbered_df = add_row_numbers(
        skewed_facts.select("key"), ["key"], "n", ["key"], first=5
    )
    keys = [row.key for row in skewed_facts.orderBy("key").collect()]
    assert_rows_equal(numbered_df, enumerate(keys, start=5))
    assert largest_partition_share(numbered_df) < 0.25


def test_running_totals_carry_across_range_partitions(
    spark, as_on_a_cluster, skewed_facts
):
    df = skewed_facts.select("key", "id", (F.col("id") % 7).alias("n"))
    expected = []
    for _, group in groupby(
        df.orderBy("key", F.desc("id")).collect(), key=lambda row: row.key
    ):
        group = list(group)
        totals = list(accumulate(row.n for row in group))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group, totals)
        ]
    totals_df = add_running_totals(df, ["key"], [F.desc("id")], ["n"])
    assert_rows_equal(totals_df, expected)
    assert largest_partition_share(totals_df.where("n_so_far >= 0")) < 0.25


def test_tree_reduce_sums_partials_per_model(spark):
    partials_df = spark.range(200).selectExpr(
        "id % 2 AS model",
        "id DIV 2 AS part",
        "1D AS loss",
        "array(double(id)) AS gradient",
        "array(2D) AS dense",
        "array(id % 4) AS cells",
        "array(1D) AS curvatures",
    )
    assert_rows_equal(
        tree_reduce_partials(partials_df, "model", n_parts=100, at_most=1),
        [
            (i, 0, 100.0, [9900.0 + 100 * i], [200.0], [i, i + 2], [50.0, 50.0])
            for i in (0, 1)
        ],
    )


def test_pair_by_hour_balances_partitions_when_both_sides_are_skewed(spark):
    airport_expr = "if(id % 3 = 0, 'ATL', string(id % 100))"
    flights_df = spark.range(6000).selectExpr(
        "id",
        f"{airport_expr} AS origin",
        "DATE '2024-03-05' AS flight_date",
        "835 AS scheduled_dep_time",
    )
    weather_df = spark.range(300).selectExpr(
        "id AS temp_c",
        f"'K' || {airport_expr} AS station",
        "TIMESTAMP_NTZ '2024-03-05 08:10' AS date",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = matching.pair_by_hour(
            checkpoint_rows(flights_df), checkpoint_rows(weather_df), matching.SAME_HOUR
        )
        assert largest_partition_share(pairs_df) < 0.25
        assert (
            pairs_df.count()
            == pairs_df.select("id", "temp_c").distinct().count()
            == 2000 * 100 + 4000 * 2
        )


def test_matching_broadcasts_small_weather_table_without_shuffling_flights(
    spark, small_tables, capsys
):
    plan = get_final_plan(
        matching.match_nearest_hour(*read_flights_and_weather(spark, small_tables)),
        capsys,
    )
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in ("hashpartitioning", "Window", "Python"))
