"""Tests that the join's own shuffle also clusters rows by output partition. All rows are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.operators import joins
from gatecast.operators.joins import Lookup
from gatecast.session import create_small_df
from tests.comparing import assert_rows_equal


def partition_columns_from_key() -> dict:
    return {"folder": F.col("key") % 40}


@pytest.fixture
def facts(spark) -> DataFrame:
    skewed_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 1000
    )
    return (
        spark.range(0, 8000, numPartitions=8)
        .withColumn("key", skewed_key)
        .withColumns(partition_columns_from_key())
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_clustered_lookup_matches_standard_join(spark, as_on_a_cluster, facts, how):
    lookup_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (2, "e")],
        "key int, name string",
    )
    joined_df = Lookup.of(lookup_df).attach(
        facts, ["key"], how, cluster_by=partition_columns_from_key()
    )
    expected_df = facts.join(lookup_df, "key", how)
    assert_rows_equal(joined_df.select(expected_df.columns), expected_df.collect())


def test_clustered_lookup_colocates_partitions_and_splits_skewed_key(
    spark, as_on_a_cluster, facts, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 500)
    joined_df = Lookup.of(spark.range(1000).toDF("key")).attach(
        facts, ["key"], "inner", cluster_by=partition_columns_from_key()
    )
    files = (
        joined_df.groupBy(F.spark_partition_id().alias("task"), "folder")
        .count()
        .toPandas()
    )
    assert len(files) < files.task.nunique() + files.folder.nunique()
    assert files.groupby("task")["count"].sum().max() < 0.15 * files["count"].sum()
