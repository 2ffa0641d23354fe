from __future__ import annotations

import pytest

from gatecast.operators import frames
from gatecast.operators.constraints import count_violations
from gatecast.schemas import Table
from gatecast.session import create_small_df
from tests.comparing import assert_rows_equal


def test_require_columns_is_case_insensitive(spark):
    df = frames.require_columns(
        create_small_df(spark, [(1, 2, 3)], "B int, extra int, A int"), ["a", "b"]
    )
    assert df.first().asDict() == {"a": 3, "b": 1}


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(frames.MissingColumnsError) as exc_info:
        frames.require_columns(spark.range(1), ["x", "ID", "y"])
    assert exc_info.value.missing == ["x", "y"]


def test_conform_to_schema_adds_drops_reorders_and_casts_columns(spark):
    table = Table(
        "t", {"a": "bigint", "b": "varchar(3)", "c": "int"}, defaults={"c": "7"}
    )
    df = frames.conform_to_schema(
        create_small_df(spark, [("x", 1)], "extra string, A int"), table
    )
    assert df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "int")]
    assert_rows_equal(df, [(1, None, 7)])


def test_nan_to_null_only_affects_numeric_columns(spark):
    df = create_small_df(
        spark, [(float("nan"), "NaN"), (1.0, "a")], "x double, text string"
    )
    assert_rows_equal(frames.nan_to_null(df), [(None, "NaN"), (1.0, "a")])


def test_numeric_column_marked_categorical_is_listed_as_both(spark):
    df = frames.mark_categorical(
        create_small_df(spark, [], "hour int, x double, code string, d date"), ["hour"]
    )
    assert frames.get_numeric_columns(df) == ["hour", "x"]
    assert frames.get_categorical_columns(df) == ["hour", "code"]


def test_count_violations_uses_code_point_length_and_counts_extra_duplicates(spark):
    df = create_small_df(
        spark, [(1, "ÅÖ😀"), (1, "abc "), (1, None), (None, "")], "id int, code string"
    )
    expected = [("id_null", 1), ("id_repeated", 2), ("code_too_long", 1)]
    assert_rows_equal(count_violations(df, "id", {"code": 3}), expected)
