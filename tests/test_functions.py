"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from gatecast.functions import general, parsing, schedule
from gatecast.session import create_small_df


def assert_maps_values(
    spark, function, expected: dict, data_type: str = "string"
) -> None:
    df = create_small_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_parse_text_nulls_missing_markers_and_preserves_other_text(spark):
    expected = dict.fromkeys([None, "", "NaN", "nan", "NA", "N/A", "NULL", "null"])
    assert_maps_values(
        spark,
        parsing.parse_text,
        {**expected, " NA": " NA", "Null": "Null", "atl ": "atl "},
    )


def test_parse_double_accepts_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["1e3", "1,204.00", "Infinity", "NaN", "--", ".", "5d", "5\n", "9" * 400]
    )
    assert_maps_values(
        spark, parsing.parse_double, {"-4.00": -4.0, " +7 ": 7.0, ".5": 0.5, **invalid}
    )


def test_parse_int_accepts_only_32_bit_integers(spark):
    valid = {
        "0835": 835,
        "835.0": 835,
        " -2147483648 ": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid = dict.fromkeys(
        ["835.5", "2147483648", "08:35", "٣", "1.00000000000000000001"]
    )
    assert_maps_values(spark, parsing.parse_int, {**valid, **invalid})


def test_parse_flag_treats_nonzero_numbers_as_true(spark):
    expected = {"1.00": True, "-0.5": True, "0": False, "-0.00": False, "true": None}
    assert_maps_values(spark, parsing.parse_flag, expected)


def test_parse_flight_date_accepts_only_valid_month_first_dates(spark):
    expected = {
        "3/1/2025 12:00:00 AM": date(2025, 3, 1),
        "03/01/2025 01:00:00 PM": date(2025, 3, 1),
        "2/29/2024 12:00:00 AM": date(2024, 2, 29),
        "2/30/2025 12:00:00 AM": None,
        "13/1/2025 12:00:00 AM": None,
        "3/1/2025 13:00:00 PM": None,
        "3/1/2025": None,
        "2025-03-01": None,
    }
    assert_maps_values(spark, parsing.parse_flight_date, expected)


def test_parse_observation_time_is_strict_and_timezone_naive(spark, as_on_a_cluster):
    new_york_dst_gap = {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30)}
    invalid = dict.fromkeys(
        ["2025-02-30T00:00:00", "2025-03-01T24:00:00", "2025-03-01 08:53:00", ""]
    )
    assert_maps_values(
        spark, parsing.parse_observation_time, {**new_york_dst_gap, **invalid}
    )


def test_converts_hhmm_to_hour_and_minutes_since_midnight(spark):
    assert_maps_values(
        spark,
        schedule.clock_hour,
        {5: 0, 1359: 13, 2400: 24, -1: 0, -150: -1, None: None},
        "int",
    )
    assert_maps_values(
        spark,
        schedule.clock_minutes,
        {835: 515, 2400: 1440, 1275: None, 2401: None, -1: None},
        "int",
    )


def test_only_arrivals_over_fifteen_minutes_late_are_delayed(spark):
    assert_maps_values(
        spark, schedule.delay_flag, {-3.0: 0, 15.0: 0, 15.5: 1, None: 0}, "double"
    )
    assert (
        spark.range(1).select(schedule.delay_flag(F.lit(float("nan")))).first()[0] == 0
    )


def test_clip_upper_and_floor_to_multiple(spark):
    assert_maps_values(
        spark,
        lambda x: general.clip_upper(x, 350),
        {349.0: 349, 351.0: 350, None: None},
        "double",
    )
    expected_bins = {-0.1: -5, -5.0: -5, 0.0: 0, 4.9: 0, 5.0: 5, -1e-300: -5}
    assert_maps_values(
        spark,
        lambda x: general.floor_to_multiple(x, F.lit(5.0)),
        expected_bins,
        "double",
    )
