from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.operators import matching
from gatecast.schemas import FLIGHTS, WEATHER
from gatecast.session import create_small_df
from tests.building import (
    DAY,
    make_timestamp,
    make_flight,
    make_observation,
    make_df,
    values,
)
from tests.comparing import assert_rows_equal

NEXT_DAY = DAY + timedelta(days=1)
TEMPERATURES = {
    "08:10": 10,
    "08:52": 11,
    "10:52": 13,
    "15:05": 18,
    "15:52": 18,
    "20:15": 14,
    "20:52": 12,
    "23:52": 9,
}


@pytest.fixture
def one_day(spark):
    flights = [
        make_flight(time) for time in (850, 930, 1100, 1300, 1600, 1900, 2400, None)
    ]
    flights += [
        make_flight(10, flight_date=NEXT_DAY),
        make_flight(851, origin="atl"),
        make_flight(852, origin=None),
    ]
    weather = [make_observation(time, temp) for time, temp in TEMPERATURES.items()]
    weather += [
        make_observation("08:00", 0, station="K"),
        make_observation("08:00", 0, station=None),
    ]
    return make_df(spark, FLIGHTS, flights), make_df(spark, WEATHER, weather)


def test_nearest_hour_match_picks_earliest_observation_within_same_day(one_day):
    matched_df = matching.match_nearest_hour(*one_day).select(
        "scheduled_dep_time", "temp_c"
    )
    assert_rows_equal(
        matched_df,
        [
            (850, 10.0),
            (930, 10.0),
            (1100, 13.0),
            (1600, 18.0),
            (1900, 14.0),
            (2400, 9.0),
        ],
    )
    unmatched_df = matching.find_unmatched_flights(*one_day)
    assert values(unmatched_df, "scheduled_dep_time") == [None, 10, 851, 852, 1300]


def test_match_all_fallbacks_keeps_distinct_readings(one_day):
    matched_df = matching.match_all_fallbacks(*one_day).select(
        "scheduled_dep_time", "temp_c", "rows_for_flight"
    )
    single_matches = [(850, 10.0, 1), (1100, 13.0, 1), (1600, 18.0, 1), (2400, 9.0, 1)]
    multi_matches = [
        (930, 10.0, 3),
        (930, 11.0, 3),
        (930, 13.0, 3),
        (1900, 14.0, 2),
        (1900, 12.0, 2),
    ]
    assert_rows_equal(matched_df, single_matches + multi_matches)


def test_timestamp_ties_pick_row_with_lowest_readings(spark):
    weather = [
        make_observation("08:10", 1, visibility_km=1),
        make_observation("08:10", None, visibility_km=9),
    ]
    matched_df = matching.match_nearest_hour(
        make_df(spark, FLIGHTS, [make_flight(800)]), make_df(spark, WEATHER, weather)
    )
    assert_rows_equal(matched_df.select("temp_c", "visibility_km"), [(None, 9.0)])


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-70, 200),
            st.sampled_from([0, 1, 59_999_999]),
            st.integers(0, 2),
        ),
        min_size=4,
    )
)
def test_as_of_join_matches_brute_force(spark, samples):
    midnight = make_timestamp("00:00")
    observations = [
        (midnight + timedelta(minutes=m, microseconds=us), float(temp))
        for m, us, temp in samples
    ]
    expected = []
    for departure in (midnight + timedelta(minutes=minute) for minute in range(270)):
        recent = [
            (time, temp)
            for time, temp in observations
            if departure - timedelta(hours=1) <= time <= departure
        ]
        expected.append(
            (
                departure,
                *max(recent, key=lambda obs: (obs[0], -obs[1]), default=(None, None)),
            )
        )
    flights_df = make_df(
        spark,
        FLIGHTS,
        [make_flight(minute // 60 * 100 + minute % 60) for minute in range(270)],
    )
    weather_df = make_df(
        spark,
        WEATHER,
        [make_observation("00:00", temp, date=time) for time, temp in observations],
    )
    assert_rows_equal(
        matching.match_as_of(flights_df, weather_df).select(
            "scheduled_at", "observed_at", "temp_c"
        ),
        expected,
    )


def test_local_time_match_handles_dst_and_orders_by_utc(spark):
    dst_end_date = date(2024, 11, 3)
    weather = [
        make_observation("00:00", temp, date=make_timestamp(utc, dst_end_date))
        for utc, temp in [("05:50", 1), ("06:10", 2)]
    ]
    matched_df = matching.match_local_time(
        make_df(spark, FLIGHTS, [make_flight(130, flight_date=dst_end_date)]),
        make_df(spark, WEATHER, weather),
        create_small_df(
            spark, [("KATL", "America/New_York")], "station string, time_zone string"
        ),
    )
    assert_rows_equal(
        matched_df.select("observed_local", "temp_c"),
        [(datetime(2024, 11, 3, 1, 50), 1.0)],
    )
