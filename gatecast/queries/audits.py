"""Audit queries showing how raw and stored values are converted, and how often, for debugging metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions import parsing, readings, schedule
from gatecast.operators.frames import filter_rows_with_nulls
from gatecast.operators.profile import value_conversions
from gatecast.queries.features import feature_history
from gatecast.queries.ingest import parse_packed_field_sql, cast_field_sql
from gatecast.queries.matching import read_flights_and_weather
from gatecast.schemas import FLIGHT_FEED, FLIGHTS, LEAKAGE_COLUMNS, WEATHER_FEED
from gatecast.sources.tables import read_table


def decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct packed temperature field with its stored and physical values."""
    reports_df = read_table(spark, data_dir, WEATHER_FEED.name)
    return value_conversions(
        reports_df,
        "tmp",
        stored=readings.temperature_c,
        physical=readings.true_temperature_c,
    )


TEMPERATURE_CONVERSIONS_SQL = f"""
    SELECT tmp, count(*) AS n_rows, part / 10 AS stored, nullif(part, 9999) / 10 AS physical
    FROM (SELECT tmp, {parse_packed_field_sql("tmp", 1)} AS part FROM weather_feed) GROUP BY tmp, part
"""


def decode_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct packed wind field with its stored and physical speeds."""
    reports_df = read_table(spark, data_dir, WEATHER_FEED.name)
    return value_conversions(
        reports_df,
        "wnd",
        stored=readings.wind_speed_kph,
        physical=readings.true_wind_speed_kph,
    )


WIND_CONVERSIONS_SQL = f"""
    SELECT wnd, count(*) AS n_rows, printf('%.1f', part * 3.6)::DOUBLE AS stored,
        nullif(part, 9999) * 0.36 AS physical
    FROM (SELECT wnd, {parse_packed_field_sql("wnd", 4)} AS part FROM weather_feed) GROUP BY wnd, part
"""


def decode_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct packed visibility field with its stored and physical distances."""
    reports_df = read_table(spark, data_dir, WEATHER_FEED.name)
    return value_conversions(
        reports_df,
        "vis",
        stored=readings.visibility_km,
        physical=readings.true_visibility_km,
    )


VISIBILITY_CONVERSIONS_SQL = f"""
    SELECT vis, count(*) AS n_rows, printf('%.1f', part / 1000)::DOUBLE AS stored,
        nullif(part, 999999) / 1000 AS physical
    FROM (SELECT vis, {parse_packed_field_sql("vis", 1)} AS part FROM weather_feed) GROUP BY vis, part
"""


def parse_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the flight feed with the date it is parsed to on load."""
    feed_df = read_table(spark, data_dir, FLIGHT_FEED.name)
    return value_conversions(feed_df, "fl_date", flight_date=parsing.parse_flight_date)


DATE_FORMATS_SQL = f"""
    SELECT fl_date, count(*) AS n_rows, {cast_field_sql("flight_date")} AS flight_date
    FROM flight_feed GROUP BY fl_date
"""


def hhmm_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HHMM departure time with the hour used for joining and, if valid, its minute of day."""
    flights_df = read_table(spark, data_dir, FLIGHTS.name)
    return value_conversions(
        flights_df,
        "scheduled_dep_time",
        dep_hour=schedule.clock_hour,
        minute_of_day=schedule.clock_minutes,
    )


DEPARTURE_TIMES_SQL = """
    SELECT scheduled_dep_time, count(*) AS n_rows, trunc(scheduled_dep_time / 100)::INTEGER AS dep_hour,
        CASE WHEN scheduled_dep_time BETWEEN 0 AND 2400 AND scheduled_dep_time % 100 < 60
        THEN scheduled_dep_time - 40 * dep_hour END AS minute_of_day
    FROM flights_raw GROUP BY scheduled_dep_time
"""


def station_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's station join key. The weather join drops origins with no observations."""
    flights_df, weather_df = read_flights_and_weather(spark, data_dir)
    origins_df = value_conversions(
        flights_df, "origin", station=schedule.airport_station
    )
    station_counts_df = weather_df.groupBy("station").count()
    return origins_df.join(station_counts_df, "station", "left").select(
        *origins_df.columns, F.zeroifnull("count").alias("n_observations")
    )


ORIGIN_STATIONS_SQL = """
    SELECT origin, count(*) AS n_rows, 'K' || origin AS station,
        (SELECT count(*) FROM weather_raw WHERE weather_raw.station = 'K' || origin) AS n_observations
    FROM flights_raw GROUP BY origin
"""


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows with a null departure or arrival delay, whose label is therefore unreliable."""
    return filter_rows_with_nulls(feature_history(spark, data_dir), LEAKAGE_COLUMNS)


ROWS_WITHOUT_DELAY_SQL = (
    "SELECT * FROM feature_history WHERE dep_delay IS NULL OR arr_delay IS NULL"
)
