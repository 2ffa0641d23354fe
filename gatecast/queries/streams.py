"""Queries that run each streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.plans.scoring import UNSCORED
from gatecast.queries.features import feature_history
from gatecast.queries.ingest import LOADED_FLIGHTS_SQL
from gatecast.queries.matching import (
    FLIGHT_COLUMNS_SQL,
    READINGS_ORDER_SQL,
    READINGS_SQL,
    nearest_hour_sql,
)
from gatecast.queries.models import publish_logistic_model
from gatecast.queries.operations import FLIGHTS_BY_CODE_SQL, RATE_AGGREGATES_SQL
from gatecast.schemas import (
    FEATURES,
    FLIGHT_FEED,
    FLIGHTS,
    ID,
    PREDICTIONS,
    WEATHER,
    WEATHER_FEED,
    Table,
)
from gatecast.sources.store import Store
from gatecast.sources.tables import stream_table
from gatecast.streaming import flights, matching, scoring, weather


def stream_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of station reports and return the weather table."""
    store = Store.scratch(spark)
    weather.clean_reports(
        store, stream_table(spark, data_dir, WEATHER_FEED)
    ).awaitTermination()
    return store.read(WEATHER)


def stream_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight feed as a stream, dropping exact duplicates, and return the flight table."""
    store = Store.scratch(spark)
    flights.load_deliveries(
        store, stream_table(spark, data_dir, FLIGHT_FEED)
    ).awaitTermination()
    return store.read(FLIGHTS)


DISTINCT_LOADED_FLIGHTS_SQL = f"SELECT DISTINCT * FROM ({LOADED_FLIGHTS_SQL})"


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first observation per station and hour, computed incrementally from a stream."""
    store = Store.scratch(spark)
    weather.track_hourly_weather(
        store, stream_table(spark, data_dir, WEATHER)
    ).awaitTermination()
    return store.read(weather.HOURLY_WEATHER).drop("day")


HOURLY_WEATHER_SQL = f"""
    SELECT station, date_trunc('hour', date) AS hour_start,
        count(*) OVER (PARTITION BY station, hour_start) AS n_observations,
        date AS observed_at, {READINGS_SQL}
    FROM weather_raw WHERE station IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, hour_start ORDER BY date, {READINGS_ORDER_SQL}) = 1
"""


def stream_flight_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the flight and weather streams and return each flight's departure weather and label."""
    store = Store.scratch(spark)
    streams = [stream_table(spark, data_dir, table) for table in (FLIGHTS, WEATHER)]
    matching.match_flights_to_weather(store, *streams).awaitTermination()
    return store.read(matching.MATCHES).drop("station_group")


LABELLED_MATCHES_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, observed_at, {READINGS_SQL}, if(arr_delay > 15, 1, 0) AS delay_flag
    FROM ({nearest_hour_sql()})
"""


def stream_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diversion rate per airport and per carrier, computed incrementally from a stream."""
    store = Store.scratch(spark)
    flights.track_diversion_rates(
        store, stream_table(spark, data_dir, FLIGHTS)
    ).awaitTermination()
    return store.read(flights.DIVERSION_RATES)


RATES_BY_CODE_SQL = f"""
    SELECT kind, code, {RATE_AGGREGATES_SQL} AS diversion_rate FROM ({FLIGHTS_BY_CODE_SQL}) GROUP BY 1, 2
"""


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a feature stream with a saved model and return all flights, with null predictions if unscored."""
    store = Store.scratch(spark)
    model_dir = publish_logistic_model(store, feature_history(spark, data_dir))
    feature_stream = stream_table(
        spark, data_dir, Table("feature_history", FEATURES.columns)
    )
    scoring.score_flights(store, model_dir, feature_stream).awaitTermination()
    all_flights_df = store.read(PREDICTIONS).unionByName(
        store.read(UNSCORED), allowMissingColumns=True
    )
    is_scored = F.col("prediction").isNotNull().alias("scored")
    return all_flights_df.select(ID, is_scored, "prediction", "predicted_label")
