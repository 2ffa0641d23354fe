"""Build, refresh and export the feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.plans import features, updates
from gatecast.queries.ingest import APPENDED_OBSERVATIONS_SQL, MERGED_FLIGHTS_SQL
from gatecast.queries.matching import (
    READINGS_SQL,
    read_flights_and_weather,
    nearest_hour_sql,
)
from gatecast.schemas import DEFAULT_ORIGIN, FEATURES, FLIGHTS, ID, WEATHER
from gatecast.session import repartition_if_small
from gatecast.sources.database import Database
from gatecast.sources.store import Store
from gatecast.sources.tables import read_table, create_store_with_tables

INCREMENTAL_START_DATE = date(2024, 3, 1)
FIRST_ON_TIME_DELIVERY_DATE = date(2025, 3, 3)


def feature_table_sql(
    flights_table: str, weather_table: str, condition: str = "true"
) -> str:
    """Build the feature SQL for flights matching ``condition``. Diversion rates use all flights."""
    matched_sql = nearest_hour_sql(
        f"(SELECT * FROM {flights_table} WHERE {condition})", weather_table
    )
    return f"""
        SELECT flight_id, flight_date, carrier_code, origin, destination, dep_hour, day_of_week,
            {READINGS_SQL}, dep_delay, arr_delay, if(arr_delay > 15, 1, 0) AS delay_flag,
            diversion_rate_origin, diversion_rate_carrier
        FROM ({matched_sql})
        LEFT JOIN (
            SELECT origin, sum(diverted::INTEGER) / count(*) AS diversion_rate_origin
            FROM {flights_table} GROUP BY origin
        ) USING (origin)
        LEFT JOIN (
            SELECT carrier_code, sum(diverted::INTEGER) / count(*) AS diversion_rate_carrier
            FROM {flights_table} GROUP BY carrier_code
        ) USING (carrier_code)
    """


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feature table used for profiling and training."""
    return read_table(spark, data_dir, "feature_history")


def build_features(
    spark: SparkSession, data_dir: str, origin: str | None = DEFAULT_ORIGIN
) -> DataFrame:
    """Build the feature table for ``origin``: departure weather, delay label and diversion rates."""
    store = create_store_with_tables(spark, data_dir, FLIGHTS, WEATHER)
    features.build_feature_table(store, origin)
    return store.read(FEATURES)


HUB_FEATURES_SQL = feature_table_sql("flights_raw", "weather_raw", "origin = 'ATL'")


def build_features_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all origin airports."""
    return build_features(spark, data_dir, origin=None)


NETWORK_FEATURES_SQL = feature_table_sql("flights_raw", "weather_raw")


def refresh_features(
    spark: SparkSession, data_dir: str, cutoff_date: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Build features for all origins before ``cutoff_date``, then add the remaining dates incrementally."""

    def filter_before_cutoff(df: DataFrame, date_col: str) -> DataFrame:
        return df.where(
            F.col(date_col).isNull() | (F.col(date_col) < F.lit(cutoff_date))
        )

    flights_df, weather_df = read_flights_and_weather(spark, data_dir)
    store = Store.scratch(spark)
    features.publish_features(
        store,
        filter_before_cutoff(flights_df, "flight_date"),
        filter_before_cutoff(weather_df, "date"),
        None,
    )
    first_new_id = features.refresh_features(store, flights_df, weather_df)
    return store.read(FEATURES).withColumn("is_new", F.col(ID) >= first_new_id)


REFRESHED_FEATURES_SQL = f"""
    SELECT *, flight_date >= DATE '2024-03-01' AS is_new FROM ({NETWORK_FEATURES_SQL})
"""


def apply_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for all origins after applying newer flight files, older ones, then late weather."""
    store = create_store_with_tables(spark, data_dir, FLIGHTS, WEATHER)
    features.build_feature_table(store, origin=None)
    feed_df = repartition_if_small(read_table(spark, data_dir, "flight_feed"))
    is_on_time = F.col("delivered_at") >= F.lit(FIRST_ON_TIME_DELIVERY_DATE)
    updates.apply_flight_delivery(store, feed_df.where(is_on_time))
    updates.apply_flight_delivery(store, feed_df.where(~is_on_time))
    updates.apply_weather_delivery(store, read_table(spark, data_dir, "weather_feed"))
    return store.read(FEATURES)


CORRECTED_FEATURES_SQL = feature_table_sql(
    f"({MERGED_FLIGHTS_SQL})", f"({APPENDED_OBSERVATIONS_SQL})"
)


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV and read it back."""
    return features.export_features(
        feature_history(spark, data_dir), Store.scratch(spark)
    )


EXPORTED_FEATURES_SQL = """
    SELECT * REPLACE (
        nullif(carrier_code, '') AS carrier_code, nullif(origin, '') AS origin,
        nullif(destination, '') AS destination, nullif(weather_code, '') AS weather_code
    ) FROM feature_history
"""


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table to a relational database and read it back.

    The ``GATECAST_JDBC_`` environment variables configure the connection. If they are unset, a
    local-mode session falls back to an embedded database.
    """
    database = Database.configured_or_embedded(spark)
    database.append(FEATURES, feature_history(spark, data_dir))
    return database.read_table(FEATURES)


STORED_FEATURES_SQL = "SELECT * FROM feature_history"
