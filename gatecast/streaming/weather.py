"""Streaming jobs that update the weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.operators import weather
from gatecast.plans.weather import UNDATED_REPORTS
from gatecast.schemas import READINGS, WEATHER, Table
from gatecast.session import checkpoint_rows
from gatecast.sources.store import Store, Transaction
from gatecast.streaming.sink import start_transactional_sink

HOURLY_WEATHER = Table(
    "hourly_weather",
    {
        "station": "string",
        "hour_start": "timestamp_ntz",
        "n_observations": "bigint",
        "observed_at": "timestamp_ntz",
        **WEATHER.types_of(*READINGS),
        "day": "date",
    },
    partition_by=("day",),
)


def clean_reports(
    store: Store, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append decoded reports to the weather table and quarantine undated reports."""

    def append_reports(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append_each(
            (WEATHER, weather.decode_reports(batch_df)),
            (UNDATED_REPORTS, weather.undated_reports(batch_df)),
        )

    return start_transactional_sink(
        store, "clean_reports", reports, append_reports, every
    )


def track_hourly_weather(
    store: Store, observations: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the first observation and the observation count per station and hour."""

    def with_day_column(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.withColumn("day", F.col("hour_start").cast("date"))

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = checkpoint_rows(
            with_day_column(weather.hourly_observations(batch_df))
        )
        txn.merge(
            HOURLY_WEATHER,
            incoming_df,
            lambda hourly_df: with_day_column(weather.merge_hours(hourly_df)),
        )

    return start_transactional_sink(
        store, HOURLY_WEATHER.name, observations, upsert, every
    )
