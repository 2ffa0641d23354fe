"""Ingest a delivery of new data and incrementally refresh the feature table.

Deliveries may arrive out of order. Both steps are atomic and idempotent, so an interrupted run can
be completed by retrying the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatecast.plans.features import refresh_feature_table
from gatecast.plans.loading import merge_corrections
from gatecast.plans.weather import append_new_observations
from gatecast.sources.store import Store


def apply_flight_delivery(store: Store, feed_df: DataFrame) -> None:
    """Upsert new and corrected flights, and refresh features for the affected dates."""
    merge_corrections(store, feed_df)
    refresh_feature_table(store)


def apply_weather_delivery(store: Store, reports: DataFrame) -> None:
    """Append new and late-arriving station reports, and refresh features for the affected dates."""
    append_new_observations(store, reports)
    refresh_feature_table(store)
