"""Streaming jobs that update the flight and diversion rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.operators import flight_feed, rates
from gatecast.plans.loading import SET_ASIDE
from gatecast.schemas import FLIGHTS, Table
from gatecast.session import checkpoint_rows, repartition_if_small
from gatecast.sources.store import Store, Transaction, partitions_of
from gatecast.streaming.sink import start_transactional_sink

DIVERSION_RATES = Table(
    "diversion_rates",
    {
        "kind": "string",
        "code": "string",
        "n_flights": "bigint",
        "n_diverted": "bigint",
        "diversion_rate": "double",
    },
)


def load_deliveries(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming flights to the flight table, dropping exact duplicates.

    Duplicates share a flight date, so each batch is compared only with stored rows for the same dates.
    """

    def append_new_flights(txn: Transaction, batch_df: DataFrame) -> None:
        validated = flight_feed.vet(batch_df, flight_feed.overlong_text())
        incoming_df = checkpoint_rows(
            flight_feed.type_flights(repartition_if_small(validated.sound))
        )
        new_df = flight_feed.unseen_flights(
            incoming_df, txn.read(FLIGHTS, partitions_of(incoming_df, FLIGHTS))
        )
        # Sort files by date so that later batches can skip the rest of the month.
        sort_keys = *FLIGHTS.partition_by, "flight_date"
        sorted_df = new_df.repartitionByRange(
            *sort_keys, F.xxhash64(*FLIGHTS.names)
        ).sortWithinPartitions(*sort_keys)
        txn.append_each((FLIGHTS, sorted_df), (SET_ASIDE, validated.set_aside))

    return start_transactional_sink(
        store, "load_deliveries", feed, append_new_flights, every
    )


def track_diversion_rates(
    store: Store, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the diversion rate per airport and per carrier. The state store holds one row for each."""
    key_columns = ["kind", "code"]

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = checkpoint_rows(batch_df)
        unchanged_df = txn.read(DIVERSION_RATES).join(
            updates_df, key_columns, "left_anti"
        )
        txn.replace(
            DIVERSION_RATES, unchanged_df.unionByName(updates_df).hint("rebalance")
        )

    rates_df = rates.diversion_rates(rates.by_origin_and_carrier(flights), *key_columns)
    return start_transactional_sink(
        store, DIVERSION_RATES.name, rates_df, upsert, every, output_mode="update"
    )
