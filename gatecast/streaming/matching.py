"""Match the flight and weather streams, handling out-of-order and arbitrarily late data.

A stream-stream join can neither wait indefinitely nor retract a match. Instead, two tables partitioned
by date and station group store the flights and the best observation per slot (station, date and hour).
New flights are matched and appended; only partitions that receive new observations are recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.functions.schedule import airport_station, delay_flag
from gatecast.operators import matching
from gatecast.operators.joins import Lookup
from gatecast.schemas import FLIGHT_KEY, FLIGHTS, LABEL, READINGS, WEATHER, Table
from gatecast.session import run_concurrently, checkpoint_rows
from gatecast.sources.store import Store, Transaction, clustered
from gatecast.streaming.sink import start_transactional_sink

_FLIGHT_TYPES = FLIGHTS.types_of(*FLIGHT_KEY, "scheduled_dep_time")
_OBSERVATION_TYPES = {"observed_at": "timestamp_ntz", **WEATHER.types_of(*READINGS)}
_SLOT_TYPES = {"station": "string", "flight_date": "date", "dep_hour": "int"}


def _partitioned_table(name: str, columns: dict[str, str]) -> Table:
    return Table(
        name,
        {**columns, "station_group": "int"},
        partition_by=("flight_date", "station_group"),
    )


DEPARTURES = _partitioned_table("departures", {**_FLIGHT_TYPES, LABEL: "int"})
SLOT_WEATHER = _partitioned_table(
    "slot_weather", {**_SLOT_TYPES, "hour_gap": "int", **_OBSERVATION_TYPES}
)
MATCHES = _partitioned_table(
    "flight_weather_matches",
    {**_FLIGHT_TYPES, "dep_hour": "int", **_OBSERVATION_TYPES, LABEL: "int"},
)


def match_flights_to_weather(
    store: Store,
    flights: DataFrame,
    weather: DataFrame,
    every: str | None = None,
    station_groups: int = 4,
) -> StreamingQuery:
    """Incrementally update ``flight_weather_matches`` to equal a batch match of all data received so far.

    More ``station_groups`` means smaller partition rewrites but more files. The number is fixed on a
    store's first run.
    """
    with store.transaction() as txn:
        groups = txn.marks.setdefault("station groups", station_groups)
    departures_df = flights.dropna(
        subset=["flight_date", "origin", "scheduled_dep_time"]
    ).select(*_FLIGHT_TYPES, delay_flag(F.col("arr_delay")).alias(LABEL))
    combined_df = departures_df.unionByName(weather, allowMissingColumns=True)
    return start_transactional_sink(
        store, MATCHES.name, combined_df, partial(_update_matches, groups=groups), every
    )


def _update_matches(txn: Transaction, batch_df: DataFrame, groups: int) -> None:
    is_flight = F.col(LABEL).isNotNull()

    def get_station_group(station: Column) -> Column:
        return F.pmod(F.hash(station), groups)

    def with_station_group(df: DataFrame, station: Column) -> DataFrame:
        return df.withColumn("station_group", get_station_group(station))

    def select_best(candidates_df: DataFrame) -> DataFrame:
        return matching.select_best_candidates(
            candidates_df, within=SLOT_WEATHER.partition_by
        )

    def append_departures() -> set[str]:
        incoming_df = with_station_group(
            batch_df.where(is_flight), airport_station(F.col("origin"))
        )
        # The write sorts by partition anyway. Sorting by slot too improves compression during the join.
        sort_keys = [*DEPARTURES.partition_by, "origin", "scheduled_dep_time"]
        return txn.append(
            DEPARTURES,
            clustered(incoming_df, DEPARTURES).sortWithinPartitions(sort_keys),
        )

    def upsert_slot_weather() -> set[str]:
        candidates_df = matching.select_nearest_candidates(
            batch_df.where(~is_flight).select(WEATHER.names)
        )
        return txn.merge(
            SLOT_WEATHER,
            checkpoint_rows(with_station_group(candidates_df, F.col("station"))),
            select_best,
            by=["station"],
        )

    appended_partitions, updated_partitions = run_concurrently(
        batch_df.sparkSession, [append_departures, upsert_slot_weather]
    )
    if appended_partitions or updated_partitions:
        slot_lookup = Lookup.of_stored(
            txn.read(SLOT_WEATHER, appended_partitions | updated_partitions).drop(
                "station_group"
            )
        )
        pending_df = txn.read(DEPARTURES, updated_partitions).union(
            txn.last_written(DEPARTURES, appended_partitions - updated_partitions)
        )
        # A broadcast join keeps flights clustered by storage partition; a shuffle join needs explicit clustering.
        partition_exprs = {
            "flight_date": F.col("flight_date"),
            "station_group": get_station_group(F.col("station")),
        }
        matches_df = slot_lookup.attach(
            matching.with_slot_keys(pending_df),
            matching.SLOT_KEYS,
            "inner",
            cluster_by=partition_exprs,
        )
        txn.replace(MATCHES, matches_df, updated_partitions)
