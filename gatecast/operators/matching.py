"""Match flights to the weather at their airport around scheduled departure.

Flights and observations are joined on a *slot*: station, calendar day and hour. Whenever a flight
needs only one observation, the weather is first deduplicated to one row per slot. The join then
cannot fan out, and no window or aggregate has to run over the flights.

Times are compared without time zone conversion, except in :func:`match_local_time`. A slot never
crosses midnight: hour 0 is adjacent only to hour 1, and a departure at 2400 only to hour 23.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions import schedule
from gatecast.operators.joins import Lookup, lookup_join, skewed_many_to_many_join
from gatecast.schemas import READINGS
from gatecast.session import checkpoint_rows

SLOT_KEYS = ("station", "flight_date", "dep_hour")
OBSERVATION_COLUMNS = ("observed_at", *READINGS)

# Offsets of the observation hour from the departure hour.
SAME_HOUR = (0,)
ADJACENT_HOURS = (-1, 1)
NEAR_HOURS = (-1, 0, 1)


def with_slot_keys(flights: DataFrame) -> DataFrame:
    """Add the ``station`` and ``dep_hour`` join keys to each flight."""
    return flights.withColumns(
        {
            "station": schedule.airport_station(F.col("origin")),
            "dep_hour": schedule.clock_hour(F.col("scheduled_dep_time")),
        }
    )


def filter_valid_observations(weather: DataFrame) -> DataFrame:
    """Drop observations with a null station or timestamp, and rename ``date`` to ``observed_at``."""
    is_valid = F.col("station").isNotNull() & F.col("date").isNotNull()
    return weather.where(is_valid).withColumnRenamed("date", "observed_at")


def build_slot_candidates(
    weather: DataFrame, offsets: Iterable[int] = NEAR_HOURS, clock: str = "observed_at"
) -> DataFrame:
    """Explode each observation into one row per candidate slot; ``hour_offset`` is its hour minus the slot's."""
    exploded_df = filter_valid_observations(weather).withColumn(
        "hour_offset", F.explode(F.lit(list(offsets)))
    )
    return exploded_df.withColumns(
        {
            "flight_date": F.col(clock).cast("date"),
            "dep_hour": F.hour(clock) - F.col("hour_offset"),
            "hour_gap": F.abs("hour_offset"),
        }
    )


def _best_candidate(*extra_columns: str) -> Column:
    """Pick the candidate with the nearest hour, breaking ties by earliest time, then lowest readings (nulls first)."""
    return F.min(F.struct("hour_gap", *OBSERVATION_COLUMNS, *extra_columns)).alias(
        "best"
    )


def select_best_candidates(
    candidates: DataFrame, *extra_columns: str, within: Iterable[str] = ()
) -> DataFrame:
    """Return the best observation per slot. The result can be unioned with more candidates and reduced again.

    The ``within`` columns must be determined by the slot. They are kept as the leading grouping keys.
    """
    keys = list(dict.fromkeys([*within, *SLOT_KEYS]))
    return (
        candidates.groupBy(keys)
        .agg(_best_candidate(*extra_columns))
        .select(*keys, "best.*")
    )


def select_nearest_candidates(
    weather: DataFrame, offsets: Iterable[int] = NEAR_HOURS
) -> DataFrame:
    """Return the best candidate per slot, considering only each hour's first observation, as no other can be chosen.

    Candidates never leave their station and day. The hourly rows (at most 24 per station and day) are
    repartitioned before the explode, so the candidates, which are several times as many, need no shuffle.
    """
    offsets = list(offsets)
    observed_at = F.col("observed_at")
    day = observed_at.cast("date")
    hour = F.hour(observed_at)
    by_station_hour = filter_valid_observations(weather).groupBy(
        "station", schedule.to_epoch_hour(day, hour)
    )
    first_per_hour = by_station_hour.agg(
        F.min(F.struct(*OBSERVATION_COLUMNS)).alias("first")
    ).select("station", "first.*")
    station_day_window = Window.partitionBy("station", "flight_date").orderBy("hour")
    candidates = (
        first_per_hour.repartition("station", day)
        .withColumns({"flight_date": day, "hour": hour})
        .withColumns(
            {
                "previous": F.lag("hour").over(station_day_window),
                "next": F.lead("hour").over(station_day_window),
            }
        )
        .withColumn("offset", F.explode(F.lit(offsets)))
        .withColumns(
            {"dep_hour": F.col("hour") - F.col("offset"), "hour_gap": F.abs("offset")}
        )
    )
    if 0 in offsets and len(offsets) > 1:
        # An adjacent hour with its own observation never uses a fallback, so drop those candidates before the sort.
        candidates = candidates.where(
            "NOT (dep_hour <=> previous OR dep_hour <=> next)"
        )
    return select_best_candidates(candidates)


def join_on_slot(flights: DataFrame, slots: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``flights`` to ``slots`` on the slot keys."""
    return lookup_join(with_slot_keys(flights), slots, SLOT_KEYS, how).drop("station")


def match_nearest_hour(
    flights: DataFrame, weather: DataFrame, offsets: Iterable[int] = NEAR_HOURS
) -> DataFrame:
    """Match each flight to the earliest observation in its departure hour, falling back to the nearest hours.

    Only hours at ``offsets`` from the departure hour are considered. Unmatched flights are dropped.
    """
    return join_on_slot(flights, select_nearest_candidates(weather, offsets))


def find_unmatched_flights(
    flights: DataFrame, weather: DataFrame, offsets: Iterable[int] = NEAR_HOURS
) -> DataFrame:
    """Return the flights that :func:`match_nearest_hour` drops."""
    return join_on_slot(
        flights,
        build_slot_candidates(weather, offsets).select(*SLOT_KEYS).distinct(),
        "left_anti",
    )


def pair_by_hour(
    flights: DataFrame, weather: DataFrame, offsets: Iterable[int]
) -> DataFrame:
    """Pair each flight with every observation whose hour is at one of ``offsets`` from its departure hour.

    Skewed slots, which produce a large share of the pairs, are split across several tasks.
    """
    return skewed_many_to_many_join(
        with_slot_keys(flights), build_slot_candidates(weather, offsets), SLOT_KEYS
    ).drop("station")


def match_fallbacks(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the flights that have weather only in an adjacent hour, with their candidate counts."""
    slots = (
        build_slot_candidates(weather)
        .groupBy(*SLOT_KEYS)
        .agg(F.count("*").alias("n_candidates"), _best_candidate())
        .select(*SLOT_KEYS, "n_candidates", "best.*")
    )
    return join_on_slot(flights, slots.where(F.col("hour_gap") > 0))


def match_all_fallbacks(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Match like :func:`match_nearest_hour`, but keep every distinct fallback reading.

    ``rows_for_flight`` is greater than 1 where the choice of fallback affects the result.
    """
    slots = checkpoint_rows(select_nearest_candidates(weather))
    same_hour = slots.where(F.col("hour_gap") == 0).withColumn(
        "rows_for_flight", F.lit(1)
    )
    fallback_slots = Lookup.of_stored(
        slots.where(F.col("hour_gap") > 0).select(*SLOT_KEYS)
    )
    adjacent = build_slot_candidates(weather, ADJACENT_HOURS).select(
        *SLOT_KEYS, "hour_gap", *READINGS
    )
    readings = checkpoint_rows(
        fallback_slots.attach(adjacent, SLOT_KEYS, "left_semi").distinct()
    )
    counts = readings.groupBy(*SLOT_KEYS).agg(F.count("*").alias("rows_for_flight"))
    matches = lookup_join(readings, counts, SLOT_KEYS).unionByName(
        same_hour.drop("observed_at")
    )
    match_kind = F.when(F.col("hour_gap") == 0, "same_hour").otherwise("adjacent")
    return join_on_slot(flights, matches.withColumn("match_kind", match_kind))


def match_coverage(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Count same-hour, fallback and unmatched flights per airport and day."""
    flight_counts = (
        with_slot_keys(flights)
        .groupBy("origin", *SLOT_KEYS)
        .agg(F.count("*").alias("n"))
    )
    slot_gaps = (
        build_slot_candidates(weather)
        .groupBy(*SLOT_KEYS)
        .agg(F.min("hour_gap").alias("hour_gap"))
    )

    def count_flights_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    gap = F.col("hour_gap")
    return (
        flight_counts.join(slot_gaps, list(SLOT_KEYS), "left")
        .groupBy("origin", "flight_date")
        .agg(
            F.sum("n").alias("n_flights"),
            count_flights_if(gap == 0).alias("n_same_hour"),
            count_flights_if(gap > 0).alias("n_adjacent"),
            count_flights_if(gap.isNull()).alias("n_dropped"),
        )
    )


def match_local_time(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Match by nearest hour after converting observation times from UTC to each station's time zone."""
    time_zones = stations.where(F.col("time_zone").isNotNull()).select(
        "station", "time_zone"
    )
    local_weather = lookup_join(weather, time_zones, ["station"], "inner").withColumn(
        "observed_local", F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "date")
    )
    candidates = build_slot_candidates(local_weather, clock="observed_local")
    return join_on_slot(flights, select_best_candidates(candidates, "observed_local"))


def match_as_of(
    flights: DataFrame, weather: DataFrame, max_age_minutes: int = 60
) -> DataFrame:
    """Left as-of join each flight to the latest observation at or up to ``max_age_minutes`` before ``scheduled_at``.

    Departures fall on whole minutes, so only the latest observation up to each minute can match.
    This bounds the candidates per station and hour, which are joined to the flights as one array.
    """
    dep_minutes = schedule.clock_minutes(F.col("scheduled_dep_time"))
    departures = flights.withColumns(
        {
            "station": schedule.airport_station(F.col("origin")),
            "_minute": schedule.to_epoch_hour(F.col("flight_date"), F.lit(0)) * 60
            + dep_minutes,
        }
    ).withColumn("_hour", F.floor(F.col("_minute") / 60))
    candidates = _recent_observations_by_hour(weather, max_age_minutes)
    valid_candidates = F.filter(
        "_candidates",
        lambda candidate: F.col("_minute").between(
            candidate["first"], candidate["last"]
        ),
    )
    return (
        lookup_join(departures, candidates, ["station", "_hour"])
        .withColumn("_latest", F.get(valid_candidates, 0))
        .select(
            *flights.columns,
            schedule.timestamp_from_minutes(F.col("flight_date"), dep_minutes).alias(
                "scheduled_at"
            ),
            *[f"_latest.{name}" for name in OBSERVATION_COLUMNS],
        )
    )


def _recent_observations_by_hour(weather: DataFrame, max_age_minutes: int) -> DataFrame:
    """Collect at most ``60 + max_age_minutes`` observations per station and hour, latest first.

    Each has an inclusive validity interval from ``first`` to ``last``, in minutes since the Unix epoch.
    """
    observed_at = F.col("observed_at")
    seconds = F.date_part(F.lit("second"), observed_at)
    epoch_minute = schedule.to_epoch_hour(
        observed_at.cast("date"), F.hour(observed_at)
    ) * 60 + F.minute(observed_at)
    valid_from = epoch_minute + (seconds > 0).cast("int")
    valid_to = epoch_minute + max_age_minutes
    latest = F.min(
        F.struct(F.pmod(-seconds, 60), *OBSERVATION_COLUMNS, valid_to.alias("last"))
    )
    latest_per_minute = (
        filter_valid_observations(weather)
        .groupBy("station", valid_from.alias("first"))
        .agg(latest.alias("latest"))
        .select("station", "first", "latest.*")
    )
    valid_hours = F.sequence(F.floor(F.col("first") / 60), F.floor(F.col("last") / 60))
    candidates = F.collect_list(F.struct("first", "last", *OBSERVATION_COLUMNS))
    return (
        latest_per_minute.withColumn("_hour", F.explode(valid_hours))
        .groupBy("station", "_hour")
        .agg(F.sort_array(candidates, asc=False).alias("_candidates"))
    )
