"""Queries that join flights to weather observations and measure match coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators import features, matching
from gatecast.operators.matching import ADJACENT_HOURS, OBSERVATION_COLUMNS, SAME_HOUR
from gatecast.operators.weather import observation_gaps
from gatecast.schemas import FLIGHT_KEY, FLIGHTS, ID, READINGS, WEATHER
from gatecast.sources.tables import read_table

_FLIGHT_COLUMNS = (*FLIGHT_KEY, "scheduled_dep_time")

FLIGHT_COLUMNS_SQL = (
    "flight_date, carrier_code, flight_number, origin, scheduled_dep_time"
)
READINGS_SQL = "temp_c, wind_speed_kph, visibility_km, weather_code"
READINGS_ORDER_SQL = ", ".join(f"{name} NULLS FIRST" for name in READINGS)
_ID_ORDER_SQL = ", ".join(f"{name} NULLS FIRST" for name in features.ID_ORDER)


def _with_flight_id_sql(flights: str = "flights_raw") -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {_ID_ORDER_SQL}) AS flight_id, *,
            trunc(scheduled_dep_time / 100)::INTEGER AS dep_hour
        FROM {flights}
    """


def _candidates_sql(
    flights: str = "flights_raw", weather: str = "weather_raw", clock: str = "date"
) -> str:
    """Return SQL that joins flights to observations on station and date, in the same or an adjacent hour."""
    return f"""
        SELECT *, date AS observed_at, (hour({clock}) - dep_hour)::INTEGER AS hour_offset
        FROM ({_with_flight_id_sql(flights)}) JOIN {weather}
            ON station = 'K' || origin AND {clock}::DATE = flight_date
            AND abs(hour({clock}) - dep_hour) <= 1
    """


def nearest_hour_sql(
    flights: str = "flights_raw", weather: str = "weather_raw", clock: str = "date"
) -> str:
    """Return SQL that selects each flight's best candidate, ranked by hour gap, then observation time."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY flight_id) AS n_candidates
        FROM ({_candidates_sql(flights, weather, clock)})
        QUALIFY row_number() OVER (
            PARTITION BY flight_id ORDER BY abs(hour_offset), observed_at, {READINGS_ORDER_SQL}
        ) = 1
    """


def read_flights_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, FLIGHTS.name), read_table(
        spark, data_dir, WEATHER.name
    )


def _read_departures_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flights, weather = read_flights_and_weather(spark, data_dir)
    return flights.select(*_FLIGHT_COLUMNS), weather


def assign_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored flight a sequential ID, ordered by scheduled departure."""
    flights = read_table(spark, data_dir, FLIGHTS.name)
    return features.assign_flight_ids(
        flights, [*_FLIGHT_COLUMNS, "destination", "arr_delay"]
    )


FLIGHT_IDS_SQL = f"SELECT flight_id, {FLIGHT_COLUMNS_SQL}, destination, arr_delay FROM ({_with_flight_id_sql()})"


def join_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to all observations at its origin in the departure hour."""
    pairs = matching.pair_by_hour(
        *_read_departures_and_weather(spark, data_dir), SAME_HOUR
    )
    return pairs.select(*_FLIGHT_COLUMNS, "dep_hour", *OBSERVATION_COLUMNS)


SAME_HOUR_PAIRS_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, observed_at, {READINGS_SQL}
    FROM ({_candidates_sql()}) WHERE hour_offset = 0
"""


def join_adjacent_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to all observations at its origin in the hour before or after the departure hour."""
    pairs = matching.pair_by_hour(
        *_read_departures_and_weather(spark, data_dir), ADJACENT_HOURS
    )
    return pairs.select(
        *_FLIGHT_COLUMNS, "dep_hour", "hour_offset", *OBSERVATION_COLUMNS
    )


ADJACENT_HOUR_PAIRS_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, hour_offset, observed_at, {READINGS_SQL}
    FROM ({_candidates_sql()}) WHERE hour_offset <> 0
"""


def join_nearest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the nearest-hour observation used for its features, and include the hour gap."""
    matched = matching.match_nearest_hour(
        *_read_departures_and_weather(spark, data_dir)
    )
    return matched.select(
        *_FLIGHT_COLUMNS, "dep_hour", "hour_gap", *OBSERVATION_COLUMNS
    )


NEAREST_HOUR_MATCHES_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, abs(hour_offset) AS hour_gap, observed_at, {READINGS_SQL}
    FROM ({nearest_hour_sql()})
"""


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the earliest observation in its departure hour, with no fallback."""
    matched = matching.match_nearest_hour(
        *_read_departures_and_weather(spark, data_dir), SAME_HOUR
    )
    return matched.select(*_FLIGHT_COLUMNS, "dep_hour", *OBSERVATION_COLUMNS)


SAME_HOUR_MATCHES_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, observed_at, {READINGS_SQL}
    FROM ({nearest_hour_sql()}) WHERE hour_offset = 0
"""


def anti_join_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with no observation in their departure hour, which the same-hour join drops."""
    unmatched = matching.find_unmatched_flights(
        *_read_departures_and_weather(spark, data_dir), SAME_HOUR
    )
    return unmatched.select(*_FLIGHT_COLUMNS, "dep_hour")


FLIGHTS_WITHOUT_SAME_HOUR_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour FROM ({_with_flight_id_sql()})
    WHERE NOT EXISTS (
        SELECT 1 FROM weather_raw
        WHERE station = 'K' || origin AND date::DATE = flight_date AND hour(date) = dep_hour
    )
"""


def fallback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight that has no same-hour match to its top-ranked adjacent-hour observation."""
    matched = matching.match_fallbacks(*_read_departures_and_weather(spark, data_dir))
    return matched.select(
        *_FLIGHT_COLUMNS, "dep_hour", "n_candidates", *OBSERVATION_COLUMNS
    )


FALLBACK_MATCHES_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, n_candidates, observed_at, {READINGS_SQL}
    FROM ({nearest_hour_sql()}) WHERE hour_offset <> 0
"""


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union same-hour matches with all distinct fallback readings, which can duplicate flight IDs."""
    flights, weather = read_flights_and_weather(spark, data_dir)
    flights_with_ids = features.assign_flight_ids(
        flights, ["flight_date", "origin", "scheduled_dep_time"]
    )
    matched = matching.match_all_fallbacks(flights_with_ids, weather)
    return matched.select(ID, "match_kind", *READINGS, "rows_for_flight")


ALL_FALLBACK_CANDIDATES_SQL = f"""
    WITH same_hour AS (SELECT * FROM ({nearest_hour_sql()}) WHERE hour_offset = 0)
    SELECT *, count(*) OVER (PARTITION BY flight_id) AS rows_for_flight
    FROM (
        SELECT flight_id, 'same_hour' AS match_kind, {READINGS_SQL} FROM same_hour
        UNION
        SELECT flight_id, 'adjacent', {READINGS_SQL}
        FROM ({_candidates_sql()}) ANTI JOIN same_hour USING (flight_id)
    )
"""


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-hour matches, fallback matches and unmatched flights per airport and day."""
    return matching.match_coverage(*_read_departures_and_weather(spark, data_dir))


MATCH_COVERAGE_SQL = f"""
    SELECT origin, flight_date, count(*) AS n_flights,
        count(*) FILTER (hour_offset = 0) AS n_same_hour,
        count(*) FILTER (hour_offset <> 0) AS n_adjacent,
        count(*) FILTER (hour_offset IS NULL) AS n_dropped
    FROM ({_with_flight_id_sql()})
    LEFT JOIN (SELECT flight_id, hour_offset FROM ({nearest_hour_sql()})) USING (flight_id)
    GROUP BY origin, flight_date
"""


def match_prior_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each flight to the latest observation in the hour up to its scheduled departure."""
    matched = matching.match_as_of(*_read_departures_and_weather(spark, data_dir))
    return matched.select(*_FLIGHT_COLUMNS, "scheduled_at", *OBSERVATION_COLUMNS)


PRIOR_WEATHER_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, scheduled_at, date AS observed_at, {READINGS_SQL}
    FROM (
        SELECT *, CASE WHEN scheduled_dep_time BETWEEN 0 AND 2400 AND scheduled_dep_time % 100 < 60
            THEN flight_date + to_hours(dep_hour) + to_minutes(scheduled_dep_time % 100)
        END AS scheduled_at
        FROM ({_with_flight_id_sql()})
    ) LEFT JOIN weather_raw
        ON station = 'K' || origin AND date BETWEEN scheduled_at - INTERVAL 1 HOUR AND scheduled_at
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY date DESC, {READINGS_ORDER_SQL}) = 1
"""


def match_weather_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to weather after converting observation times from UTC to the airport's time zone."""
    stations = read_table(spark, data_dir, "stations")
    matched = matching.match_local_time(
        *_read_departures_and_weather(spark, data_dir), stations
    )
    return matched.select(
        *_FLIGHT_COLUMNS, "dep_hour", "observed_at", "observed_local", *READINGS
    )


_LOCAL_WEATHER_SQL = """(
    SELECT *, timezone(time_zone, timezone('UTC', date)) AS observed_local
    FROM weather_raw JOIN stations USING (station) WHERE time_zone IS NOT NULL
)"""

LOCAL_TIME_MATCHES_SQL = f"""
    SELECT {FLIGHT_COLUMNS_SQL}, dep_hour, observed_at, observed_local, {READINGS_SQL}
    FROM ({nearest_hour_sql(weather=_LOCAL_WEATHER_SQL, clock="observed_local")})
"""


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly observations and count the flights scheduled in each gap."""
    return observation_gaps(*_read_departures_and_weather(spark, data_dir))


WEATHER_GAPS_SQL = f"""
    WITH gaps AS (
        SELECT station, observed + INTERVAL 1 HOUR AS gap_start,
            lead(observed) OVER (PARTITION BY station ORDER BY observed) AS gap_end
        FROM (
            SELECT DISTINCT station, date_trunc('hour', date) AS observed
            FROM weather_raw WHERE station IS NOT NULL AND date IS NOT NULL
        ) QUALIFY gap_start < gap_end
    ), departures AS (
        SELECT origin, flight_date + to_hours(dep_hour) AS leaves
        FROM ({_with_flight_id_sql()}) WHERE scheduled_dep_time BETWEEN 0 AND 2400
    )
    SELECT station, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS gap_hours,
        count(leaves) AS n_flights
    FROM gaps LEFT JOIN departures
        ON station = 'K' || origin AND leaves >= gap_start AND leaves < gap_end
    GROUP BY station, gap_start, gap_end
"""
