"""Queries for diversion and delay metrics by airport and carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators import rates, summaries
from gatecast.operators.features import DiversionRates
from gatecast.queries.features import feature_history
from gatecast.schemas import DELAY_CAUSES, FLIGHT_KEY, FLIGHTS
from gatecast.sources.tables import read_table

RATE_AGGREGATES_SQL = """
    count(*) AS n_flights, count(*) FILTER (diverted) AS n_diverted,
    sum(diverted::INTEGER) / count(*)
"""

FLIGHTS_BY_CODE_SQL = """
    SELECT * FROM (
        SELECT 'origin' AS kind, origin AS code, flight_date, diverted FROM flights_raw
        UNION ALL SELECT 'carrier', carrier_code, flight_date, diverted FROM flights_raw
    ) WHERE code IS NOT NULL
"""


def diversion_rate_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversion rate per origin airport."""
    flights = read_table(spark, data_dir, FLIGHTS.name)
    return rates.diversion_rates(flights, "origin", name="diversion_rate_origin")


ORIGIN_RATES_SQL = f"""
    SELECT origin, {RATE_AGGREGATES_SQL} AS diversion_rate_origin FROM flights_raw GROUP BY origin
"""


def diversion_rate_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversion rate per carrier."""
    flights = read_table(spark, data_dir, FLIGHTS.name)
    return rates.diversion_rates(flights, "carrier_code", name="diversion_rate_carrier")


CARRIER_RATES_SQL = f"""
    SELECT carrier_code, {RATE_AGGREGATES_SQL} AS diversion_rate_carrier
    FROM flights_raw GROUP BY carrier_code
"""


def join_rate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join origin and carrier diversion rates to all stored flights, with or without a weather match."""
    flights = read_table(spark, data_dir, FLIGHTS.name)
    return DiversionRates.of(flights).attach(flights.select(*FLIGHT_KEY, "diverted"))


FLIGHTS_WITH_RATES_SQL = f"""
    SELECT flight_date, carrier_code, flight_number, origin, diverted,
        diversion_rate_origin, diversion_rate_carrier
    FROM flights_raw
    LEFT JOIN ({ORIGIN_RATES_SQL}) USING (origin)
    LEFT JOIN ({CARRIER_RATES_SQL}) USING (carrier_code)
"""


def prior_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily point-in-time diversion rates per airport and carrier, using only earlier days."""
    return rates.prior_diversion_rates(read_table(spark, data_dir, FLIGHTS.name))


PRIOR_RATES_SQL = f"""
    WITH flights AS ({FLIGHTS_BY_CODE_SQL} AND flight_date IS NOT NULL)
    SELECT day.*, count(earlier.code) AS prior_flights,
        count(*) FILTER (earlier.diverted) AS prior_diverted,
        prior_diverted / nullif(prior_flights, 0) AS prior_rate
    FROM (SELECT DISTINCT kind, code, flight_date FROM flights) AS day
    LEFT JOIN flights earlier ON earlier.kind = day.kind AND earlier.code = day.code
        AND earlier.flight_date < day.flight_date
    GROUP BY day.kind, day.code, day.flight_date
"""


def monthly_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays, delay causes, cancellations and diversions by airport, carrier and month."""
    return summaries.monthly_delays(read_table(spark, data_dir, FLIGHTS.name))


MONTHLY_DELAYS_SQL = f"""
    SELECT origin, carrier_code, date_trunc('month', flight_date)::DATE AS month_start,
        count(*) AS n_flights, count(*) FILTER (arr_delay > 15) AS n_delayed,
        count(*) FILTER (cancelled) AS n_cancelled, count(*) FILTER (diverted) AS n_diverted,
        n_delayed / n_flights AS delay_rate, avg(arr_delay) AS mean_arr_delay,
        {", ".join(f"coalesce(sum({cause}), 0) AS {cause}" for cause in DELAY_CAUSES)}
    FROM flights_raw GROUP BY 1, 2, 3
"""


def delay_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per temperature, wind speed and visibility bin."""
    return summaries.delay_rate_by_bin(feature_history(spark, data_dir))


DELAYS_BY_WEATHER_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS measure, floor({name} / {bin_width}) * {bin_width} AS band_start,
        count(*) AS n_flights, sum(delay_flag)::BIGINT AS n_delayed, avg(delay_flag) AS delay_rate
    FROM feature_history WHERE {name} IS NOT NULL GROUP BY 2
    """
    for name, bin_width in [("temp_c", 5), ("wind_speed_kph", 50), ("visibility_km", 2)]
)
