"""Aggregate delay statistics by month and by weather conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.general import floor_to_multiple
from gatecast.functions.schedule import delay_flag
from gatecast.schemas import DELAY_CAUSES, LABEL

WEATHER_BIN_WIDTHS = {"temp_c": 5.0, "wind_speed_kph": 50.0, "visibility_km": 2.0}


def monthly_delays(flights_df: DataFrame) -> DataFrame:
    """Aggregate delays, minutes by cause, cancellations and diversions by origin, carrier and month."""
    n_delayed = F.sum(delay_flag(F.col("arr_delay")))
    month_start = F.trunc("flight_date", "month").alias("month_start")
    return flights_df.groupBy("origin", "carrier_code", month_start).agg(
        F.count("*").alias("n_flights"),
        n_delayed.alias("n_delayed"),
        F.count_if("cancelled").alias("n_cancelled"),
        F.count_if("diverted").alias("n_diverted"),
        (n_delayed / F.count("*")).alias("delay_rate"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        *[F.zeroifnull(F.sum(cause)).alias(cause) for cause in DELAY_CAUSES],
    )


def delay_rate_by_bin(
    features_df: DataFrame, bin_widths: Mapping[str, float] = WEATHER_BIN_WIDTHS
) -> DataFrame:
    """Compute the delay rate in equal-width bins of each column in ``bin_widths``."""
    bins = [
        floor_to_multiple(F.col(name), F.lit(width)).alias(name)
        for name, width in bin_widths.items()
    ]
    return (
        features_df.unpivot(LABEL, bins, "measure", "band_start")
        .where(F.col("band_start").isNotNull())
        .groupBy("measure", "band_start")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col(LABEL) == 1).alias("n_delayed"),
        )
        .withColumn("delay_rate", F.col("n_delayed") / F.col("n_flights"))
    )
