"""Column expressions for flight times, weather station IDs and the delay label.

Timestamps are timezone-naive, and no expression depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY_THRESHOLD_MINUTES = 15
STATION_PREFIX = "K"


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time, truncating toward zero. Midnight written as 2400 returns 24."""
    return (hhmm / 100).cast("int")


def clock_minutes(hhmm: Column) -> Column:
    """Convert an HHMM time to minutes since midnight, or null for an invalid time such as 1275."""
    return F.when(
        hhmm.between(0, 2400) & (hhmm % 100 < 60), clock_hour(hhmm) * 60 + hhmm % 100
    )


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Return hours since the Unix epoch, for arithmetic across day boundaries."""
    return F.unix_date(day).cast("bigint") * 24 + hour


def timestamp_from_minutes(day: Column, minutes: Column) -> Column:
    """Return the timestamp ``minutes`` after the start of ``day``."""
    return day.cast("timestamp_ntz") + minutes * F.expr("INTERVAL 1 MINUTE")


def from_epoch_hour(hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of :func:`to_epoch_hour`."""
    return timestamp_from_minutes(
        F.date_from_unix_date(F.floor(hours / 24).cast("int")), F.pmod(hours, 24) * 60
    )


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp_from_minutes(timestamp.cast("date"), F.hour(timestamp) * 60)


def airport_station(airport: Column) -> Column:
    """Return the weather station ID for an airport code."""
    return F.concat(F.lit(STATION_PREFIX), airport)


def delay_flag(arr_delay: Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """Return 1 if the arrival delay exceeds ``threshold`` minutes, else 0 (including null and NaN)."""
    return F.when((arr_delay > threshold) & ~F.isnan(arr_delay), 1).otherwise(0)
