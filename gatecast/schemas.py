"""Table schemas and the feature column groups used by the models."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class Table:
    """A table definition: SQL types by column name, constraints and partitioning.

    ``hidden`` columns are optional metadata that a store saves with each row and returns only on request.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, name: str, df: DataFrame, **options) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes), **options)

    @property
    def with_hidden(self) -> Table:
        """A copy of this table with its hidden columns exposed as regular columns."""
        defaults = {**self.defaults, **dict.fromkeys(self.hidden, "NULL")}
        return replace(
            self, columns={**self.columns, **self.hidden}, defaults=defaults, hidden={}
        )

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame type of each column, with ``varchar(n)`` mapped to ``string``."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.columns.items()
        }

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def text_limits(self) -> dict[str, int]:
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def types_of(self, *names: str) -> dict[str, str]:
        return {name: self.types[name] for name in names}


# Lineage of a feed row: its source file, line number and file delivery time.
DELIVERY_COLUMNS = {
    "source_file": "string",
    "line_no": "bigint",
    "delivered_at": "timestamp_ntz",
}

FLIGHTS = Table(
    "flights_raw",
    {
        "year": "int",
        "month": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "flight_date": "date",
        "carrier_code": "varchar(10)",
        "flight_number": "int",
        "origin": "varchar(5)",
        "destination": "varchar(5)",
        "scheduled_dep_time": "int",
        "actual_dep_time": "int",
        "dep_delay": "double",
        "scheduled_arr_time": "int",
        "actual_arr_time": "int",
        "arr_delay": "double",
        "cancelled": "boolean",
        "cancellation_code": "varchar(5)",
        "diverted": "boolean",
        "distance": "double",
        "carrier_delay": "double",
        "weather_delay": "double",
        "nas_delay": "double",
        "security_delay": "double",
        "late_aircraft_delay": "double",
    },
    partition_by=("year", "month"),
    hidden=DELIVERY_COLUMNS,
)

WEATHER = Table(
    "weather_raw",
    {
        # Feeds include non-airport stations, whose IDs can be any length.
        "station": "string",
        "date": "timestamp_ntz",
        "temp_c": "double",
        "wind_speed_kph": "double",
        "visibility_km": "double",
        "weather_code": "varchar(20)",
    },
)

FEATURES = Table(
    "flight_weather_features",
    {
        "flight_id": "bigint",
        "flight_date": "date",
        "carrier_code": "varchar(10)",
        "origin": "varchar(5)",
        "destination": "varchar(5)",
        "dep_hour": "int",
        "day_of_week": "int",
        "temp_c": "double",
        "wind_speed_kph": "double",
        "visibility_km": "double",
        "weather_code": "varchar(20)",
        "dep_delay": "double",
        "arr_delay": "double",
        "delay_flag": "int",
        "diversion_rate_origin": "double",
        "diversion_rate_carrier": "double",
    },
    key="flight_id",
)

PREDICTIONS = Table(
    "flight_predictions",
    {
        "flight_id": "bigint",
        "prediction": "double",
        "predicted_label": "int",
        "predicted_on": "timestamp_ntz",
    },
    defaults={"predicted_on": "localtimestamp()"},
)

STORE_TABLES = (FLIGHTS, WEATHER, FEATURES, PREDICTIONS)

# Flight columns that have a different name in the source file header.
_HEADER_NAMES = {
    "flight_date": "fl_date",
    "carrier_code": "op_unique_carrier",
    "flight_number": "op_carrier_fl_num",
    "destination": "dest",
    "scheduled_dep_time": "crs_dep_time",
    "actual_dep_time": "dep_time",
    "scheduled_arr_time": "crs_arr_time",
    "actual_arr_time": "arr_time",
}
FEED_FIELD_BY_COLUMN = {name: _HEADER_NAMES.get(name, name) for name in FLIGHTS.names}
FLIGHT_FEED_FIELDS = tuple(FEED_FIELD_BY_COLUMN.values())
WEATHER_FEED_FIELDS = ("station", "date", "tmp", "wnd", "vis")

FLIGHT_FEED = Table(
    "flight_feed", {**dict.fromkeys(FLIGHT_FEED_FIELDS, "string"), **DELIVERY_COLUMNS}
)
WEATHER_FEED = Table("weather_feed", dict.fromkeys(WEATHER_FEED_FIELDS, "string"))

FLIGHT_KEY = ("flight_date", "carrier_code", "flight_number", "origin")
READINGS = ("temp_c", "wind_speed_kph", "visibility_km", "weather_code")
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

ID = "flight_id"
LABEL = "delay_flag"
LEAKAGE_COLUMNS = ("dep_delay", "arr_delay")
CATEGORICAL_FEATURES = ("carrier_code", "destination", "dep_hour", "day_of_week")
NUMERIC_FEATURES = (
    "temp_c",
    "wind_speed_kph",
    "visibility_km",
    "diversion_rate_carrier",
)
MODEL_INPUTS = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

# Default study parameters.
DEFAULT_ORIGIN = "ATL"
DEFAULT_MONTH = 3
DEFAULT_SEED = 42
