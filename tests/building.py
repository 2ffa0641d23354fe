"""Builders for small test inputs. All flights, weather reports and malformed values are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gatecast.schemas import Table
from gatecast.session import create_small_df
from gatecast.sources.tables import stream_files

DAY = date(2025, 3, 1)


def make_timestamp(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def make_df(spark: SparkSession, table: Table, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return create_small_df(
        spark, [map(record.get, table.names) for record in records], table.schema
    )


def make_flight(scheduled_time: int | None, **columns) -> dict:
    defaults = {
        "year": 2025,
        "month": 3,
        "flight_date": DAY,
        "carrier_code": "ZZ",
        "origin": "ATL",
    }
    return {
        **defaults,
        "flight_number": 1,
        "scheduled_dep_time": scheduled_time,
        **columns,
    }


def make_observation(time_of_day: str, temp_c: float | None, **columns) -> dict:
    return {
        "station": "KATL",
        "date": make_timestamp(time_of_day),
        "temp_c": temp_c,
        **columns,
    }


def make_feed_row(flight_number: int, **fields) -> dict:
    return {
        "year": "2025",
        "month": "3",
        "fl_date": "3/1/2025 12:00:00 AM",
        "op_unique_carrier": "ZZ",
        "op_carrier_fl_num": str(flight_number),
        "origin": "ATL",
        "crs_dep_time": "0835",
        "source_file": "a.csv",
        "line_no": flight_number,
        "delivered_at": make_timestamp("05:00"),
        **fields,
    }


def make_weather_report(time: str | None, tmp: str = "+0100,1", **fields) -> dict:
    encoded_fields = {"tmp": tmp, "wnd": "270,1,N,0041,1", "vis": "016093,1,9,9"}
    return {"station": "KATL", "date": time, **encoded_fields, **fields}


def make_feature_row(flight_id: int, delay_flag: int, **columns) -> dict:
    return {
        "flight_id": flight_id,
        "delay_flag": delay_flag,
        "flight_date": DAY,
        "origin": "ATL",
        "carrier_code": "ZZ",
        "destination": "AAA",
        "dep_hour": 8,
        "day_of_week": 6,
        "temp_c": 10.0,
        "wind_speed_kph": 100.0,
        "visibility_km": 16.1,
        "diversion_rate_carrier": 0.1,
        **columns,
    }


def write_csv_file(
    path: Path, header: Sequence[str], records: Iterable[Mapping]
) -> str:
    """Write a CSV file with the given header. Records are keyed by lowercase column name."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        rows = [[record.get(name.lower()) for name in header] for record in records]
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_csv_folder(uri: str) -> pd.DataFrame:
    """Recursively read all CSV files in a local directory, as an external tool unaware of the store layout would."""
    files = Path(uri.removeprefix("file:")).rglob("*.csv")
    tables = [pd.read_csv(file, float_precision="round_trip") for file in files]
    return pd.concat([table for table in tables if len(table)])


class ParquetLandingDir:
    """A landing directory that receives a table's records as Parquet files."""

    def __init__(self, spark: SparkSession, parent_dir: Path, table: Table):
        self._spark = spark
        self._table = table
        self._folder = parent_dir / table.name
        self._folder.mkdir()

    def deliver(self, *records: Mapping) -> DataFrame:
        """Append the records and return a streaming DataFrame over the directory."""
        if records:
            make_df(self._spark, self._table, records).write.mode("append").parquet(
                str(self._folder)
            )
        return stream_files(self._spark, str(self._folder), self._table)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
