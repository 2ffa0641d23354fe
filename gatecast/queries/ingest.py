"""Queries that read, validate and load source files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators import flight_feed
from gatecast.operators.constraints import count_violations
from gatecast.operators.weather import decode_true_units
from gatecast.plans import loading, setup, weather
from gatecast.schemas import (
    FEATURES,
    FEED_FIELD_BY_COLUMN,
    FLIGHT_FEED_FIELDS,
    FLIGHTS,
    ID,
    WEATHER,
    WEATHER_FEED_FIELDS,
)
from gatecast.session import repartition_if_small
from gatecast.sources import archives
from gatecast.sources.store import Store
from gatecast.sources.tables import read_table, create_store_with_tables

_NULL_MARKERS_SQL = "('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null')"
_FLIGHT_COLUMNS = ", ".join(FLIGHTS.names)


def cast_field_sql(name: str) -> str:
    """Return SQL that casts the feed field for flight column ``name`` to that column's type."""
    field = FEED_FIELD_BY_COLUMN[name]
    number_sql = (
        f"CASE WHEN regexp_full_match({field}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') "
        f"THEN TRY_CAST(trim({field}) AS DOUBLE) END"
    )
    return {
        "string": f"CASE WHEN {field} NOT IN {_NULL_MARKERS_SQL} THEN {field} END",
        "double": number_sql,
        "int": f"CASE WHEN {number_sql} % 1 = 0 THEN TRY_CAST({number_sql} AS INTEGER) END",
        "boolean": f"({number_sql} <> 0)",
        "date": f"try_strptime({field}, '%m/%d/%Y %I:%M:%S %p')::DATE",
    }[FLIGHTS.types[name]]


TYPED_FLIGHT_COLUMNS_SQL = ", ".join(
    f"{cast_field_sql(name)} AS {name}" for name in FLIGHTS.names
)

FEED_LENGTH_CHECK_SQL = """
    coalesce(length(op_unique_carrier), 0) <= 10 AND coalesce(length(origin), 0) <= 5
    AND coalesce(length(dest), 0) <= 5 AND coalesce(length(cancellation_code), 0) <= 5
"""


def parse_packed_field_sql(field: str, position: int) -> str:
    part_sql = f"string_split({field}, ',')[{position}]"
    return f"CASE WHEN regexp_full_match({part_sql}, ' *[+-]?[0-9]{{1,9}} *') THEN trim({part_sql})::DOUBLE END"


_PARSED_REPORTS_SQL = f"""
    SELECT * FROM (
        SELECT station,
            CASE WHEN length(date) = 19 THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS date,
            {parse_packed_field_sql("tmp", 1)} AS tmp, {parse_packed_field_sql("wnd", 4)} AS wnd,
            {parse_packed_field_sql("vis", 1)} AS vis
        FROM weather_feed
    ) WHERE date IS NOT NULL
"""

DECODED_REPORTS_SQL = f"""
    SELECT station, date, tmp / 10 AS temp_c,
        printf('%.1f', wnd * 3.6)::DOUBLE AS wind_speed_kph,
        printf('%.1f', vis / 1000)::DOUBLE AS visibility_km, 'Clear' AS weather_code
    FROM ({_PARSED_REPORTS_SQL})
"""


def _split_lines_sql(table: str) -> str:
    return f"""
        SELECT file_name, line_no, [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {table} WHERE line_text <> ''
    """


def _named_fields_sql(table: str, field_names: tuple[str, ...]) -> str:
    fields_sql = ", ".join(
        f"nullif(line.fields[list_position([lower(h) FOR h IN header.fields], '{name}')], '') AS {name}"
        for name in field_names
    )
    return f"""
        WITH split AS ({_split_lines_sql(table)})
        SELECT file_name, line.line_no, {fields_sql}
        FROM split line JOIN split header USING (file_name)
        WHERE header.line_no = 1 AND line.line_no > 1
    """


def _read_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "flight_feed"))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a store with only the two raw tables, then list all four."""
    return setup.ensure_tables(
        create_store_with_tables(spark, data_dir, FLIGHTS, WEATHER)
    )


STORE_TABLES_SQL = """
    SELECT 'flights_raw' AS table_name, false AS created, 24 AS column_count, count(*) AS row_count
    FROM flights_raw
    UNION ALL SELECT 'weather_raw', false, 6, count(*) FROM weather_raw
    UNION ALL SELECT 'flight_weather_features', true, 16, 0
    UNION ALL SELECT 'flight_predictions', true, 4, 0
"""


def scan_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived flight files with differing headers into a single typed schema."""
    return archives.scan_flights(read_table(spark, data_dir, "flight_lines"))


ARCHIVED_FLIGHTS_SQL = f"""
    SELECT file_name, line_no, {TYPED_FLIGHT_COLUMNS_SQL}
    FROM ({_named_fields_sql("flight_lines", FLIGHT_FEED_FIELDS)})
"""


def scan_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived weather station files into a single table of raw reports."""
    return archives.scan_reports(read_table(spark, data_dir, "weather_lines"))


ARCHIVED_REPORTS_SQL = _named_fields_sql("weather_lines", archives.REPORT_FIELDS)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived file's header and report any missing required columns."""
    flight_checks = archives.check_headers(
        read_table(spark, data_dir, "flight_lines"), FLIGHT_FEED_FIELDS
    )
    weather_checks = archives.check_headers(
        read_table(spark, data_dir, "weather_lines"), WEATHER_FEED_FIELDS
    )
    return flight_checks.select(F.lit("flights").alias("kind"), "*").union(
        weather_checks.select(F.lit("weather").alias("kind"), "*")
    )


HEADER_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, file_name,
        coalesce(array_to_string([n FOR n IN {required} IF NOT list_contains(names, n)], ','), '')
            AS missing,
        len([n FOR n IN names IF NOT list_contains({required}, n)])::INTEGER AS n_extra,
        n_lines, list_has_all(names, {required}) AS accepted
    FROM (
        SELECT file_name, n_lines, coalesce([lower(h) FOR h IN fields], []) AS names
        FROM (
            SELECT file_name, count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines
            FROM {table} GROUP BY ALL
        ) LEFT JOIN ({_split_lines_sql(table)} AND line_no = 1) USING (file_name)
    )
    """
    for kind, table, required in [
        ("flights", "flight_lines", list(FLIGHT_FEED_FIELDS)),
        ("weather", "weather_lines", list(WEATHER_FEED_FIELDS)),
    ]
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key and string length constraint."""
    constraints = {
        "flight_feed": (None, flight_feed.FEED_TEXT_LIMITS),
        "feature_history": (ID, FEATURES.text_limits),
        "flight_predictions": (ID, None),
    }
    violation_counts = [
        count_violations(read_table(spark, data_dir, name), key, max_lengths).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (key, max_lengths) in constraints.items()
    ]
    return reduce(DataFrame.union, violation_counts)


VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, {count_sql} AS violations FROM {table}"
    for table, rule, count_sql in [
        (
            "flight_feed",
            "op_unique_carrier_too_long",
            "count(*) FILTER (length(op_unique_carrier) > 10)",
        ),
        ("flight_feed", "origin_too_long", "count(*) FILTER (length(origin) > 5)"),
        ("flight_feed", "dest_too_long", "count(*) FILTER (length(dest) > 5)"),
        (
            "flight_feed",
            "cancellation_code_too_long",
            "count(*) FILTER (length(cancellation_code) > 5)",
        ),
        (
            "feature_history",
            "carrier_code_too_long",
            "count(*) FILTER (length(carrier_code) > 10)",
        ),
        ("feature_history", "origin_too_long", "count(*) FILTER (length(origin) > 5)"),
        (
            "feature_history",
            "destination_too_long",
            "count(*) FILTER (length(destination) > 5)",
        ),
        (
            "feature_history",
            "weather_code_too_long",
            "count(*) FILTER (length(weather_code) > 20)",
        ),
        ("feature_history", "flight_id_null", "count(*) - count(flight_id)"),
        (
            "feature_history",
            "flight_id_repeated",
            "count(flight_id) - count(DISTINCT flight_id)",
        ),
        ("flight_predictions", "flight_id_null", "count(*) - count(flight_id)"),
        (
            "flight_predictions",
            "flight_id_repeated",
            "count(flight_id) - count(DISTINCT flight_id)",
        ),
    ]
)


def feed_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values per feed column; unparseable ones load as null."""
    return flight_feed.parse_report(_read_flight_feed(spark, data_dir))


PARSE_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name,
        count(*) FILTER ({field} IS NULL OR {field} IN {_NULL_MARKERS_SQL}) AS n_missing,
        count(*) FILTER ({field} NOT IN {_NULL_MARKERS_SQL} AND {cast_field_sql(name)} IS NULL) AS n_unreadable,
        count({cast_field_sql(name)}) AS n_valid
    FROM flight_feed
    """ for name, field in FEED_FIELD_BY_COLUMN.items())


def publish_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the flight files whose rows are all valid, and return each file's validation result."""
    return loading.publish_validated_files(
        Store.scratch(spark), _read_flight_feed(spark, data_dir)
    )


_HAS_INVALID_NUMBER_SQL = " OR ".join(
    f"({FEED_FIELD_BY_COLUMN[name]} NOT IN {_NULL_MARKERS_SQL} AND {cast_field_sql(name)} IS NULL)"
    for name, dtype in FLIGHTS.types.items()
    if dtype in ("int", "double", "boolean")
)

FILE_VALIDATION_SQL = f"""
    SELECT *, bad_rows = 0 AS published, if(bad_rows = 0, n_rows, 0) AS stored_rows
    FROM (
        SELECT source_file, count(*) AS n_rows,
            count(*) FILTER (NOT ({FEED_LENGTH_CHECK_SQL}) OR {_HAS_INVALID_NUMBER_SQL}) AS bad_rows
        FROM flight_feed GROUP BY source_file
    )
"""


def load_flights_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into a table partitioned by year and month, and read it back."""
    store = Store.scratch(spark)
    loading.load_flights(store, _read_flight_feed(spark, data_dir))
    return store.read(FLIGHTS)


LOADED_FLIGHTS_SQL = f"""
    SELECT {TYPED_FLIGHT_COLUMNS_SQL} FROM (SELECT * FROM flight_feed WHERE {FEED_LENGTH_CHECK_SQL})
"""


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed record per flight and return all stored flights with their merge outcome."""
    store = create_store_with_tables(spark, data_dir, FLIGHTS)
    loading.merge_corrections(store, _read_flight_feed(spark, data_dir))
    return loading.flights_with_outcome(store)


MERGED_FLIGHTS_SQL = f"""
    WITH typed AS (
        SELECT {TYPED_FLIGHT_COLUMNS_SQL}, delivered_at, source_file, line_no
        FROM (SELECT * FROM flight_feed WHERE {FEED_LENGTH_CHECK_SQL})
    ), newest AS (
        SELECT {_FLIGHT_COLUMNS} FROM typed
        WHERE flight_date IS NOT NULL AND carrier_code IS NOT NULL
            AND flight_number IS NOT NULL AND origin IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY flight_date, carrier_code, flight_number, origin
            ORDER BY delivered_at DESC, source_file DESC, line_no DESC
        ) = 1
    )
    SELECT *, 'kept' AS outcome
    FROM flights_raw ANTI JOIN newest USING (flight_date, carrier_code, flight_number, origin)
    UNION ALL SELECT *, 'updated'
    FROM newest SEMI JOIN flights_raw USING (flight_date, carrier_code, flight_number, origin)
    UNION ALL SELECT *, 'inserted'
    FROM newest ANTI JOIN flights_raw USING (flight_date, carrier_code, flight_number, origin)
"""


def clean_weather_true_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode reports with a valid timestamp, converting wind to km/h and missing-value sentinels to null."""
    return decode_true_units(read_table(spark, data_dir, "weather_feed"))


PHYSICAL_UNITS_SQL = f"""
    SELECT station, date, nullif(tmp, 9999) / 10 AS temp_c,
        nullif(wnd, 9999) * 0.36 AS wind_speed_kph, nullif(vis, 999999) / 1000 AS visibility_km
    FROM ({_PARSED_REPORTS_SQL})
"""


def append_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and append new and late-arriving reports, then return all stored observations."""
    store = create_store_with_tables(spark, data_dir, WEATHER)
    existing_df = store.read(WEATHER)
    new_df = weather.append_new_observations(
        store, read_table(spark, data_dir, "weather_feed")
    )
    return existing_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


APPENDED_OBSERVATIONS_SQL = f"""
    SELECT *, false AS is_new FROM weather_raw
    UNION ALL
    SELECT DISTINCT *, true FROM ({DECODED_REPORTS_SQL}) ANTI JOIN weather_raw USING (station, date)
    WHERE station IS NOT NULL
"""
