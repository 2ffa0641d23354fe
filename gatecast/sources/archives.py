"""Parse archived CSV files stored one line per row, as ``file_name``, ``line_no`` and ``line_text``.

Each file has its own header. Headers are resolved to field positions once per file and joined to
the lines, so a single scan handles any number of layouts and large files can be split across
tasks. Fields must not contain line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatecast.functions.csv_fields import header_names, split_fields, unquote
from gatecast.functions.general import evaluate_once
from gatecast.operators.flight_feed import HEADER_FAULTS, type_flights
from gatecast.operators.joins import lookup_join
from gatecast.schemas import FLIGHT_FEED, FLIGHT_FEED_FIELDS
from gatecast.session import checkpoint_rows
from gatecast.sources.files import file_key_columns

LINE_KEY = ("file_name", "line_no")
REPORT_FIELDS = ("station", "date", "wnd", "vis", "tmp", "rem")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines, with each file's modification time.

    Each task numbers the lines in its file block; cumulative block line counts then give the offsets.
    """
    file_name, delivered_at = file_key_columns()
    lines_df = checkpoint_rows(
        spark.read.text(path).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
            delivered_at,
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last")
    )
    running_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (running_count - F.col("last")).alias("offset")
    )
    return lookup_join(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name",
        (F.col("position") + F.col("offset")).alias("line_no"),
        "line_text",
        "delivered_at",
    )


def read_flight_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read flight files as feed rows with their source file, line number and delivery time.

    ``HEADER_FAULTS`` lists the columns missing from a row's file; loading quarantines such rows.
    """
    lines_df = read_lines(spark, path)
    missing = F.array_except(
        F.lit(list(FLIGHT_FEED_FIELDS)), header_names(F.col("line_text"))
    )
    errors = F.transform(missing, lambda name: F.concat(name, F.lit("_missing"))).alias(
        HEADER_FAULTS
    )
    headers_df = lines_df.where(_is_header()).select("file_name", errors)
    feed_df = lookup_join(
        scan_fields(lines_df, FLIGHT_FEED_FIELDS), headers_df, ["file_name"]
    )
    return feed_df.withColumnRenamed("file_name", "source_file").select(
        *FLIGHT_FEED.names, HEADER_FAULTS
    )


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_record() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def scan_fields(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the named fields as strings: null if empty, or missing from the record or header."""
    positions = [F.array_position("header", name) for name in names]
    layouts_df = (
        lines_df.where(_is_header())
        .withColumn("header", header_names(F.col("line_text")))
        .select("file_name", F.array(*positions).cast("array<int>").alias("positions"))
    )
    records_df = lookup_join(
        lines_df.where(_is_record()), layouts_df, ["file_name"], "inner"
    )

    def get_field_value(position: Column) -> Column:
        field = F.get("fields", position - 1)
        return F.when(~field.isin("", '""'), unquote(field))

    field_exprs = [f"picked[{i}] AS `{name}`" for i, name in enumerate(names)]
    return (
        records_df.withColumn("fields", evaluate_once(split_fields(F.col("line_text"))))
        .withColumn("picked", evaluate_once(F.transform("positions", get_field_value)))
        .selectExpr(*lines_df.drop("line_text").columns, *field_exprs)
    )


def scan_flights(lines_df: DataFrame) -> DataFrame:
    """Parse archived flight files and cast their fields to the flight table's types."""
    return type_flights(scan_fields(lines_df, FLIGHT_FEED_FIELDS), LINE_KEY)


def scan_reports(lines_df: DataFrame) -> DataFrame:
    """Parse archived station files into raw reports, without decoding the measurements."""
    return scan_fields(lines_df, REPORT_FIELDS)


def check_headers(lines_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate each file's header, reporting missing required columns and the number of extra columns."""
    files_df = lines_df.groupBy("file_name").agg(
        F.count_if(_is_record()).alias("n_lines")
    )
    headers_df = lines_df.where(_is_header()).select("file_name", "line_text")
    parsed_df = files_df.join(headers_df, "file_name", "left").withColumn(
        "names", header_names(F.col("line_text"))
    )
    missing = F.array_except(F.lit(list(required)), "names")
    return parsed_df.select(
        "file_name",
        F.array_join(missing, ",").alias("missing"),
        F.size(F.filter("names", lambda name: ~name.isin(*required))).alias("n_extra"),
        "n_lines",
        (F.size(missing) == 0).alias("accepted"),
    )
