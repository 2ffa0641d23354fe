"""CSV files with headers: exports that round-trip losslessly, and input files read by column name."""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gatecast.functions.csv_fields import header_names
from gatecast.operators.frames import column_positions
from gatecast.operators.joins import Lookup
from gatecast.sources.files import FILE_KEY, file_key_columns
from gatecast.sources.staging import Staging

# Per RFC 4180, escape quotes by doubling them and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# With a null sentinel that never occurs in data, unquoted empty fields read as null and quoted ones as "".
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0null\0"}

# Multiline CSV files are not splittable across tasks, so cap the size of exported files.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read :func:`write_csv` output, failing on any header or value that does not match ``schema``."""
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.option("lineSep", "\n").schema(schema).csv(paths)


def stage_csv_files(
    staging: Staging,
    path: str,
    names: Sequence[str],
    multiline: bool = False,
    file_filter: Column | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows.drop(*FILE_KEY),
) -> DataFrame:
    """Parse the CSV files at ``path`` once and stage the named columns as strings.

    Column order, case and extra columns are ignored; a file missing a named column raises an error. If
    all files share a layout, they are read in a single pass in which Spark validates each header.
    Otherwise, an extra pass first resolves each file's layout.

    ``file_filter`` is a predicate on ``_metadata`` that prunes files without opening them. ``transform``
    receives the named columns and ``FILE_KEY`` and returns the DataFrame to stage. Set ``multiline`` if
    quoted fields may contain line breaks; files can then no longer be split across tasks.
    """
    spark = staging.spark
    predicate = F.lit(True) if file_filter is None else file_filter
    first_blocks_df = (
        spark.read.text(path)
        .where(predicate)
        .where("_metadata.file_block_start = 0 AND value <> ''")
    )
    lines_df = first_blocks_df.select(
        F.col("_metadata.file_path").alias("source_file"), "value"
    )

    def scan(fields: Sequence[str], **options: bool) -> DataFrame:
        reader = spark.read.options(**_READ_OPTIONS, **options, multiLine=multiline)
        return reader.schema(_build_string_schema(fields)).csv(path).where(predicate)

    file, header = lines_df.first() or (path, ",".join(names))
    positions = column_positions(_parse_header(header), names, file)
    raw_df = scan(_parse_header(header), enforceSchema=False)
    selected_df = raw_df.select(*[raw_df[i] for i in positions], *file_key_columns())
    try:
        return staging.write(transform(selected_df.toDF(*names, *FILE_KEY)))
    except Exception as error:
        if "CSV header" not in str(error):
            raise

    layouts = _get_header_positions(lines_df, names)
    wide_df = scan([""] * layouts.rows.agg(F.max(F.array_max("positions"))).first()[0])
    records_df = wide_df.select(
        F.array(*wide_df.columns).alias("fields"), *file_key_columns()
    )
    values = [
        F.element_at("fields", F.col("positions")[i]).alias(name)
        for i, name in enumerate(names)
    ]
    return staging.write(
        transform(
            layouts.attach(records_df, ["source_file"]).select(*values, *FILE_KEY)
        )
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def _build_string_schema(fields: Sequence[str]) -> StructType:
    """Build an all-string schema from a header, naming blank and duplicate columns by position."""
    lowered = [field.lower() for field in fields]
    names = [
        name if name and lowered.index(name) == i else f"_c{i}"
        for i, name in enumerate(lowered)
    ]
    return StructType([StructField(name, StringType()) for name in names])


def _get_header_positions(lines_df: DataFrame, names: Sequence[str]) -> Lookup:
    """Return a lookup of the 1-based ``positions`` of ``names`` in each file's header."""
    numbered_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    headers_df = numbered_df.groupBy("source_file").agg(
        F.min_by("value", "position").alias("header")
    )
    positions = F.array(
        *[F.array_position("names", name.lower()) for name in names]
    ).cast("array<int>")
    parsed_df = headers_df.withColumn(
        "names", header_names(F.col("header"))
    ).withColumn("positions", positions)
    invalid_header = F.when(F.array_contains("positions", 0), F.col("header")).alias(
        "faulty"
    )
    layouts = Lookup.of(parsed_df.select("source_file", "positions", invalid_header))
    for file, _, header in layouts.rows.where("faulty IS NOT NULL").take(1):
        column_positions(_parse_header(header), names, file)
    return layouts
