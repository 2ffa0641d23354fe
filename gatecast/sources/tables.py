"""Batch and streaming readers for Parquet tables stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.schemas import Table
from gatecast.sources.store import Store

DEFAULT_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_store_with_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a scratch store and register ``tables`` from ``data_dir`` without copying their data."""
    store = Store.scratch(spark)
    with store.transaction() as txn:
        for table in tables:
            txn.adopt(table, table_path(data_dir, table.name))
    return store


def stream_files(
    spark: SparkSession, path: str, table: Table, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the schema of ``table``."""
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark skips files over a week older than the newest one, but late files must be processed.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a stream. A glob lets the source accept either a single file or a directory."""
    return stream_files(spark, table_path(data_dir, f"{{{table.name}}}"), table)
