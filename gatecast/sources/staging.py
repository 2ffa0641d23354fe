"""Temporary Parquet storage in the shared directory for a job's large intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gatecast.session import new_scratch_dir
from gatecast.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """Context manager for temporary tables that survive executor loss and are deleted on exit.

    Unlike checkpoints, staged tables are compressed and columnar. Any result used after the ``with``
    block must first be checkpointed or written elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = Folder(spark, new_scratch_dir(spark, "staging"))
        self._numbers = count()
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove("")

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files and return the staged table."""
        name = str(next(self._numbers))
        with dropping_shuffles(self.spark):
            df.write.parquet(self._folder / name)
        staged_df = self.spark.read.schema(df.schema).parquet(self._folder / name)
        self._names[staged_df] = name
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        """Delete a table returned by :meth:`write` without waiting for the context to exit."""
        self._folder.remove(self._names.pop(staged_df))


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    # If the user or another thread has already enabled cleanup, leave the setting alone.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
