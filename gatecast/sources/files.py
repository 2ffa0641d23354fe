"""Directory listings and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The key includes the modification time so that overwritten files are reprocessed.
FILE_KEY = ("source_file", "delivered_at")


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(self / "") for status in statuses
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        target = self._hadoop_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._hadoop_path(self / name), target
        ):
            raise OSError(f"Cannot move {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created in this run."""
        self._fs.delete(self._hadoop_path(self / name), True)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            self._fs.delete(temp_path, False)
            error_type = FileExistsError if self.exists(name) else OSError
            raise error_type(f"Cannot create {self / name}")


def file_key_columns() -> list[Column]:
    """Return the ``FILE_KEY`` columns for a file scan: the file's URI and modification time in UTC."""
    since_epoch = F.unix_millis("_metadata.file_modification_time") * F.expr(
        "INTERVAL 1 MILLISECOND"
    )
    key_columns = [
        F.col("_metadata.file_path"),
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch,
    ]
    return [column.alias(name) for column, name in zip(key_columns, FILE_KEY)]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_KEY`` of each file matching a file path, directory or glob, without opening any."""
    return spark.read.format("binaryFile").load(path).select(file_key_columns())


def compute_delivery_id(spark: SparkSession, path: str) -> str:
    """Compute a digest that changes when a file at ``path`` is added, removed or overwritten."""
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*FILE_KEY))))
    return list_files(spark, path).agg(digest).first()[0]
