"""CSV exports at a fixed path, readable by external tools and fully replaced by each new export."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gatecast.session import run_concurrently
from gatecast.sources.csv_files import read_csv, write_csv
from gatecast.sources.files import Folder

# Holds in-progress exports and backups of replaced ones.
_STAGING_DIR = "_exports"
_MARKER_FILE = "_export.json"


@dataclass(frozen=True)
class Export:
    """The directory ``name`` under ``parent``, holding each row of the last completed export exactly once."""

    spark: SparkSession
    parent: Folder
    name: str

    @staticmethod
    def unused(parent: Folder) -> list[str]:
        """List the replaced or incomplete exports under ``parent``."""
        return parent.glob(f"{_STAGING_DIR}/*")

    @property
    def path(self) -> str:
        return self.parent / self.name

    @property
    def note(self) -> Any:
        """The metadata saved with the current export, or ``None`` if there is no export."""
        marker = f"{self.name}/{_MARKER_FILE}"
        return self.parent.read_json(marker) if self.parent.exists(marker) else None

    def replace(
        self, rows: DataFrame | Mapping[str, DataFrame], note: Any = None
    ) -> None:
        """Stage a DataFrame, or several in subdirectories, then move the result into place.

        On failure the previous export stays in place. On success it is kept as a backup. An existing
        directory that is not an export is never modified.
        """
        target_exists = self.parent.exists(self.name)
        if target_exists and not self.parent.exists(f"{self.name}/{_MARKER_FILE}"):
            raise FileExistsError(f"{self.path} exists and is not an export")
        temp_dir = f"{_STAGING_DIR}/{self.name}-{uuid.uuid4().hex[:12]}"
        parts = {"": rows} if isinstance(rows, DataFrame) else rows
        writes = [
            partial(write_csv, df, self.parent / f"{temp_dir}/{name}")
            for name, df in parts.items()
        ]
        run_concurrently(self.spark, writes)
        self.parent.create_json(f"{temp_dir}/{_MARKER_FILE}", note)
        if target_exists:
            self.parent.rename(self.name, f"{temp_dir}-earlier")
        try:
            self.parent.rename(temp_dir, self.name)
        except BaseException:
            if target_exists:
                self.parent.rename(f"{temp_dir}-earlier", self.name)
            raise

    def read(self, schema: str, part: str = "") -> DataFrame:
        return read_csv(self.spark, f"{self.path}/{part}", schema)
