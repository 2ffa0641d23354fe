"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

from functools import lru_cache
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from gatecast.session import new_scratch_dir
from gatecast.sources.files import Folder


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it via the shared directory, unless it was imported from an archive."""
    package_dir = Path(__file__).parent
    buffer = BytesIO()
    if not package_dir.is_dir():
        return
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_dir, _, zip_name = f"{new_scratch_dir(spark, package_dir.name)}.zip".rpartition(
        "/"
    )
    Folder(spark, zip_dir).create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{zip_dir}/{zip_name}")
