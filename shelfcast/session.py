"""Start a Spark session, and make this package available to its executors."""

import io
import os
import threading
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.sources import files
from shelfcast.workspace import is_local, generate_folder_path

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Output tables have few partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A training run generates more classes than the default of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    app_name: str = "shelfcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors for the NumPy steps, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to:
            return
        if is_local(spark):
            paths = [str(Path(__file__).parents[1]), sc.environment.get("PYTHONPATH")]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            sc.addPyFile(write_archive(spark))
        _shipped_to.add(sc.applicationId)


def write_archive(spark: SparkSession) -> str:
    """Zip this package's sources into the shared folder and return the archive's URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, package_files(__package__), __package__)
    path = f"{generate_folder_path(spark, 'code')}/{__package__}-sources.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    return files.qualify_path(spark, path)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
