"""Utilities for storing intermediate tables and moving small datasets to and from the driver.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``, which every executor can
access, so losing an executor only requires rerunning its active tasks.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import files

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

# Concurrent writers avoid a sort when writing a table with few partitions.
# Each open file buffers one row group in memory.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_SPLIT_ROW_GROUP_BYTES = 32 * 2**20
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting one in the SQL warehouse if none is configured."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse_dir}/checkpoints")
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared directory unless it is already set."""
    shared_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job's results."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else generate_folder_path(spark, "results")
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store this block's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames that read those tables must not be used once the block has ended.
    """
    scratch_dir = generate_folder_path(spark, "scratch")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame reading it."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.option("parquet.block.size", _SPLIT_ROW_GROUP_BYTES)
    with changed_settings(
        rows.sparkSession, _CONCURRENT_WRITER_CONF if partition_by else {}
    ):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def generate_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path, scoped to the current ``scratch`` block if there is one."""
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else generate_folder_path(spark, "table")
    )


def materialize(rows: DataFrame, repetitive: bool = False) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back to avoid recomputation.

    Set ``repetitive`` to enable dictionary encoding and zstd compression. On unique keys and
    doubles these only add overhead.
    """
    path = generate_intermediate_path(rows.sparkSession)
    writer = rows.write.options(**_ZSTD_OPTIONS) if repetitive else rows.write
    writer.option("parquet.enable.dictionary", repetitive).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, repetitive: bool = False
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect aggregate ``metrics`` in the same Spark job."""
    observation = Observation()
    aliased_metrics = [metric.alias(str(index)) for index, metric in enumerate(metrics)]
    stored_df = materialize(rows.observe(observation, *aliased_metrics), repetitive)
    metric_values = observation.get
    return stored_df, [metric_values[str(index)] for index in range(len(metrics))]


@contextmanager
def cached(
    *tables: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[None]:
    """Persist ``tables`` for reuse within a block and unpersist them on exit."""
    for df in tables:
        df.persist(level)
    try:
        yield
    finally:
        for df in tables:
            df.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising rather than truncating if ``limit`` is exceeded."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 8
) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
