"""File stream sources for the tables in a data directory, and a streaming query runner."""

import threading
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.settings import FILES_PER_BATCH
from shelfcast.sources import files, schemas
from shelfcast.sources.tables import nan_as_null, require_columns, table_path
from shelfcast.workspace import scratch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream, from either a directory of incoming files or one static file."""
    path = table_path(data_dir, table_name)
    schema = schemas.TABLES[table_name]
    require_columns(spark, path, schema.names)
    if files.is_file(spark, path):
        # Spark only streams directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH.of(spark))
    # By default Spark skips files more than a week older than the newest one.
    return nan_as_null(reader.option("maxFileAge", "36500d").parquet(path))


def stream_requests(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stream ``request_id`` and ``columns`` from the scoring feed, deduplicated by request ID.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in state.
    """
    feed_df = stream_table(spark, data_dir, "scoring_feed").select(
        "request_id", *columns
    )

    # Streaming deduplication has no map-side step, so a heavily duplicated request would skew one
    # task. Deduplicating within each Arrow batch removes most duplicates before the shuffle.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["request_id"], return_index=True)[1])

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema).dropDuplicates(
        ["request_id"]
    )


def run_stream(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``stream_dir``.

    Without ``every``, the query stops once all available files are processed; with a trigger
    interval such as "1 minute", it runs until stopped. On restart the last batch can be replayed
    with the same ID, so ``process_batch`` must write idempotently by batch ID.
    """
    spark = stream_df.sparkSession

    def process_with_scratch_dir(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_with_scratch_dir)
    writer = writer.option("checkpointLocation", f"{stream_dir}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Deduplication state outgrows the heap, so use RocksDB unless a state store is configured.
    # A query copies the session config at startup, so the override can be removed afterwards.
    with _query_start_lock:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            query = writer.start()
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
