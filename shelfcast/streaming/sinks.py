"""Idempotent streaming sinks. Replaying a batch with the same ID leaves the table unchanged."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.settings import REWRITE_BYTES, SUMMED_BYTES
from shelfcast.sources import files
from shelfcast.workspace import changed_settings, create_local_dataframe, write_table

_BATCH_FOLDER_PATTERN = re.compile(r"(\d{10})-(totals|increment)")
# Maximum number of increments a large table accumulates before compaction.
_MAX_INCREMENTS = 16
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@dataclass(frozen=True)
class AppendedTable:
    """Append-only Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


class RunningTotals:
    """Running sums by key, stored as a snapshot of the totals plus later per-batch increments.

    A small table is fully rewritten on each batch. For a large table that would cost far more
    than the batch itself, so batches are stored as increments, which are merged on read and
    periodically compacted into a new snapshot.

    Each task holds all its keys in memory, so the partition count scales with the input size.
    """

    def __init__(
        self, path: str, keys: Sequence[str], start: DataFrame, start_bytes: int = 0
    ):
        """Initialize the table from ``start`` unless it exists, so ``start`` is computed only once.

        ``start_bytes`` is the size of the input files that ``start`` aggregates.
        """
        self.spark = start.sparkSession
        self.path = path
        self.keys = keys
        self.schema = start.schema
        self._created: list[str] = []
        if not self._parts():
            with changed_settings(self.spark, self._small_tasks(start_bytes)):
                self._write(start, 0, "totals")

    def read(self) -> DataFrame:
        paths = self._parts()
        return self._rows(paths) if len(paths) == 1 else self._summed(paths)

    def merge(self, increment_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous_paths = self._parts(before=version)
        is_large = files.get_size_bytes(
            self.spark, previous_paths[0]
        ) > REWRITE_BYTES.of(self.spark)
        if is_large and len(previous_paths) <= _MAX_INCREMENTS:
            self._write(increment_df, version, "increment")
        else:
            self._write(self._summed(previous_paths, increment_df), version, "totals")
            self._discard_own_parts(older_than=previous_paths[0])

    def _parts(self, before: float = float("inf")) -> list[str]:
        """List the paths of the latest committed snapshot and the committed increments after it."""
        paths = []
        for name in reversed(files.list_folder(self.spark, self.path)):
            match = _BATCH_FOLDER_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and int(match[1]) < before and files.is_complete(self.spark, path):
                paths.insert(0, path)
                if match[2] == "totals":
                    break
        return paths

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _tasks(self, size_bytes: int) -> int | None:
        """Return the partition count for aggregating ``size_bytes``, or None if one is enough."""
        min_partitions = ceil(size_bytes / SUMMED_BYTES.of(self.spark))
        return (
            max(min_partitions, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            if min_partitions > 1
            else None
        )

    def _small_tasks(self, size_bytes: int) -> dict[str, int]:
        n_partitions = self._tasks(size_bytes)
        partition_bytes = SUMMED_BYTES.of(self.spark)
        return (
            {_SHUFFLE_PARTITIONS_KEY: n_partitions}
            | dict.fromkeys(_PARTITION_SIZE_KEYS, partition_bytes)
            if n_partitions
            else {}
        )

    def _summed(
        self, paths: list[str], increment_df: DataFrame | None = None
    ) -> DataFrame:
        df = (
            self._rows(paths)
            if increment_df is None
            else increment_df.unionByName(self._rows(paths))
        )
        if n_partitions := self._tasks(
            sum(files.get_size_bytes(self.spark, path) for path in paths)
        ):
            # Keys are unique within each path, so map-side aggregation would only waste memory.
            df = df.repartition(n_partitions, *self.keys)
        value_cols = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = f"{self.path}/{version:010d}-{kind}"
        if not files.exists(self.spark, path):
            self._created.append(path)
        write_table(df, path)
        files.mark_complete(self.spark, path)

    def _discard_own_parts(self, older_than: str) -> None:
        """Delete versions created by this run that are no longer needed, even to replay a batch."""
        for path in [path for path in self._created if path < older_than]:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)
