"""Partitioning and code generation hints. None of them changes the data."""

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 128 * 2**10
_TARGET_BYTES_PER_CORE = 32 * 2**20
_NOOP_COALESCE_PARTITIONS = 100_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate from file sizes. Runs no job; not a guaranteed bound."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame, partition_key: str = "row_id") -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    An input that is already large enough to be read by all cores is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes > n_cores * _TARGET_BYTES_PER_CORE:
        return df
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions, partition_key)
        if n_partitions > max(1, len(df.inputFiles()))
        else df
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark fuses consecutive broadcast joins and projections into one method. The JVM does not
    JIT-compile methods over 8,000 bytes and interprets them instead, about ten times slower.
    Coalescing to more partitions than exist leaves the tasks unchanged but starts a new method.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
