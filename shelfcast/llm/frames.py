"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from shelfcast.session import ship_package
from shelfcast.workspace import (
    changed_settings,
    generate_intermediate_path,
    materialize,
    materialize_with_metrics,
    scratch,
    write_table,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size if none is set.

    Small batches limit memory use: each batch is held in several buffers at once in both the JVM
    and Python, and a worker retains its largest buffers.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as an intermediate table and clean up the upstream shuffle files."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``store``, but also return the row count collected during the write."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized_df, (count,) = materialize_with_metrics(rows, F.count("*"))
    return materialized_df, count


def store_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created.

    The tables are written with zstd compression to limit disk usage.
    """
    path = generate_intermediate_path(spark)
    with scratch(spark), changed_settings(
        spark, _SHUFFLE_CLEANUP_CONF | _COMPRESSION_CONF
    ):
        return write_table(compute(), path)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def carried(rows: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Pack passthrough columns (all by default) into a struct to avoid name collisions."""
    return struct(*map(named, rows.columns if names is None else names)).alias(
        "carried"
    )


def unpack_passthrough_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Select the passthrough columns, then the result columns, which override same-named ones."""
    passthrough_columns = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *[col("carried")[name].alias(name) for name in passthrough_columns],
        *result_columns
    )


def document_key(text_hash: Column | None = None) -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("nameless"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        (xxhash64("text") if text_hash is None else text_hash).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, even if a nested lambda references it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Like ``let``, but bind multiple values."""
    if not values:
        return body()
    return let(values[0], lambda bound: let_all(values[1:], partial(body, bound)))


def nondeterministic_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so filters on its result don't re-evaluate it."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    return arrow_udf(process_batch, return_type).asNondeterministic()
