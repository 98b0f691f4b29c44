"""Global row numbering and ranking without moving large inputs to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, spark_partition_id

from shelfcast.workspace import materialize


def exclusive_prefix_sum(
    value: Column, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition, which must fit in one task."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    values: dict[str, Column],
    block_id: Column | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum for each entry of ``values``. ``order_by`` must have no ties.

    Rows are split into contiguous blocks. Each block is summed in a single task and offset by the
    total of the preceding blocks. Blocks come from range partitioning, unless the caller provides
    a low-cardinality ``block_id`` expression that is non-decreasing in the sort order.
    """
    if block_id is None:
        # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
        blocks_df = materialize(
            df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
        )
    else:
        blocks_df = df.withColumn("_block", block_id)

    totals_df = blocks_df.groupBy("_block").agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )
    offsets_df = totals_df.withColumns(
        {name: exclusive_prefix_sum(col(name), ["_block"]) for name in values}
    )
    prefix_sums = {
        name: col(name) + exclusive_prefix_sum(value, order_by, within=["_block"])
        for name, value in values.items()
    }
    return (
        blocks_df.join(broadcast(offsets_df), "_block")
        .withColumns(prefix_sums)
        .drop("_block")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    block_id: Column | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers to a DataFrame of any size."""
    return with_prefix_sums(df, order_by, {name: lit(1)}, block_id)


def with_rank(
    report_df: DataFrame, *order_by: str | Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the one-based rank ``place`` to a small report (one row per model, setting or column)."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return report_df.withColumn("place", row_number().over(window))
