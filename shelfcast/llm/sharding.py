"""Build size-balanced shards of similar metadata with a k-d tree, using only DataFrame operations.

Each document is a point in metadata space, weighted by its size in bytes. All nodes at one level
are split together, each along its widest dimension at the exact weighted median (or the
proportional quantile for an odd number of shards). Medians come from a distributed sort with
prefix sums, so no node has to fit in a single task, and the texts are read only once.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    crc32,
    element_at,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfcast.llm.frames import (
    carried,
    document_key,
    named,
    store,
    unpack_passthrough_columns,
)
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.ranking import with_row_number, with_prefix_sums

ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("lang", "source", "n_chars")
# Identical texts form one point up to this fraction of a shard; larger groups would cause skew.
_MAX_GROUP_WEIGHT_RATIO = 0.25


def plan_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it, in ``doc_id`` order.

    The tree is split until its leaves hold ``target_bytes``, or an equal share of the corpus if
    ``shards`` is given. Numeric values are positioned by magnitude and other values by hash, and
    dimension ranges are normalized over the whole corpus. Identical texts share a shard unless
    together they exceed a quarter of one. Ties within a dimension are broken by text hash.

    The result also has ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32`` and the
    ``document`` key. Null text is treated as empty, and null or NaN metadata as its own value. Null
    ids sort last, and duplicate rows each get a slot. Texts are never split, so one larger than a
    shard leaves other shards empty. Other columns are ignored, and empty input returns an empty
    result.
    """
    if not dimensions or min(target_bytes, 1 if shards is None else shards) < 1:
        raise ValueError(
            "sharding needs a dimension and a positive size or number of shards"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    metadata_df = store(
        documents.select(
            "doc_id",
            document_key().alias("document"),
            (octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            *[
                _coordinate(documents, name).alias(axis)
                for name, axis in zip(dimensions, axes)
            ],
        )
    )
    total_bytes, *axis_ranges = metadata_df.agg(
        coalesce(F.sum("size"), lit(0)), *map(_axis_range, axes)
    ).first()
    shards = shards or max(1, ceil(total_bytes / target_bytes))

    metadata_df = _with_point_keys(
        metadata_df, _MAX_GROUP_WEIGHT_RATIO * total_bytes / shards
    )
    min_coordinates = [F.min(axis).alias(axis) for axis in axes]
    points_df = metadata_df.groupBy("point").agg(
        F.sum("size").alias("size"), *min_coordinates
    )
    points_df = store(points_df.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length() if total_bytes else 0):
        points_df = store(
            _split_nodes(points_df, dict(zip(axes, axis_ranges)), total_bytes / shards)
        )

    assigned_df = store(
        metadata_df.join(points_df.select("point", "shard"), "point").drop(
            "point", *axes
        )
    )
    ranked_df = store(with_row_number(assigned_df, ["shard", "document"], "place"))
    shard_offsets = Lookup.of(
        ranked_df.groupBy("shard").agg(F.min("place").alias("origin")), "shard"
    )
    return attach(ranked_df, [shard_offsets], identity="place").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "place - origin AS slot", "document"
    )


def write_shards(documents: DataFrame, plan_df: DataFrame, path: str) -> None:
    """Write the planned shards to a new directory, one Parquet file per shard, sorted by slot."""
    keyed_df = documents.select(document_key().alias("document"), carried(documents))
    document_window = Window.partitionBy("document")
    numbered_df = keyed_df.withColumn(
        "copy", row_number().over(document_window.orderBy("document"))
    )
    slots_df = plan_df.withColumn(
        "copy", row_number().over(document_window.orderBy("shard", "slot"))
    )
    assigned_df = unpack_passthrough_columns(
        numbered_df.join(slots_df, ["document", "copy"]), "shard", "slot"
    )
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(documents: DataFrame, column_name: str) -> Column:
    if not isinstance(documents.schema[column_name].dataType, NumericType):
        return xxhash64(named(column_name)).cast("double")
    # Use a signed log scale so that a few large outliers don't dominate the range.
    magnitude = asinh(named(column_name).cast("double"))
    return when(F.abs(magnitude) < float("inf"), magnitude).otherwise(-0.5)


def _axis_range(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _with_point_keys(df: DataFrame, max_weight: float) -> DataFrame:
    """Add a ``point`` key: the text hash, salted by ``doc_id`` for groups above ``max_weight``."""
    df = df.withColumn("text_hash", col("document.text_hash"))
    weights_df = df.groupBy("text_hash").agg(F.sum("size").alias("weight"))
    skewed_keys = Lookup.of(weights_df.filter(col("weight") > max_weight), "text_hash")
    salt = (
        when(col("weight").isNotNull(), xxhash64("doc_id")).otherwise(0).alias("part")
    )
    joined_df = attach(df, [skewed_keys], identity="doc_id")
    return joined_df.withColumn("point", struct("text_hash", salt)).drop(
        "text_hash", "weight"
    )


def _split_nodes(
    points_df: DataFrame, axis_ranges: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Split every node in two. A node is defined by its first ``shard`` and number of ``leaves``.

    The prefix sum spans all nodes, so each split targets a multiple of ``shard_bytes`` and rounding
    errors don't accumulate across levels.
    """
    relative_ranges = array(
        *[_axis_range(axis) / (width or 1.0) for axis, width in axis_ranges.items()]
    )
    widest_axis = (
        array_position(relative_ranges, array_max(relative_ranges))
        .cast("int")
        .alias("widest")
    )
    split_axes = Lookup.of(points_df.groupBy("shard").agg(widest_axis), "shard")
    projected_df = attach(points_df, [split_axes], identity="point").withColumn(
        "position", element_at(array(*axis_ranges), col("widest"))
    )
    prefix_sums_df = with_prefix_sums(
        projected_df, ["shard", "position", "point"], {"before": col("size")}
    )

    shard = col("shard")
    num_leaves = col("leaves")
    left_leaves = shiftright(num_leaves, 1)
    in_right_child = (
        col("before") + col("size") / 2 >= (shard + left_leaves) * shard_bytes
    )
    child_columns = {
        "shard": when(in_right_child, shard + left_leaves).otherwise(shard),
        "leaves": when(in_right_child, num_leaves - left_leaves).otherwise(left_leaves),
    }
    return prefix_sums_df.withColumns(child_columns).select(*points_df.columns)
