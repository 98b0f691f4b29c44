"""Distributed quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module uses
iterative histogram refinement instead: each pass bins the values, cumulative counts identify the
bin containing a target rank (its bracket), and the next pass subdivides only that bin. Only bin
aggregates are shuffled, and realistic groups converge in two to four passes. Inputs confirmed to
be small are sorted directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    percentile_approx,
    sort_array,
    struct,
)

from shelfcast.functions.literals import sql_array
from shelfcast.operators.lookup import Lookup, attach, table_bytes
from shelfcast.operators.ranking import exclusive_prefix_sum
from shelfcast.settings import SORTABLE_ROWS
from shelfcast.workspace import materialize_with_metrics

QUARTILES = (0.25, 0.5, 0.75)

_CELLS = 4096
# The initial bins use a log scale, which needs no precomputed range and is robust to outliers.
_LOG_CELL = f"floor(signum(value) * log1p(abs(value)) * {_CELLS})"
_SKETCH_ACCURACY = 10_000


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    ranks: Sequence[str],
    weight: str | None = None,
    identity: str = "row_id",
    is_small: bool | None = None,
) -> DataFrame:
    """Return the entries of column ``value`` at the given ranks within each sorted group.

    ``ranks`` are zero-based positions, written as SQL expressions of the group size ``n``.
    ``weight`` names an optional frequency weight column. The result has the ``group_by`` columns,
    ``n`` and the array ``picked``. Null values are ignored. Pass ``is_small`` to skip the row
    count when it is already known whether the input is small enough to sort.
    """
    df = df.filter("value IS NOT NULL")
    aggs = [
        (F.sum(weight) if weight else count("*")).alias("inside"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ]
    if is_small is None:
        is_small = df.count() <= SORTABLE_ROWS.of(df.sparkSession)
    if is_small:
        result_df = _find_brackets(
            _build_initial_cells(df, group_by, "value", ranks, aggs), group_by
        )
    else:
        bins_df = _build_initial_cells(df, group_by, _LOG_CELL, ranks, aggs)
        brackets, converged = _materialize_brackets(
            _find_brackets(bins_df, group_by), group_by
        )
        while not converged:
            bins_df = _refine_cells(attach(df, [brackets], identity), group_by, aggs)
            brackets, converged = _materialize_brackets(
                _find_brackets(bins_df, group_by), group_by
            )
        result_df = brackets.table
    return result_df.selectExpr(*group_by, "n", "brackets.lo AS picked")


def _count_rows_below(*group_by: str) -> Column:
    return exclusive_prefix_sum(col("inside"), ["lo"], within=group_by)


def _build_initial_cells(
    df: DataFrame,
    group_by: Sequence[str],
    bin_expr: str,
    ranks: Sequence[str],
    aggs: list[Column],
) -> DataFrame:
    group_size = F.sum("inside").over(Window.partitionBy(*group_by))
    return (
        df.groupBy(*group_by, expr(bin_expr).alias("cell"))
        .agg(*aggs)
        .withColumns({"below": _count_rows_below(*group_by), "n": group_size})
        .selectExpr("*", f"posexplode({sql_array(ranks)}) AS (target, rank)")
    )


def _refine_cells(
    df: DataFrame, group_by: Sequence[str], aggs: list[Column]
) -> DataFrame:
    """Split each bracket into equal-width bins, or one bin per value once small enough to sort."""
    bin_expr = expr(
        f"CASE WHEN inside <= {SORTABLE_ROWS.of(df.sparkSession)} OR lo = hi THEN value "
        f"ELSE floor((value - lo) / (hi - lo) * {_CELLS}) END"
    )
    return (
        df.select("*", inline("brackets"))
        .filter("value >= lo AND value <= hi")
        .groupBy(*group_by, "n", "target", "rank", bin_expr.alias("cell"))
        .agg(*aggs)
        .repartition(*group_by)
        .withColumn("below", _count_rows_below(*group_by, "target"))
    )


def _find_brackets(bins_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """For each group, find the bin containing each rank and the rank's offset within that bin."""
    bracket = expr("struct(target, rank - below AS rank, lo, hi, inside)")
    return (
        bins_df.filter("rank >= below AND rank < below + inside")
        .groupBy(*group_by, "n")
        .agg(sort_array(collect_list(bracket)).alias("brackets"))
    )


def _materialize_brackets(
    brackets_df: DataFrame, group_by: Sequence[str]
) -> tuple[Lookup, bool]:
    """Materialize the brackets and report whether each has converged to a single value."""
    unconverged_metric = expr("count_if(brackets.lo != brackets.hi)")
    materialized_df, (size_bytes, n_unconverged) = materialize_with_metrics(
        brackets_df, table_bytes(brackets_df), unconverged_metric
    )
    return Lookup(materialized_df, tuple(group_by), size_bytes), not n_unconverged


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
    identity: str = "row_id",
    is_small: bool | None = None,
) -> DataFrame:
    """Return each group's size ``n`` and the array ``quantiles`` of column ``value``.

    The quantile at p lies at position p * (n - 1), linearly interpolated between adjacent values.
    """
    ranks, quantiles = [], []
    for probability in probabilities:
        position = f"((n - 1) * {probability}D)"
        lower = f"picked[{len(ranks)}]"
        upper = f"picked[{len(ranks) + 1}]"
        ranks += [f"floor({position})", f"ceil({position})"]
        quantiles.append(f"{lower} + ({upper} - {lower}) * ({position} % 1)")
    order_stats_df = order_statistics(df, group_by, ranks, weight, identity, is_small)
    return order_stats_df.selectExpr(
        *group_by, "n", f"{sql_array(quantiles)} AS quantiles"
    )


def quartile_sketch(value: Column) -> Column:
    """Aggregate exact count, min and max, plus quartiles within 0.01% rank error, in one pass."""
    return struct(
        count(value).alias("n"),
        F.min(value).alias("lo"),
        percentile_approx(value, QUARTILES, _SKETCH_ACCURACY).alias("quartiles"),
        F.max(value).alias("hi"),
    )


def unpack_sketch(df: DataFrame) -> DataFrame:
    """Flatten the ``sketch`` struct into ``n``, ``lo``, ``q1``, ``q2``, ``q3`` and ``hi``."""
    quartiles = [
        f"sketch.quartiles[{index}] AS q{index + 1}" for index in range(len(QUARTILES))
    ]
    return df.selectExpr("*", "sketch.n", "sketch.lo", *quartiles, "sketch.hi").drop(
        "sketch"
    )
