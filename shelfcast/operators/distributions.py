"""Aggregations for histograms, density curves and box plots."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from shelfcast.functions.binning import equal_width_bin
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.quantiles import QUARTILES, exact_quantiles
from shelfcast.sources.schemas import DOUBLE, INT, schema
from shelfcast.workspace import create_local_dataframe

_CURVE_SCHEMA = schema(point_no=INT, at=DOUBLE, bandwidth=DOUBLE, density=DOUBLE)

# KDE cell width in bandwidths. Using each cell's mean adds an error below 0.01% of the peak.
_CELL_WIDTH = 1 / 64
# Kernel cutoff in bandwidths; contributions beyond it are below double precision.
_KERNEL_RADIUS = 9
_FENCE_IQRS = 1.5


class Spread(NamedTuple):
    """The count, range and sample standard deviation of a column's non-null values."""

    n: int
    lo: float | None
    hi: float | None
    deviation: float | None

    def bin_of(self, column: str, n_bins: int) -> Column:
        return when(
            isnotnull(column), equal_width_bin(col(column), self.lo, self.hi, n_bins)
        )

    @property
    def bandwidth(self) -> float:
        """KDE bandwidth according to Scott's rule."""
        return self.deviation * self.n**-0.2

    def density_cell(self, column: str) -> Column:
        """Return the index of the grid cell used to pre-aggregate values for density estimation."""
        if self.lo == self.hi:
            return when(isnotnull(column), 0)
        return floor((col(column) - self.lo) / (self.bandwidth * _CELL_WIDTH))


def spreads(df: DataFrame, *exprs: str) -> list[Spread]:
    """Compute summary statistics for each SQL expression in a single scan."""
    agg_exprs = [f"(count({e}), min({e}), max({e}), stddev_samp({e}))" for e in exprs]
    return [Spread(*stats) for stats in df.selectExpr(*agg_exprs).collect()[0]]


def histogram(
    df: DataFrame, column: str, n_bins: int, **conditions: Column
) -> DataFrame:
    """Count the non-null values in equal-width bins over their range, including empty bins.

    Each keyword argument adds a column counting the rows in each bin that meet its condition.
    """
    (stats,) = spreads(df, column)
    count_exprs = [
        count_if(cond).alias(name)
        for name, cond in {"n": lit(True), **conditions}.items()
    ]
    counts_df = df.groupBy(stats.bin_of(column, n_bins).alias("bin")).agg(*count_exprs)
    return complete_histogram(counts_df, stats, n_bins)


def complete_histogram(counts_df: DataFrame, stats: Spread, n_bins: int) -> DataFrame:
    """Add bin edges to counts grouped by ``bin``, and fill missing bins with zero counts."""
    _, lo, hi, _ = stats
    binned_df = counts_df.dropna(subset="bin")
    all_bins_df = counts_df.sparkSession.range(
        0, 0 if lo is None else n_bins, numPartitions=1
    )
    start = lo or 0.0
    width = (hi or 0.0) - (lo or 0.0)
    return (
        binned_df.unionByName(
            all_bins_df.selectExpr("int(id) AS bin"), allowMissingColumns=True
        )
        .groupBy("bin")
        .agg(
            (start + col("bin") * width / n_bins).alias("bin_lo"),
            (start + (col("bin") + 1) * width / n_bins).alias("bin_hi"),
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in counts_df.columns[1:]
            ],
        )
    )


def density_curve(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over the column's range.

    Rows are pre-aggregated into narrow cells that contribute only to nearby grid points, so kernel
    evaluation cost doesn't grow with the table. The result is empty if there are fewer than two
    distinct values.
    """
    (stats,) = spreads(df, column)
    grouped = df.dropna(subset=column).groupBy(stats.density_cell(column))
    cells_df = grouped.agg(count("*").alias("n"), avg(column).alias("value"))
    return density_curve_from_cells(cells_df, stats, n_points)


def density_curve_from_cells(
    cells_df: DataFrame, stats: Spread, n_points: int
) -> DataFrame:
    """Compute the KDE from pre-aggregated cells, each with a count ``n`` and a mean ``value``."""
    n, lo, hi, _ = stats
    if lo == hi:
        return create_local_dataframe(cells_df.sparkSession, [], _CURVE_SCHEMA)

    bandwidth = stats.bandwidth
    step = (hi - lo) / (n_points - 1)
    radius = _KERNEL_RADIUS * bandwidth
    value = col("value")
    grid_x = lo + col("point_no") * (hi - lo) / (n_points - 1)
    first_point = greatest(floor((value - (lo + radius)) / step), lit(0))
    last_point = least(ceil((value - (lo - radius)) / step), lit(n_points - 1))
    kernels_df = cells_df.withColumn(
        "point_no", explode(sequence(first_point, last_point))
    ).select(
        "point_no",
        (col("n") * exp(-0.5 * ((grid_x - value) / bandwidth) ** 2)).alias("k"),
    )
    grid_df = cells_df.sparkSession.range(0, n_points, numPartitions=1).selectExpr(
        "id", "0D"
    )
    return (
        kernels_df.union(grid_df)
        .groupBy(col("point_no").cast("int").alias("point_no"))
        .agg((F.sum("k") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"))
        .withColumns({"at": grid_x, "bandwidth": lit(bandwidth)})
        .select(*_CURVE_SCHEMA.names)
    )


def with_outlier_side(
    df: DataFrame, by: Sequence[str], is_small: bool | None = None
) -> DataFrame:
    """Add each group's exact ``quantiles`` and each row's outlier ``side`` (low, high or null).

    An outlier lies more than 1.5 interquartile ranges outside the quartiles of column ``value``.
    """
    quartile_lookup = Lookup.of(
        exact_quantiles(df, by, QUARTILES, is_small=is_small).drop("n"), *by
    )
    q1 = col("quantiles")[0]
    q3 = col("quantiles")[2]
    margin = _FENCE_IQRS * (q3 - q1)
    value = col("value")
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return attach(df, [quartile_lookup]).withColumn("side", side)


def aggregate_box_plot_rows(flagged_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``with_outlier_side`` output per group, keeping outliers separate by ``row_id``."""
    outlier_id = expr("IF(side IS NULL, NULL, row_id) AS row_id")
    quartile_exprs = [f"min(quantiles[{i}]) AS q{i + 1}" for i in range(len(QUARTILES))]
    agg_exprs = [
        "count(*) AS n",
        "min(value) AS lo",
        "max(value) AS hi",
        *quartile_exprs,
    ]
    return flagged_df.groupBy(*by, "side", outlier_id).agg(*map(expr, agg_exprs))


def box_statistics(marks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts from ``aggregate_box_plot_rows`` output."""
    agg_exprs = [
        "sum(n) AS n",
        "least(min(lo) FILTER (WHERE side IS NULL), min(q1)) AS whisker_lo",
        "min(q1) AS q1",
        "min(q2) AS q2",
        "min(q3) AS q3",
        "greatest(max(hi) FILTER (WHERE side IS NULL), min(q3)) AS whisker_hi",
        "sum(IF(side IS NULL, 0, n)) AS n_outliers",
    ]
    return marks.groupBy(*by).agg(*map(expr, agg_exprs))
