"""Mergeable quantile sketches as DataFrames, based on DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch stores a ``count`` per logarithmic ``bucket``. Merging sums the counts, so sketches of
partitions, groups or batches can be merged in any order to give exactly the sketch of all rows.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**20)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a quantile sketch of each group's non-negative values, ignoring nulls."""
    bucket = when(
        col(value_col) > 0, ceil(F.log(value_col) / log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, with values accurate to ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*keys)
    ranked_df = sketches_df.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("bucket")),
            "all": F.sum("count").over(group_window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(
            when(col("rank") > probability * (col("all") - 1), col("bucket"))
        )
        return 2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1)

    quantile_cols = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
