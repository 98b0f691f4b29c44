"""Shrink the target mean of levels with few observations toward the global mean."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, greatest, lit, try_divide

AUTO = "auto"
Smoothing = float | Literal["auto"]


class TargetStats(NamedTuple):
    """Count, sum and sum of squares of labels. All are additive across tasks, folds and batches."""

    n: Column
    total: Column
    squares: Column

    @classmethod
    def in_array(cls, sums: Column) -> TargetStats:
        return cls(sums[0], sums[1], sums[2])

    @property
    def mean(self) -> Column:
        return try_divide(self.total, self.n)

    @property
    def variance(self) -> Column:
        return greatest(try_divide(self.squares, self.n) - self.mean**2, lit(0.0))


def target_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a group's ``TargetStats``."""
    return [
        expr("count(y) AS n"),
        expr("sum(y) AS total"),
        expr("sum(y * y) AS squares"),
    ]


def smoothed_target_mean(
    level_stats: TargetStats, global_stats: TargetStats, smoothing: Smoothing
) -> Column:
    """Return a level's smoothed target mean, or the global mean if it has no observations.

    Numeric ``smoothing`` adds that many pseudo-observations at the global mean to every level.
    ``AUTO`` uses empirical Bayes: shrinkage grows with the ratio of level to global variance.
    """
    if smoothing == AUTO:
        prior_weight = try_divide(level_stats.variance, global_stats.variance)
    else:
        prior_weight = lit(float(smoothing))
    prior = global_stats.mean
    adjustment = try_divide(
        level_stats.total - level_stats.n * prior, level_stats.n + prior_weight
    )
    return prior + coalesce(adjustment, lit(0.0))
