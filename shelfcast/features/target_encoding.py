"""Out-of-fold target encoding, which prevents a row's own label from leaking into its features.

Training rows are *cross-fitted*: they use target statistics from the scope's rows outside their
own inner fold. Held-out and unlabelled rows use the statistics of the whole scope. Labels are
aggregated once per level, fold and inner fold, and all statistics are rolled up from these
partial aggregates (at most 25 per level, regardless of row count). The statistics are stored
rather than the encodings, so one fit supports any smoothing setting.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import fsum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, when

from shelfcast.features.rows import TARGET_KEYS
from shelfcast.features.statistics import GlobalStatistic, Statistics, fit_concurrently
from shelfcast.functions.folds import (
    FULL,
    FULL_FIT,
    Scopes,
    explode_scopes,
    inner_fold_of,
    is_training_row,
    slot_of,
    slots,
)
from shelfcast.functions.literals import nested_literal, sql_array
from shelfcast.functions.shrinkage import (
    TargetStats,
    Smoothing,
    target_stats_aggregates,
    smoothed_target_mean,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.settings import N_FOLDS

OVERALL = "overall"

_NO_INNER_FOLD = -1


def fit_target_stats(
    labelled_df: DataFrame,
    scopes: Scopes = FULL_FIT,
    keys: Sequence[str] = TARGET_KEYS,
    crossfit: bool = True,
) -> Statistics:
    """Fit target statistics globally and per level of each key, treating null as its own level.

    For each scope, ``<key>_sums`` holds the count, sum and sum of squares for the whole scope,
    then the same excluding inner fold 0, and so on. Without ``crossfit``, only the first three
    values are stored.
    """
    inner_fold = inner_fold_of("row_id") if crossfit else lit(0)
    fold = col("fold") if len(slots(scopes)) > 1 else lit(0)
    rows = labelled_df.select(
        *keys, "y", fold.alias("fold"), inner_fold.alias("inner_fold")
    )

    def fit_level_stats(key: str) -> Statistics:
        stats_df = aggregate_level_stats(
            evidence_cells(rows, key), key, scopes, crossfit
        )
        return Statistics({f"{key}_evidence": Lookup.of(stats_df, key)})

    def fit_global_stats() -> Statistics:
        fold_stats = (
            rows.groupBy("fold", "inner_fold").agg(*target_stats_aggregates()).collect()
        )
        return aggregate_global_stats(fold_stats, scopes, crossfit)

    return fit_concurrently(
        labelled_df.sparkSession,
        *[partial(fit_level_stats, key) for key in keys],
        fit_global_stats,
    )


def evidence_cells(rows: DataFrame, key: str) -> DataFrame:
    """Aggregate labels by level, ``fold`` and ``inner_fold``, then repartition by ``key``."""
    return (
        rows.groupBy(key, "fold", "inner_fold")
        .agg(*target_stats_aggregates())
        .repartition(key)
    )


def aggregate_level_stats(
    fold_stats_df: DataFrame, key: str, scopes: Scopes, crossfit: bool = True
) -> DataFrame:
    """Roll up the partial aggregates into the ``<key>_sums`` statistic for each level."""
    sum_exprs = [
        f"sum(IF(inner_fold != {inner_fold}, {field}, 0D))"
        for inner_fold in _excluded_inner_folds(crossfit)
        for field in TargetStats._fields
    ]
    scope_exprs = [
        f"any_value(IF(scope = {scope}, sums, NULL), true)" for scope in slots(scopes)
    ]
    return (
        fold_stats_df.withColumn("scope", explode_scopes(scopes))
        .filter("fold != scope")
        .groupBy(key, "scope")
        .agg(expr(sql_array(sum_exprs)).alias("sums"))
        .groupBy(key)
        .agg(expr(sql_array(scope_exprs)).alias(f"{key}_sums"))
    )


def aggregate_global_stats(
    fold_stats: Sequence[Row], scopes: Scopes, crossfit: bool = True
) -> Statistics:
    """Roll up partial aggregates by fold and inner fold into the global target statistics."""
    sums = [
        [
            fsum(
                row[field]
                for row in fold_stats
                if row["fold"] != scope and row["inner_fold"] != inner_fold
            )
            for inner_fold in _excluded_inner_folds(crossfit)
            for field in TargetStats._fields
        ]
        for scope in slots(scopes)
    ]
    return Statistics(
        overall={f"{OVERALL}_sums": GlobalStatistic(sums, "array<double>")}
    )


def _excluded_inner_folds(crossfit: bool) -> list[int]:
    return [_NO_INNER_FOLD, *range(N_FOLDS if crossfit else 0)]


def label_totals(target_stats: Statistics, scope: int) -> tuple[int, float]:
    """Return the count and sum of a scope's training labels."""
    n, total, *_ = target_stats.overall[f"{OVERALL}_sums"].values[slot_of(scope)]
    return n, total


def scope_target_stats(key: str) -> TargetStats:
    """Return the whole-scope target statistics for the row's level from the joined sums."""
    return TargetStats.in_array(col(f"{key}_sums"))


def with_row_target_stats(
    joined_df: DataFrame, keys: Sequence[str] = TARGET_KEYS
) -> DataFrame:
    """Add target statistics columns: out-of-fold for training rows, whole-scope for the rest."""
    stats_index = when(is_training_row(), inner_fold_of("row_id") + 1).otherwise(0)
    stats_cols = {
        f"{key}_{field}": expr(f"{key}_sums[first_sum + {offset}]")
        for key in (*keys, OVERALL)
        for offset, field in enumerate(TargetStats._fields)
    }
    return joined_df.withColumn(
        "first_sum", stats_index * len(TargetStats._fields)
    ).withColumns(stats_cols)


def row_target_stats(key: str) -> TargetStats:
    return TargetStats(*[col(f"{key}_{field}") for field in TargetStats._fields])


def encoding(key: str, smoothing: Smoothing) -> Column:
    return smoothed_target_mean(
        row_target_stats(key), row_target_stats(OVERALL), smoothing
    )


def encodings(smoothing: Smoothing) -> dict[str, Column]:
    return {f"{key}_enc": encoding(key, smoothing) for key in TARGET_KEYS}


def list_encodings(target_stats: Statistics, smoothing: Smoothing) -> DataFrame:
    """Return each level's encoding over all labelled rows (not cross-fitted) and the global mean."""
    full_slot = slot_of(FULL)
    global_sums = target_stats.overall[f"{OVERALL}_sums"].values[full_slot]
    global_stats = TargetStats.in_array(nested_literal(global_sums, "array<double>"))

    def encode_levels(key: str, stats_df: DataFrame) -> DataFrame:
        level_stats = TargetStats.in_array(col(f"{key}_sums")[full_slot])
        return stats_df.select(
            lit(key).alias("encoded_key"),
            col(key).alias("level"),
            smoothed_target_mean(level_stats, global_stats, smoothing).alias(
                "encoding"
            ),
            global_stats.mean.alias("overall_mean"),
        )

    encoding_dfs = [
        encode_levels(*lookup.keys, lookup.table)
        for lookup in target_stats.tables.values()
    ]
    return reduce(DataFrame.union, encoding_dfs)
