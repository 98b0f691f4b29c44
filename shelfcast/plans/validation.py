"""Fold assignment, and target-encoding diagnostics for cross-validation, smoothing and leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.features.rows import TARGET_KEYS, read_labelled_pool, read_pool
from shelfcast.features.target_encoding import (
    OVERALL,
    encoding,
    fit_target_stats,
    row_target_stats,
    scope_target_stats,
    with_row_target_stats,
)
from shelfcast.functions.binning import power_of_two_floor
from shelfcast.functions.folds import VALIDATION
from shelfcast.functions.literals import sql_array
from shelfcast.functions.metrics import mae, round_metric, rmse
from shelfcast.functions.shrinkage import AUTO, Smoothing, smoothed_target_mean
from shelfcast.operators.fold_plans import shuffled_folds
from shelfcast.operators.ranking import with_rank
from shelfcast.settings import LINEAR_SMOOTHING, SEED
from shelfcast.sources.tables import read_labelled
from shelfcast.workspace import resolve_output_folder, write_table

SWEPT_SMOOTHINGS = (1, 2, 5, 10, 20, 50, 100, 200, 500)


def shuffled_fold_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write five shuffled folds whose sizes differ by at most one, for all models to share.

    Assignments depend only on the seed and the set of row ids. Use this when a pattern in the
    ids would make row_id mod 5 produce unbalanced folds.
    """
    assignments = shuffled_folds(read_labelled(spark, data_dir), seed=seed)
    return write_table(
        assignments, f"{resolve_output_folder(spark, output_dir)}/fold_plan"
    )


def _out_of_fold_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled row to its item's target statistics from the other four folds."""
    df = read_labelled_pool(spark, data_dir)
    target_stats = fit_target_stats(df, VALIDATION, ["x1"], crossfit=False)
    return with_row_target_stats(target_stats.join_to(df, scope=col("fold")), ["x1"])


def item_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold errors for the smoothed item mean and global mean baselines.

    Every model should outperform these baselines.
    """
    prediction = encoding("x1", LINEAR_SMOOTHING)
    return (
        _out_of_fold_item_stats(spark, data_dir)
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(isnull("x1_n")).alias("n_unseen"),
            mae(prediction).alias("mae"),
            rmse(prediction).alias("rmse"),
            mae(row_target_stats(OVERALL).mean).alias("mean_only_mae"),
        )
    )


def smoothing_sweep(
    spark: SparkSession, data_dir: str, smoothings: Sequence[int] = SWEPT_SMOOTHINGS
) -> DataFrame:
    """Rank item-mean smoothing strengths by out-of-fold MAE, evaluating all in a single pass."""
    predictions = {
        f"prediction_{strength}": encoding("x1", strength) for strength in smoothings
    }
    metrics = [
        struct(
            lit(strength).alias("smoothing"),
            mae(name).alias("mae"),
            rmse(name).alias("rmse"),
        )
        for strength, name in zip(smoothings, predictions, strict=True)
    ]
    metrics_by_strength = (
        _out_of_fold_item_stats(spark, data_dir)
        .withColumns(predictions)
        .agg(array(*metrics).alias("errors"))
        .select(inline("errors"))
        .dropna(subset="mae")
    )
    return with_rank(metrics_by_strength, round_metric("mae"), "smoothing")


def encoding_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing in-sample and cross-fitted MAE for each target encoding.

    A large gap means that a model would overfit to the encoding without cross-fitting.
    """
    df = read_labelled_pool(spark, data_dir)

    def build_metrics(key: str, smoothing: Smoothing) -> Column:
        in_sample = smoothed_target_mean(
            scope_target_stats(key), scope_target_stats(OVERALL), smoothing
        )
        return struct(
            lit(key).alias("encoded_key"),
            lit(str(smoothing)).alias("smoothing"),
            F.count("*").alias("n_rows"),
            mae(in_sample).alias("in_sample_mae"),
            mae(encoding(key, smoothing)).alias("crossfit_mae"),
        )

    metrics = [
        build_metrics(key, smoothing)
        for key in TARGET_KEYS
        for smoothing in (LINEAR_SMOOTHING, AUTO)
    ]
    joined = with_row_target_stats(fit_target_stats(df).join_to(df))
    return joined.agg(array(*metrics).alias("gaps")).select(inline("gaps"))


def item_evidence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation and test rows by their item's training row count, in power-of-two bins.

    Cross-validation holds out a fifth of each item's rows, so its error exceeds the test error.
    """
    fold_counts = [f"count_if(fold = {fold})" for fold in VALIDATION]
    cases = [
        f"struct('validation', count(fold) - {count}, {count})" for count in fold_counts
    ]
    cases.append("struct('test', count(fold), count_if(fold IS NULL))")
    train_count = when(isnotnull("x1"), col("evidence")).otherwise(0)
    return (
        read_pool(spark, data_dir)
        .groupBy("x1")
        .agg(expr(sql_array(cases)).alias("cases"))
        .selectExpr("x1", "inline(cases) AS (setting, evidence, n)")
        .filter("n > 0")
        .groupBy("setting", power_of_two_floor(train_count).alias("evidence_from"))
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "row_share", col("n") / F.sum("n").over(Window.partitionBy("setting"))
        )
    )
