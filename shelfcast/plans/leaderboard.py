"""Build, upsert, replay and display the model leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, every, lit, struct

from shelfcast.functions.metrics import mae, round_metric, rmse
from shelfcast.models.lineup import DEFAULT_LEARNERS
from shelfcast.sources import files
from shelfcast.sources.leaderboard import (
    NO_PARAMETERS,
    ranked,
    read_leaderboard,
    start_leaderboard,
    upsert,
    write_leaderboard,
    write_markdown,
)
from shelfcast.sources.predictions import read_archived_oof_predictions
from shelfcast.sources.tables import read_table, table_path
from shelfcast.workspace import materialize, resolve_output_folder

DISPLAY_COLUMNS = ("model", "oof_mae", "oof_rmse", "fit_seconds")


def _compute_archived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize one leaderboard row per archived model."""
    metrics = (
        read_archived_oof_predictions(spark, data_dir)
        .groupBy("model")
        .agg(
            count("*").alias("n_rows"),
            round_metric(mae()).alias("oof_mae"),
            round_metric(rmse()).alias("oof_rmse"),
            lit(None).cast("double").alias("fit_seconds"),
            lit(NO_PARAMETERS).alias("best_params"),
        )
    )
    return materialize(metrics)


def leaderboard_from_oof(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the archived models by out-of-fold error and write the leaderboard.

    Each model is evaluated only on the rows it predicted; ``n_rows`` gives that count.
    """
    metrics = _compute_archived_metrics(spark, data_dir)
    write_leaderboard(metrics, resolve_output_folder(spark, output_dir))
    return ranked(metrics.select("model", "n_rows", "oof_mae", "oof_rmse"))


def leaderboard_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived models' recomputed metrics into the leaderboard, keyed by model name.

    If the results folder has no leaderboard, it is initialized from the ``model_board`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    start_leaderboard(spark, data_dir, folder)
    merged = upsert(
        read_leaderboard(spark, folder), _compute_archived_metrics(spark, data_dir)
    )
    write_leaderboard(merged, folder)
    return ranked(merged)


def leaderboard_replay_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the leaderboard from ``model_board`` and the reports of all later training runs.

    A full run (exactly the five default models) replaces the whole leaderboard; any other run
    upserts its own rows. The result is each model's latest row from the last full run onwards.
    """
    reports = read_table(spark, data_dir, "run_reports")
    last_full_run = (
        reports.groupBy("run_id")
        .agg(
            count_distinct("model").alias("n"),
            every(col("model").isin(*DEFAULT_LEARNERS)).alias("known"),
        )
        .filter(f"known AND n = {len(DEFAULT_LEARNERS)}")
        .agg(F.max("run_id"))
        .collect()[0][0]
    )
    if last_full_run is None:
        active_reports = reports.unionByName(
            read_table(spark, data_dir, "model_board"), True
        )
    else:
        active_reports = reports.filter(col("run_id") >= last_full_run)
    report_struct = struct(*[name for name in reports.columns if name != "model"])
    leaderboard = (
        active_reports.groupBy("model")
        .agg(F.max(report_struct).alias("latest"))
        .select("model", "latest.*")
    )
    write_leaderboard(leaderboard, resolve_output_folder(spark, output_dir))
    return ranked(leaderboard)


def _write_markdown(
    leaderboard: DataFrame, stored_columns: list[str], folder: str
) -> DataFrame:
    """Write ``leaderboard.md`` with those of the shown columns that the board really has."""
    available_columns = [name for name in DISPLAY_COLUMNS if name in stored_columns]
    write_markdown(leaderboard, available_columns, f"{folder}/leaderboard.md")
    return ranked(leaderboard.select(*DISPLAY_COLUMNS)).withColumn(
        "is_best", col("place") == 1
    )


def leaderboard_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the model comparison table with the best model flagged, and write it as Markdown."""
    leaderboard = read_table(
        spark, data_dir, "model_board", ("oof_rmse", "fit_seconds", "best_params")
    )
    stored_columns = (
        files.read_parquet_columns(spark, table_path(data_dir, "model_board"))
        or leaderboard.columns
    )
    return _write_markdown(
        leaderboard, stored_columns, resolve_output_folder(spark, output_dir)
    )


def results_leaderboard_view(spark: SparkSession, results_dir: str) -> DataFrame:
    """Build the ``leaderboard_view`` table from the leaderboard in a training results folder."""
    leaderboard = read_leaderboard(spark, results_dir)
    return _write_markdown(leaderboard, leaderboard.columns, results_dir)
