"""Streaming jobs that maintain monitoring statistics incrementally.

Each job aggregates a micro-batch into sums by key and merges them into a stored table. Means,
encodings and error metrics are derived from the sums at read time, so results are independent of
batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, try_divide

from shelfcast.functions.cleaning import zero_as_missing
from shelfcast.functions.literals import nested_literal
from shelfcast.functions.metrics import round_metric, residual
from shelfcast.functions.shrinkage import (
    AUTO,
    TargetStats,
    target_stats_aggregates,
    smoothed_target_mean,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import with_rank
from shelfcast.settings import LINEAR_SMOOTHING
from shelfcast.sources import files, schemas
from shelfcast.sources.leaderboard import (
    NO_PARAMETERS,
    read_leaderboard,
    upsert,
    write_leaderboard,
)
from shelfcast.sources.predictions import join_predictions
from shelfcast.sources.tables import read_labelled, require_labels, table_path
from shelfcast.streaming.sinks import RunningTotals
from shelfcast.streaming.sources import run_stream, stream_requests, stream_table
from shelfcast.workspace import resolve_output_folder, scratch, create_local_dataframe

# Data quality checks for requests. Unseen items are checked separately.
_HEALTH_CHECKS = {
    "n_late": "received_at > observed_at + INTERVAL 1 HOUR",
    "n_zero_visibility": "x4 = 0",
    "n_no_weight": "x2 IS NULL",
    "n_no_size": "x9 IS NULL",
}


def _aggregate_pooled_sums(df: DataFrame, from_feed: bool) -> DataFrame:
    """Aggregate by item-outlet pair, then roll the pair totals up to items and outlets."""
    visibility = zero_as_missing(col("x4"))
    aggregates = {
        "n": count("*"),
        "n_feed": count_if(lit(from_feed)),
        "x4_n": count(visibility),
        "x4_total": F.sum(visibility),
    }
    return (
        df.groupBy("x1", "x7")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .selectExpr(
            "stack(3, 'x1', x1, '', 'x7', x7, '', 'x1_x7', x1, x7) AS (key_kind, key1, key2)",
            *aggregates,
        )
        .dropna(subset=["key1", "key2"])
        .groupBy("key_kind", "key1", "key2")
        .agg(*[F.sum(name).alias(name) for name in aggregates])
    )


def stream_pooled_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain row counts and mean visibility per item, outlet and item-outlet pair.

    The statistics cover the labelled rows and all requests.
    """
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/streams/pooled_counts"
    initial_df = _aggregate_pooled_sums(read_labelled(spark, data_dir), from_feed=False)
    input_bytes = files.get_size_bytes(spark, table_path(data_dir, "train_rows"))
    totals = RunningTotals(
        f"{stream_dir}/table", ["key_kind", "key1", "key2"], initial_df, input_bytes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.merge(_aggregate_pooled_sums(batch_df, from_feed=True), batch_id)

    run_stream(
        stream_requests(spark, data_dir, ["x1", "x7", "x4"]),
        stream_dir,
        process_batch,
        every,
    )
    mean_visibility = try_divide("x4_total", "x4_n").alias("x4_mean")
    return totals.read().select(*totals.keys, "n", "n_feed", mean_visibility)


def stream_target_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-item target statistics and both encodings from a stream of labelled rows.

    The global mean and variance change with every batch. Encodings are derived at read time, so
    they stay current even for items with no new rows.
    """
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/streams/target_encoding"

    def aggregate_by_item(df: DataFrame) -> DataFrame:
        return df.groupBy("x1").agg(*target_stats_aggregates())

    initial_df = aggregate_by_item(create_local_dataframe(spark, [], schemas.LABELLED))
    totals = RunningTotals(f"{stream_dir}/table", ["x1"], initial_df)
    labelled_df = require_labels(stream_table(spark, data_dir, "train_rows")).select(
        "x1", "y"
    )
    run_stream(
        labelled_df,
        stream_dir,
        lambda df, batch_id: totals.merge(aggregate_by_item(df), batch_id),
        every,
    )

    item_sums_df = totals.read()
    global_sums = item_sums_df.agg(*map(F.sum, TargetStats._fields)).collect()[0]
    global_stats = TargetStats.in_array(
        nested_literal(list(global_sums), "array<double>")
    )
    item_stats = TargetStats(*map(col, TargetStats._fields))
    return item_sums_df.select(
        "x1",
        "n",
        item_stats.mean.alias("mean_y"),
        item_stats.variance.alias("var_y"),
        smoothed_target_mean(item_stats, global_stats, LINEAR_SMOOTHING).alias(
            "enc_smoothed"
        ),
        smoothed_target_mean(item_stats, global_stats, AUTO).alias("enc_auto"),
    )


def _aggregate_daily_sums(requests_df: DataFrame, known_items: Lookup) -> DataFrame:
    """Count requests and failed health checks per day.

    Pre-aggregate by day and item so that the lookup join processes each item once per day.
    """
    day = F.expr("date(coalesce(observed_at, received_at)) AS observed_day")
    failure_counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _HEALTH_CHECKS.items()
    ]
    item_counts_df = requests_df.groupBy(day, "x1").agg(
        count("*").alias("n_requests"), *failure_counts
    )
    unseen_count = F.expr("IF(x1 IS NOT NULL AND known IS NULL, n_requests, 0)")
    count_cols = ["n_requests", "n_late", "n_unseen_item"]
    count_cols += [name for name in _HEALTH_CHECKS if name not in count_cols]
    known_items_df = (
        broadcast(known_items.table) if known_items.is_small else known_items.table
    )
    return (
        item_counts_df.join(known_items_df, "x1", "left")
        .withColumn("n_unseen_item", unseen_count)
        .groupBy("observed_day")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def stream_daily_input_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count requests per UTC day that are late or lack a known item, visibility, weight or size.

    A late request updates the day on which it was observed, however late it arrives.
    """
    stream_dir = (
        f"{resolve_output_folder(spark, output_dir)}/streams/daily_input_health"
    )
    with scratch(spark):
        items_df = read_labelled(spark, data_dir).select("x1").distinct()
        known_items = Lookup.of(items_df.withColumn("known", lit(True)), "x1")
        initial_df = _aggregate_daily_sums(
            create_local_dataframe(spark, [], schemas.REQUESTS), known_items
        )
        totals = RunningTotals(f"{stream_dir}/table", ["observed_day"], initial_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals.merge(_aggregate_daily_sums(batch_df, known_items), batch_id)

        monitored_cols = ("observed_at", "received_at", "x1", "x2", "x4", "x9")
        run_stream(
            stream_requests(spark, data_dir, monitored_cols),
            stream_dir,
            process_batch,
            every,
        )
    return totals.read()


def _aggregate_error_sums(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Aggregate prediction counts and absolute and squared errors per model.

    An inner join, unlike a left join, lets Spark broadcast a small batch of predictions.
    """
    errors_df = join_predictions(predictions_df, labels_df).select(
        "model", residual().alias("error")
    )
    received_df = predictions_df.selectExpr("model", "double(NULL) AS error")
    aggregates = ["count_if(error IS NULL) AS n_arrived", "count(error) AS n_rows"]
    aggregates += ["sum(abs(error)) AS absolute", "sum(error * error) AS squared"]
    return errors_df.union(received_df).groupBy("model").agg(*map(F.expr, aggregates))


def _compute_error_metrics(sums_df: DataFrame) -> DataFrame:
    return sums_df.selectExpr(
        "model",
        "n_rows",
        "n_arrived - n_rows AS n_skipped",
        "try_divide(absolute, n_rows) AS oof_mae",
        "sqrt(try_divide(squared, n_rows)) AS oof_rmse",
    )


def stream_oof_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank models on streamed out-of-fold predictions, upserting the leaderboard every batch."""
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/streams/oof_leaderboard"
    labels_df = read_labelled(spark, data_dir).select("row_id", "y")
    initial_df = _aggregate_error_sums(
        create_local_dataframe(spark, [], schemas.PREDICTIONS), labels_df
    )
    totals = RunningTotals(f"{stream_dir}/table", ["model"], initial_df)
    leaderboard_cols = {
        "oof_mae": round_metric("oof_mae"),
        "oof_rmse": round_metric("oof_rmse"),
        "fit_seconds": lit(None).cast("double"),
        "best_params": lit(NO_PARAMETERS),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Parquet predicate pushdown can skip labels outside the batch's row_id range.
        min_id, max_id = batch_df.agg(F.min("row_id"), F.max("row_id")).collect()[0]
        batch_labels_df = labels_df.filter(col("row_id").between(min_id, max_id))
        totals.merge(_aggregate_error_sums(batch_df, batch_labels_df), batch_id)
        updates_df = _compute_error_metrics(totals.read()).withColumns(leaderboard_cols)
        write_leaderboard(
            upsert(read_leaderboard(spark, stream_dir), updates_df), stream_dir
        )

    run_stream(
        stream_table(spark, data_dir, "oof_archive"), stream_dir, process_batch, every
    )
    return with_rank(
        _compute_error_metrics(totals.read()),
        round_metric("oof_mae").asc_nulls_last(),
        "model",
    )
