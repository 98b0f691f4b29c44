"""Transform and score streaming requests using pre-fitted statistics.

The fitted state is saved to the stream's directory on the first run and reloaded on later runs,
so requests are processed identically across restarts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from shelfcast.features.rows import (
    ENGINEERED,
    as_unlabelled,
    with_derived_columns,
    read_pool,
)
from shelfcast.features.state import engineer_features, fit_feature_state
from shelfcast.features.statistics import Statistics
from shelfcast.functions.calibration import FINAL_CALIBRATION, Calibration
from shelfcast.models.calibration import calibrate_for_submission
from shelfcast.models.lineup import LASSO, DEFAULT_LEARNERS, load_model
from shelfcast.models.training import fit_model
from shelfcast.sources import files
from shelfcast.sources.schemas import RAW_FEATURES, UNLABELLED
from shelfcast.sources.tables import read_inputs
from shelfcast.streaming.sinks import AppendedTable
from shelfcast.streaming.sources import run_stream, stream_requests
from shelfcast.workspace import (
    materialize,
    resolve_output_folder,
    scratch,
    create_local_dataframe,
)


def _process_requests(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    """Pass each batch of new requests to ``transform`` as test rows and append the output."""

    def apply_transform(df: DataFrame) -> DataFrame:
        return transform(df).withColumnRenamed("row_id", "request_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A skew-safe lookup rescans its input, so materialize it to deduplicate only once.
        sink.append(apply_transform(materialize(batch_df)), batch_id)

    schema = apply_transform(create_local_dataframe(spark, [], UNLABELLED)).schema
    sink = AppendedTable(spark, f"{stream_dir}/table", schema)
    requests_df = stream_requests(spark, data_dir, RAW_FEATURES)
    run_stream(
        requests_df.withColumnRenamed("request_id", "row_id"),
        stream_dir,
        process_batch,
        every,
    )
    return sink.read()


def stream_engineered_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each request's twenty features to a table without updating the fitted state."""
    stream_dir = (
        f"{resolve_output_folder(spark, output_dir)}/streams/engineered_features"
    )
    if not Statistics.is_saved(spark, f"{stream_dir}/state"):
        with scratch(spark):
            fit_feature_state(read_pool(spark, data_dir)).save(
                spark, f"{stream_dir}/state"
            )
    state = Statistics.load(spark, f"{stream_dir}/state")

    def build_features(df: DataFrame) -> DataFrame:
        return engineer_features(
            state.join_to(with_derived_columns(as_unlabelled(df)))
        ).select("row_id", *ENGINEERED)

    return _process_requests(spark, data_dir, stream_dir, build_features, every)


def _save_scorer(
    spark: SparkSession, data_dir: str, stream_dir: str, calibration: Calibration
) -> None:
    """Fit the lasso model and save it with its calibration parameters.

    A stream has no fixed mean to centre on, so the centre is the mean prediction on the test
    set, or on the training set if the test set is empty.
    """
    train_df, test_df = read_inputs(spark, data_dir)
    with scratch(spark):
        model, _ = fit_model(DEFAULT_LEARNERS[LASSO], train_df, test_df)
        model.save(spark, f"{stream_dir}/model")
        predictions_df = model.score(train_df if test_df.isEmpty() else test_df)
        centre = predictions_df.agg(avg("prediction")).collect()[0][0]
    calibration_params = {
        "centre": centre,
        "scale": calibration.scale,
        "shift": calibration.shift,
    }
    files.write_json(spark, f"{stream_dir}/calibration.json", calibration_params)


def stream_calibrated_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    calibration: Calibration = FINAL_CALIBRATION,
) -> DataFrame:
    """Append each request's lasso prediction, and its calibrated and clipped value, to a table."""
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/streams/calibrated_scores"
    if files.read_marker(spark, f"{stream_dir}/calibration.json") is None:
        _save_scorer(spark, data_dir, stream_dir, calibration)
    model = load_model(spark, f"{stream_dir}/model")
    calibration_params = files.read_json(spark, f"{stream_dir}/calibration.json")

    def score_requests(df: DataFrame) -> DataFrame:
        predictions_df = model.score(df).withColumn(
            "centre", lit(calibration_params["centre"])
        )
        saved_calibration = Calibration(
            calibration_params["scale"], calibration_params["shift"]
        )
        calibrated_df = calibrate_for_submission(predictions_df, saved_calibration)
        return calibrated_df.selectExpr(
            "row_id", "prediction AS base_prediction", "centre", "y"
        )

    return _process_requests(spark, data_dir, stream_dir, score_requests, every)
