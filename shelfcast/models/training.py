"""Cross-validate models on shared folds and refit them, saving each as soon as it finishes."""

import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfcast.features.preprocessor import TrainingSet
from shelfcast.features.rows import pool
from shelfcast.functions.folds import FULL_FIT, VALIDATION_AND_FULL_FIT, Scopes
from shelfcast.functions.metrics import mae, round_metric, rmse
from shelfcast.models.base import Learner, Model
from shelfcast.models.gram import SummedSet
from shelfcast.models.linear import validate_design_width
from shelfcast.models.lineup import is_saved
from shelfcast.sources.leaderboard import (
    MOST_MODELS,
    NO_PARAMETERS,
    read_leaderboard,
    upsert,
    write_leaderboard,
)
from shelfcast.sources.results import Results
from shelfcast.sources.schemas import BOOLEAN, DOUBLE, LEADERBOARD, LONG, TEXT, schema
from shelfcast.workspace import (
    collect_bounded,
    scratch,
    create_local_dataframe,
    run_concurrently,
)

OUTCOME_SCHEMA = schema(
    model=TEXT,
    n_rows=LONG,
    oof_mae=DOUBLE,
    oof_rmse=DOUBLE,
    fit_seconds=DOUBLE,
    best_params=TEXT,
    reused=BOOLEAN,
)


@contextmanager
def prepared_for(
    learners: Collection[Learner],
    train: DataFrame,
    pool_with: DataFrame | None,
    scopes: Scopes = VALIDATION_AND_FULL_FIT,
    optional_folds: bool = False,
) -> Iterator[TrainingSet]:
    """Preprocess once for all fits in the context, materializing only what the learners need.

    The held-out rows remain usable after the context exits.
    """
    smoothings = list(dict.fromkeys(learner.smoothing for learner in learners))
    training = TrainingSet.plan(train, pool_with, smoothings, scopes, optional_folds)
    input_formats = {getattr(learner, "reads", "rows") for learner in learners}
    if not input_formats or "rows" in input_formats:
        yield training.stored()
        return
    validate_design_width(training, "gram")
    if "blocks" in input_formats:
        with SummedSet.with_blocks(
            training, smoothings, keep_held_out=True
        ) as summed_set:
            yield summed_set
    else:
        yield SummedSet.of(training, smoothings, keep_held_out=True)


def fit_model(
    learner: Learner,
    train: DataFrame,
    pool_with: DataFrame | None,
    scopes: Scopes = FULL_FIT,
) -> tuple[Model, DataFrame]:
    """Preprocess the data and fit one model. Return it with the preprocessed held-out rows.

    If ``scopes`` includes the full fit, folds are optional: a fold containing every row gets no
    predictions.
    """
    with prepared_for(
        [learner], train, pool_with, scopes, optional_folds=True
    ) as training:
        return learner.fit(training), training.held_out_rows


def train_and_store(
    train: DataFrame,
    pool_with: DataFrame | None,
    learners: Mapping[str, Learner],
    results: Results,
    resume: bool = False,
) -> DataFrame:
    """Train each model, save its out-of-fold predictions and full refit, and return the metrics.

    With ``resume``, a model is reused if its record shows a completed run with the same data and
    hyperparameters. ``fit_seconds`` is the wall time of the shared preprocessing plus the model's
    six fits. Models are trained sequentially so that their timings are comparable.
    """
    spark = train.sparkSession
    fingerprint = _fingerprint(train, pool_with)
    cache_keys = {
        name: f"{fingerprint} {learner!r}" for name, learner in learners.items()
    }
    reused = {
        name
        for name in learners
        if resume and _is_finished(results, name, cache_keys[name])
    }
    remaining = {
        name: learner for name, learner in learners.items() if name not in reused
    }

    if remaining:
        start_time = time.perf_counter()
        with scratch(spark), prepared_for(
            remaining.values(), train, pool_with
        ) as training:
            preprocessing_seconds = time.perf_counter() - start_time
            for name, learner in remaining.items():
                start_time = time.perf_counter()
                model = learner.fit(training)
                fit_seconds = preprocessing_seconds + time.perf_counter() - start_time
                oof_df = model.predict(training.held_out_rows)
                record = store_results(name, model, oof_df, fit_seconds, results)
                results.write_record(name, record | {"origin": cache_keys[name]})

    records = [
        results.read_record(name) | {"reused": name in reused} for name in learners
    ]
    return create_local_dataframe(
        spark, map(itemgetter(*OUTCOME_SCHEMA.names), records), OUTCOME_SCHEMA
    )


def _is_finished(results: Results, name: str, cache_key: str) -> bool:
    record = results.read_record(name)
    if record is None or record["origin"] != cache_key:
        return False
    return results.has_held_out(name) and is_saved(
        results.spark, results.model_path(name)
    )


def store_results(
    name: str,
    model: Model,
    predictions_df: DataFrame,
    fit_seconds: float,
    results: Results,
) -> dict:
    """Save a model and its out-of-fold predictions, and return its metrics."""
    oof_df, _ = run_concurrently(
        results.spark,
        lambda: results.write_held_out(name, predictions_df),
        lambda: save_model(model, results, name),
    )
    metrics_df = oof_df.agg(
        count("*").alias("n_rows"),
        round_metric(mae()).alias("oof_mae"),
        round_metric(rmse()).alias("oof_rmse"),
    )
    metrics = metrics_df.collect()[0].asDict()
    return metrics | {
        "model": name,
        "fit_seconds": round(fit_seconds, 1),
        "best_params": NO_PARAMETERS,
    }


def save_model(model: Model, results: Results, name: str) -> None:
    results.void_record(name)
    model.save(results.spark, results.model_path(name))


def _fingerprint(train: DataFrame, pool_with: DataFrame | None) -> str:
    """Identifies the inputs, folds included, in any row order. It also fails on a missing label."""
    digest_df = pool(train, pool_with).selectExpr("count(*)", "bit_xor(xxhash64(*))")
    return ":".join(map(str, digest_df.collect()[0]))


def update_leaderboard(
    outcomes_df: DataFrame, results: Results, replace_all: bool
) -> DataFrame:
    """Upsert training results into the stored leaderboard and return the updated leaderboard.

    Other models' rows are preserved unless ``replace_all``. Skips the write if nothing changed.
    """
    existing_df = read_leaderboard(results.spark, results.folder)
    updated_df = (
        outcomes_df if replace_all else upsert(existing_df, outcomes_df)
    ).select(*LEADERBOARD.names)
    old_rows, new_rows = (
        set(collect_bounded(df, MOST_MODELS, "models"))
        for df in (existing_df, updated_df)
    )
    if old_rows != new_rows:
        write_leaderboard(updated_df, results.folder)
    return read_leaderboard(results.spark, results.folder)
