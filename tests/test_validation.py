"""Test that held-out predictions have no target leakage and that models round-trip on save/load."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, when

from shelfcast.features.ml_stage import DesignEncoder
from shelfcast.features.preprocessor import TrainingSet
from shelfcast.functions.folds import fold_of
from shelfcast.models.linear import Lasso, MedianRegression
from shelfcast.models.lineup import load_model
from shelfcast.models.trees import Boosting, Forest, PrunedBoosting
from shelfcast.plans.encoding_sql import TREE_DESIGN_MATRIX
from shelfcast.sources.tables import read_inputs, read_unlabelled
from shelfcast.workspace import run_concurrently
from tests import made_up
from tests.compare import assert_same_rows, run_sql

FOLD = 2
SMOOTHINGS = [200, "auto"]
BOOSTING_PARAMS = {
    "n_trees": 3,
    "learning_rate": 0.2,
    "max_depth": 3,
    "min_leaf_rows": 5,
    "row_share": 0.8,
    "feature_share": 0.8,
}
LEARNERS = {
    "lasso": Lasso(0.003),
    "median": MedianRegression(0.001, tolerance=1e-3),
    "forest": Forest(n_trees=3, max_depth=7, min_leaf_rows=3),
    "boosting": Boosting(**BOOSTING_PARAMS),
    "pruned": PrunedBoosting(**BOOSTING_PARAMS, min_gain=2.0),
}


def _fit_all(training: TrainingSet) -> dict:
    tasks = [partial(learner.fit, training) for learner in LEARNERS.values()]
    return dict(zip(LEARNERS, run_concurrently(training.spark, *tasks)))


@pytest.fixture(scope="module")
def models(odd_training):
    return _fit_all(odd_training)


@pytest.fixture(scope="module")
def relabelled(spark, odd_tables):
    """Return the training set and models after replacing one fold's labels with extreme values."""
    train, test = read_inputs(spark, odd_tables)
    corrupted_label = when(fold_of("row_id") == FOLD, col("y") * -1e15).otherwise(
        col("y")
    )
    training = TrainingSet.build(
        train.withColumn("y", corrupted_label), test, SMOOTHINGS, [FOLD]
    )
    return training, _fit_all(training)


def test_scope_matches_refit_without_held_out_fold(spark, odd_tables, odd_training):
    train, test = read_inputs(spark, odd_tables)
    in_fold = fold_of("row_id") == FOLD
    refitted = TrainingSet.build(train.where(~in_fold), test, SMOOTHINGS)
    scope = odd_training.only([FOLD])

    assert_same_rows(
        scope.fitting_rows.drop("scope").toArrow(),
        refitted.rows.drop("scope").toArrow(),
    )
    for smoothing in SMOOTHINGS:
        expected_df = refitted.preprocessor.prepare_unlabelled(
            train.where(in_fold), smoothing
        )
        expected_df = expected_df.drop("split", "fold", "scope", "y")
        assert_same_rows(
            scope.held_out_rows.select(*expected_df.columns).toArrow(),
            expected_df.toArrow(),
        )


@pytest.mark.parametrize("name", LEARNERS)
def test_held_out_labels_do_not_leak_into_predictions(
    odd_training, models, relabelled, name
):
    relabelled_training, relabelled_models = relabelled
    before_df = models[name].predict(odd_training.only([FOLD]).held_out_rows)
    after_df = relabelled_models[name].predict(relabelled_training.held_out_rows)
    assert_same_rows(
        after_df.drop("y").toArrow(), before_df.drop("y").toArrow(), tolerance=1e-7
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_loaded_model_scores_match_fitted_model(
    spark, odd_tables, models, tmp_path, name
):
    test = read_unlabelled(spark, odd_tables)
    models[name].save(spark, str(tmp_path))
    scored = load_model(spark, str(tmp_path)).score(test).toArrow().sort_by("row_id")

    assert_same_rows(scored, models[name].score(test).toArrow(), tolerance=0)
    predictions = scored["prediction"].to_numpy()
    assert (
        len(predictions) == len(made_up.make_edge_case_unlabelled())
        and np.isfinite(predictions).all()
    )
    assert predictions[:6].tolist() == predictions[-6:].tolist()


def test_size_limits_do_not_change_predictions(
    spark, configure, odd_tables, odd_training, models
):
    def predict_held_out(fitted_models: dict, training: TrainingSet) -> list:
        tasks = [
            partial(model.predict, training.held_out_rows)
            for model in fitted_models.values()
        ]
        return [df.toArrow() for df in run_concurrently(spark, *tasks)]

    baseline = predict_held_out(models, odd_training.only([FOLD]))
    configure(made_up.LARGE_SCALE_SETTINGS)
    training = TrainingSet.build(*read_inputs(spark, odd_tables), SMOOTHINGS, [FOLD])

    for actual, expected in zip(
        predict_held_out(_fit_all(training), training), baseline, strict=True
    ):
        assert_same_rows(actual, expected, tolerance=1e-7)


def test_models_predict_constant_label_when_all_features_are_missing(spark, tmp_path):
    train, test = read_inputs(
        spark, made_up.write_tables(tmp_path, **made_up.bare_tables())
    )
    training = TrainingSet.build(train, test, SMOOTHINGS)
    for model in _fit_all(training).values():
        np.testing.assert_allclose(model.score(test).toPandas().prediction, 7.25)
    with pytest.raises(ValueError, match="too few labelled rows"):
        TrainingSet.build(train, test, SMOOTHINGS, [0, 1])


def test_ml_stage_cross_fits_labelled_rows_and_preserves_input_columns(
    spark, odd_tables
):
    train, test = read_inputs(spark, odd_tables)
    stage = DesignEncoder(pool_with=test, forTrees=True).fit(train)

    def encode_features(df):
        return stage.transform(df).select(
            "row_id", vector_to_array("features").alias("features")
        )

    expected_sql = (
        f"SELECT row_id, features FROM ({TREE_DESIGN_MATRIX}) WHERE split = 'train'"
    )
    input_df = train.withColumn("scope", lit("mine"))
    assert_same_rows(
        encode_features(input_df).toArrow(), run_sql(expected_sql, odd_tables)
    )
    assert_same_rows(
        stage.transform(input_df).drop("features").toArrow(), input_df.toArrow()
    )
    unlabelled_features = encode_features(train.drop("y")).toArrow()
    stage.set(stage.crossFit, False)
    assert_same_rows(encode_features(train).toArrow(), unlabelled_features)
