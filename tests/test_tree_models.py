"""Test the tree ensembles against MLlib predictions and a brute-force boosting reference."""

from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from shelfcast.features.design import TREE_FEATURES
from shelfcast.functions.folds import FULL, FULL_FIT
from shelfcast.models import trees
from shelfcast.models.ensemble import TreeModel, extract_nodes, tree_inputs
from shelfcast.models.trees import Boosting, Forest, PrunedBoosting

# Use more bins than rows so that every split point is a candidate.
EXACT_SPLIT_PARAMS = {"learning_rate": 0.3, "min_leaf_rows": 8, "max_bins": 1000}


@pytest.fixture(scope="module")
def training(odd_training):
    return odd_training.only(FULL_FIT)


@pytest.fixture(scope="module")
def examples(training) -> tuple[np.ndarray, np.ndarray]:
    inputs_pdf = (
        tree_inputs(training.rows, training.preprocessor)
        .toPandas()
        .sort_values("row_id")
    )
    return np.stack(inputs_pdf.features), inputs_pdf.y.to_numpy()


def _predict_training_rows(model: TreeModel, training) -> np.ndarray:
    return (
        model.predict(training.rows)
        .toPandas()
        .sort_values("row_id")
        .prediction.to_numpy()
    )


def _fit_greedy_tree(
    features, target, depth: int, min_gain: float
) -> tuple[np.ndarray, float]:
    """Fit a tree by exhaustive split search and return each row's leaf mean and the total gain."""

    def compute_gain(left_mask: np.ndarray) -> float:
        return target.var() * len(target) - sum(
            target[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
        )

    splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    valid_splits = [
        mask
        for mask in splits
        if min(mask.sum(), (~mask).sum()) >= EXACT_SPLIT_PARAMS["min_leaf_rows"]
    ]
    best_split = max(valid_splits, key=compute_gain, default=None)
    predictions = np.full(len(target), target.mean())
    if best_split is None or compute_gain(best_split) < min_gain:
        return predictions, 0.0
    total_gain = compute_gain(best_split)
    for mask in (best_split, ~best_split):
        predictions[mask], subtree_gain = _fit_greedy_tree(
            features[mask], target[mask], depth - 1, min_gain
        )
        total_gain += subtree_gain
    return predictions, total_gain


def test_node_table_predictions_match_mllib(spark, training):
    inputs_df = tree_inputs(training.rows, training.preprocessor)
    inputs_df = inputs_df.withColumn("features", array_to_vector(inputs_df.features))
    forest = RandomForestRegressor(labelCol="y", numTrees=3, maxDepth=7).fit(inputs_df)

    model = TreeModel(
        training.preprocessor, extract_nodes(spark, forest, FULL), averaged=3
    )

    expected_pdf = forest.transform(inputs_df).select("row_id", "prediction").toPandas()
    np.testing.assert_allclose(
        _predict_training_rows(model, training),
        expected_pdf.sort_values("row_id").prediction,
    )


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(n_trees=3, max_depth=2, **EXACT_SPLIT_PARAMS),
        PrunedBoosting(n_trees=5, max_depth=7, min_gain=2.833, **EXACT_SPLIT_PARAMS),
    ],
    ids=["plain", "pruned"],
)
def test_each_boosting_round_fits_ensemble_residuals(training, examples, learner):
    features, y = examples
    min_gain = getattr(learner, "min_gain", 0.0)
    expected, total_gain = _fit_greedy_tree(
        features, y, 0 if min_gain else learner.max_depth, min_gain
    )
    staged_predictions = []
    for _ in range(learner.n_trees):
        tree_predictions, gain = _fit_greedy_tree(
            features, y - expected, learner.max_depth, min_gain
        )
        expected = expected + learner.learning_rate * tree_predictions
        total_gain = total_gain + gain
        staged_predictions.append(expected)

    model = learner.fit(training)

    np.testing.assert_allclose(_predict_training_rows(model, training), expected)
    np.testing.assert_allclose(
        _predict_training_rows(model.first_trees(2), training), staged_predictions[1]
    )
    assert tuple(model.gains()) == TREE_FEATURES
    assert sum(model.gains().values()) == pytest.approx(total_gain)


def test_forest_averages_distinct_trees_across_batches(training, examples):
    forest = Forest(n_trees=27, max_depth=4, min_leaf_rows=5)
    model = forest.fit(training)

    predictions = _predict_training_rows(model, training)
    y = examples[1]
    roots = dict(model.nodes.where("node = 0").select("tree", "value").collect())
    assert sorted(roots) == list(range(1, 28)) and len(set(roots.values())) == 27
    assert y.min() <= predictions.min() and predictions.max() <= y.max()
    assert np.mean((y - predictions) ** 2) < 0.6 * y.var()
    assert not np.allclose(
        _predict_training_rows(replace(forest, seed=43).fit(training), training),
        predictions,
    )


def test_checkpointing_and_cache_eviction_do_not_change_trees(
    spark, training, monkeypatch
):
    learner = PrunedBoosting(
        n_trees=5, max_depth=1, row_share=0.8, feature_share=0.5, **EXACT_SPLIT_PARAMS
    )
    expected_nodes = sorted(learner.fit(training).nodes.collect())
    original_fit = DecisionTreeRegressor.fit
    round_counter = count(1)

    def fit_with_cache_eviction(estimator, df):
        if next(round_counter) == 3:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", fit_with_cache_eviction)
    monkeypatch.setattr(trees, "_ROUNDS_PER_CHECKPOINT", 2)

    assert sorted(learner.fit(training).nodes.collect()) == expected_nodes
    assert next(round_counter) == 6
