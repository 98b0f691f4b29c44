"""Registry of the five models under comparison, and helpers for loading saved models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfcast.features.preprocessor import Preprocessor
from shelfcast.models.base import MANIFEST, Learner, Model
from shelfcast.models.ensemble import TreeModel
from shelfcast.models.linear import Lasso, LinearModel, MedianRegression, Solver
from shelfcast.models.trees import Boosting, Forest, PrunedBoosting
from shelfcast.sources import files

LASSO = "lasso_te200"
MEDIAN = "quantile_mae"
FOREST = "rf"
LEAFWISE = "gbt_leafwise"
DEPTHWISE = "gbt_depthwise"

# Tuned hyperparameters for each model.
DEFAULT_LEARNERS: dict[str, Learner] = {
    LASSO: Lasso(penalty=0.003),
    MEDIAN: MedianRegression(penalty=0.001),
    FOREST: Forest(n_trees=500, max_depth=12, min_leaf_rows=5),
    # Depth 4 is the maximum that keeps a tree within this model's limit of 18 leaves.
    LEAFWISE: Boosting(
        n_trees=357,
        learning_rate=0.01546,
        max_depth=4,
        min_leaf_rows=33,
        row_share=0.772,
        feature_share=0.848,
    ),
    DEPTHWISE: PrunedBoosting(
        n_trees=232,
        learning_rate=0.08286,
        max_depth=10,
        min_leaf_rows=35,
        min_gain=2.833,
        row_share=0.860,
        feature_share=0.690,
    ),
}


def choose_learners(
    names: Sequence[str] | None = None, solver: Solver = "gram"
) -> dict[str, Learner]:
    """Return the named learners (all five by default), using ``solver`` for the linear ones."""
    unknown = [name for name in names or () if name not in DEFAULT_LEARNERS]
    if unknown:
        raise ValueError(
            f"unknown models: {', '.join(unknown)}; choose from {', '.join(DEFAULT_LEARNERS)}"
        )
    linear_learners = {
        name: replace(DEFAULT_LEARNERS[name], solver=solver) for name in (LASSO, MEDIAN)
    }
    return {
        name: (DEFAULT_LEARNERS | linear_learners)[name]
        for name in names or DEFAULT_LEARNERS
    }


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    return files.read_marker(spark, f"{model_dir}/{MANIFEST}") is not None


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a saved model of any type. Scoring with it does not require the training data."""
    manifest = files.read_marker(spark, f"{model_dir}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"no completely saved model in {model_dir}")
    model_type = {cls.kind: cls for cls in (LinearModel, TreeModel)}[manifest["kind"]]
    return model_type.restore(
        spark, model_dir, Preprocessor.load(spark, model_dir), manifest
    )
