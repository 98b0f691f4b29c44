"""Random forest and two gradient boosting learners. All trees are trained with MLlib.

MLlib samples per partition, so rows are hash-partitioned by ID, with a partition count that
depends only on the row count. The same data and hyperparameters therefore produce the same model
on any cluster. Split candidates are up to ``max_bins`` quantiles of each feature.
"""

import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, expr, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.features.design import TREE_FEATURES
from shelfcast.features.preprocessor import TrainingSet
from shelfcast.functions.shrinkage import AUTO
from shelfcast.models.arrays import as_matrix
from shelfcast.models.ensemble import (
    NODE_SCHEMA,
    TreeModel,
    add_tree_predictions,
    extract_nodes,
    tree_inputs,
)
from shelfcast.session import ship_package
from shelfcast.settings import SEED
from shelfcast.workspace import (
    cached,
    materialize,
    run_concurrently,
    ensure_checkpoint_dir,
)

# Train the forest in batches, saving each before the next, to limit the trees held in memory.
_TREES_PER_BATCH = 25
_BATCH_MEMORY_MB = 128
_ROUNDS_PER_CHECKPOINT = 10


@dataclass(frozen=True, kw_only=True)
class _TreeLearner:
    smoothing = AUTO

    n_trees: int
    max_depth: int
    min_leaf_rows: int
    max_bins: int = 128
    seed: int = SEED

    def _shape(self) -> dict:
        return {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
        }


@dataclass(frozen=True, kw_only=True)
class Forest(_TreeLearner):
    """Random forest that averages trees fitted on Poisson bootstrap samples, using all features."""

    def fit(self, training: TrainingSet) -> TreeModel:
        batch_fit_fns = [
            partial(self._grove, offset)
            for offset in range(0, self.n_trees, _TREES_PER_BATCH)
        ]
        return TreeModel(
            training.preprocessor,
            _fit_ensemble(training, batch_fit_fns),
            averaged=self.n_trees,
        )

    def _grove(self, tree_offset: int, rows: DataFrame, scope: int) -> DataFrame:
        model = RandomForestRegressor(
            numTrees=min(_TREES_PER_BATCH, self.n_trees - tree_offset),
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            checkpointInterval=-1,
            maxMemoryInMB=_BATCH_MEMORY_MB,
            seed=_make_rng(self.seed, tree_offset).getrandbits(62),
            **self._shape(),
        ).fit(_with_vectors(rows))
        nodes_df = extract_nodes(rows.sparkSession, model, scope)
        return nodes_df.withColumn("tree", col("tree") + tree_offset + 1)


@dataclass(frozen=True, kw_only=True)
class Boosting(_TreeLearner):
    """MLlib gradient boosting, initialised with a full-weight tree instead of the label mean.

    Samples ``row_share`` of the rows per round and ``feature_share`` of the features per split.
    """

    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0

    def fit(self, training: TrainingSet) -> TreeModel:
        return TreeModel(training.preprocessor, _fit_ensemble(training, [self._boost]))

    def _boost(self, rows: DataFrame, scope: int) -> DataFrame:
        # After the first tree, MLlib fits the squared-error gradient, which is twice the residual.
        step_size = self.learning_rate / 2
        model = GBTRegressor(
            maxIter=self.n_trees + 1,
            stepSize=step_size,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=_ROUNDS_PER_CHECKPOINT,
            seed=self.seed,
            **self._shape(),
        ).fit(_with_vectors(rows))
        return extract_nodes(rows.sparkSession, model, scope).withColumns(
            {
                "value": expr(f"IF(tree = 0, value, value * {step_size!r}D)"),
                "gain": expr("IF(tree = 0, gain, gain / 4)"),
            }
        )


@dataclass(frozen=True, kw_only=True)
class PrunedBoosting(Boosting):
    """Boosting from the label mean, where a split must reduce total squared error by ``min_gain``.

    MLlib's ``minInfoGain`` is per row, so each round fits a single MLlib regression tree to the
    residuals of all earlier rounds, using ``feature_share`` of the features, and then prunes it.
    """

    min_gain: float = 0.0

    def _boost(self, rows: DataFrame, scope: int) -> DataFrame:
        n_rows, label_mean = rows.agg(count("*"), avg("label")).first()
        # A node has at most n_rows rows, so this threshold only rejects splits we would prune.
        estimator = DecisionTreeRegressor(
            minInfoGain=self.min_gain / n_rows, seed=self.seed, **self._shape()
        )
        all_features = range(len(TREE_FEATURES))
        n_features = ceil(self.feature_share * len(all_features))
        trees = [_build_node_table(scope, 0, [_make_leaf(0, label_mean)])]
        n_applied = 0
        depth = self.max_depth
        for tree_id in range(1, self.n_trees + 1):
            residuals_df = _subtract_tree_predictions(
                rows, pa.concat_tables(trees[n_applied:]).combine_chunks()
            )
            if tree_id % _ROUNDS_PER_CHECKPOINT == 0:
                rows = residuals_df = residuals_df.checkpoint()
                n_applied = tree_id
            features = sorted(
                _make_rng(self.seed, tree_id).sample(all_features, n_features)
            )
            sample_df = _subsample_rows(
                residuals_df, f"{self.seed}/{tree_id}", self.row_share, features
            )
            with cached(sample_df):
                nodes, depth = self._pruned_tree(
                    estimator, sample_df, features, likely_depth=depth + 1
                )
            trees.append(_build_node_table(scope, tree_id, nodes))
        return rows.sparkSession.createDataFrame(
            pa.concat_tables(trees).combine_chunks(), NODE_SCHEMA
        )

    def _pruned_tree(
        self,
        estimator: DecisionTreeRegressor,
        sample_df: DataFrame,
        features: list[int],
        likely_depth: int,
    ) -> tuple[list[dict], int]:
        """Fit and prune the tree for one boosting round, and return its nodes and depth.

        Each level costs a scan and later trees are shallow, so the tree is refitted at full depth
        only if it exceeds ``likely_depth`` after pruning. The result is the same either way.
        """
        depth_limit = min(likely_depth + 1, self.max_depth)
        tree = estimator.setMaxDepth(depth_limit).fit(sample_df)
        nodes = []
        queue = [(tree._java_obj.rootNode(), 0)]
        for java_node, depth in queue:
            node = _make_leaf(len(nodes), self.learning_rate * java_node.prediction())
            gain = (
                java_node.subtreeDepth()
                and java_node.gain() * java_node.impurityStats().count()
            )
            if gain > 0 and gain >= self.min_gain:
                split = java_node.split()
                node |= {"left": len(queue), "right": len(queue) + 1, "gain": gain}
                node |= {
                    "feature": features[split.featureIndex()],
                    "threshold": split.threshold(),
                }
                queue += [
                    (java_node.leftChild(), depth + 1),
                    (java_node.rightChild(), depth + 1),
                ]
            nodes.append(node)
        if depth == depth_limit < self.max_depth:
            return self._pruned_tree(estimator, sample_df, features, self.max_depth)
        return nodes, depth


def _fit_ensemble(
    training: TrainingSet, fit_fns: Sequence[Callable[[DataFrame, int], DataFrame]]
):
    """Run each fit function on every scope concurrently and materialize the union of the nodes."""
    ship_package(training.spark)
    ensure_checkpoint_dir(training.spark)
    with _training_rows_by_scope(training) as dfs_by_scope:
        tasks = [
            partial(fit_fn, df, scope)
            for fit_fn in fit_fns
            for scope, df in dfs_by_scope.items()
        ]
        return materialize(
            reduce(DataFrame.union, run_concurrently(training.spark, *tasks))
        )


@contextmanager
def _training_rows_by_scope(training: TrainingSet) -> Iterator[dict[int, DataFrame]]:
    """Yield each scope's cached training rows, partitioned and sorted deterministically.

    A million rows use 10 partitions; a billion use 1,000.
    """
    dfs_by_scope = {
        scope: tree_inputs(training.only([scope]).fitting_rows, training.preprocessor)
        .selectExpr("row_id", "y AS label", "features")
        .repartition(
            ceil(training.preprocessor.n_fitting_rows(scope) ** (2 / 3) / 1000),
            "row_id",
        )
        .sortWithinPartitions("row_id")
        for scope in training.scopes
    }
    with cached(*dfs_by_scope.values()):
        yield dfs_by_scope


def _with_vectors(rows: DataFrame) -> DataFrame:
    return rows.select("label", array_to_vector(col("features")).alias("features"))


def _make_rng(seed: int, stream_id: int) -> random.Random:
    return random.Random(f"{seed}/{stream_id}")


def _make_leaf(node: int, value: float) -> dict:
    return dict(
        zip(NODE_SCHEMA.names[2:], (node, -1, -1, -1, 0.0, value, 0.0), strict=True)
    )


def _build_node_table(scope: int, tree: int, nodes: list[dict]) -> pa.Table:
    records = [{"scope": scope, "tree": tree} | node for node in nodes]
    return pa.Table.from_pylist(records, to_arrow_schema(NODE_SCHEMA))


def _subtract_tree_predictions(rows: DataFrame, nodes: pa.Table) -> DataFrame:
    @arrow_udf("double")
    def residual(labels: pa.Array, features: pa.Array) -> pa.Array:
        return pa.array(
            -add_tree_predictions(nodes, as_matrix(features), -labels.to_numpy())
        )

    return rows.withColumn("label", residual("label", "features"))


def _subsample_rows(
    rows: DataFrame, salt: str, fraction: float, features: list[int]
) -> DataFrame:
    """Sample rows by a salted hash of ``row_id`` and assemble the given features into a vector."""
    is_sampled = expr(f"pmod(xxhash64(row_id, '{salt}'), {2**32}) < {fraction * 2**32}")
    selected_features = transform(
        lit(features), lambda feature: col("features")[feature]
    )
    return _with_vectors(
        rows.where(is_sampled).withColumn("features", selected_features)
    )
