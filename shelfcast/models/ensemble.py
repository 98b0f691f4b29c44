"""A fitted tree ensemble, stored as a distributed table of the nodes that MLlib saves.

Six forests of 500 deep trees would take gigabytes as objects on one machine. As a table they can
be saved, summarised and truncated with ordinary queries, and broadcast in size-limited batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shelfcast.features.design import TREE_FEATURES, with_tree_features
from shelfcast.features.preprocessor import Preprocessor, encoded_columns
from shelfcast.functions.folds import FULL
from shelfcast.functions.shrinkage import AUTO
from shelfcast.models.arrays import as_matrix
from shelfcast.models.base import Model
from shelfcast.session import ship_package
from shelfcast.settings import BROADCAST_BYTES
from shelfcast.sources.schemas import DOUBLE, OOF_PREDICTIONS, INT, schema
from shelfcast.workspace import generate_intermediate_path, materialize, write_table

# Leaves have child IDs of -1. ``gain`` is the split's reduction in the sum of squared errors.
NODE_SCHEMA = schema(
    scope=INT,
    tree=INT,
    node=INT,
    left=INT,
    right=INT,
    feature=INT,
    threshold=DOUBLE,
    value=DOUBLE,
    gain=DOUBLE,
)
_NODE_BYTES = 40


def tree_inputs(prepared_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add ``features`` in single precision to remove rounding differences from summation order.

    Encodings are null if all rows share an inner fold, in which case they are treated as constant.
    """
    df = with_tree_features(
        prepared_df.fillna(0.0, encoded_columns(AUTO)), preprocessor
    )
    return df.withColumn("features", col("features").cast("array<float>"))


def extract_nodes(spark: SparkSession, model: MLWritable, scope: int) -> DataFrame:
    """Save an MLlib tree ensemble and read its nodes back in ``NODE_SCHEMA`` format."""
    path = generate_intermediate_path(spark)
    model.save(path)
    return spark.read.parquet(f"{path}/data").selectExpr(
        f"{scope} AS scope",
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.prediction AS value",
        "greatest(nodeData.gain, 0D) * nodeData.impurityStats[0] AS gain",
    )


def add_tree_predictions(
    nodes: pa.Table, features: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return ``totals`` plus every tree's prediction. ``nodes`` must be sorted by tree and node."""
    columns = [nodes[name].to_numpy() for name in NODE_SCHEMA.names[3:-1]]
    roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
    row_offsets = np.arange(len(features)) * features.shape[1]
    for start, end in pairwise([*roots, len(nodes)]):
        left, right, feature, threshold, value = (
            column[start:end] for column in columns
        )
        children = np.where(left < 0, np.arange(end - start), [left, right]).T.ravel()
        node_ids = np.zeros(len(features), np.intp)
        prev_node_ids = None
        while not np.array_equal(node_ids, prev_node_ids):
            goes_right = features.take(
                row_offsets + feature.take(node_ids)
            ) > threshold.take(node_ids)
            node_ids, prev_node_ids = children.take(2 * node_ids + goes_right), node_ids
        totals = totals + value.take(node_ids)
    return totals


@dataclass(frozen=True)
class TreeModel(Model):
    """An ensemble that sums its trees' predictions, or averages them over ``averaged`` trees.

    Trees are numbered from 1. In a boosted model, tree 0 holds the initial prediction.
    """

    kind = "trees"
    smoothing = AUTO

    nodes: DataFrame
    averaged: int | None = None

    def first_trees(self, n_trees: int) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(
            self,
            nodes=self.nodes.filter(col("tree") <= n_trees),
            averaged=self.averaged and n_trees,
        )

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        ship_package(prepared_df.sparkSession)
        df = tree_inputs(prepared_df, self.preprocessor).selectExpr(
            "scope", "features", "row_id", "fold", "y", "0D AS prediction"
        )
        for nodes_df in self._shares():
            df = _with_tree_predictions(df, nodes_df)
        prediction = col("prediction") / (self.averaged or 1)
        return df.withColumn("prediction", prediction).select(*OOF_PREDICTIONS.names)

    def _shares(self) -> Iterator[DataFrame]:
        """Yield broadcast-sized batches of consecutive trees, preserving the summation order."""
        max_nodes = BROADCAST_BYTES.of(self.nodes.sparkSession) // _NODE_BYTES
        first_tree, batch_size = 0, 0
        for tree, n_nodes in sorted(self.nodes.groupBy("tree").count().collect()):
            if batch_size and batch_size + n_nodes > max_nodes:
                yield self.nodes.filter(col("tree").between(first_tree, tree - 1))
                first_tree, batch_size = tree, 0
            batch_size += n_nodes
        yield self.nodes.filter(col("tree") >= first_tree)

    def gains(self) -> dict[str, float]:
        """Return each feature's total split gain (reduction in squared error) in the full fit."""
        gains_df = (
            self.nodes.filter(col("scope") == FULL).groupBy("feature").sum("gain")
        )
        gain_by_feature = dict(gains_df.collect())
        return {
            name: gain_by_feature.get(feature, 0.0)
            for feature, name in enumerate(TREE_FEATURES)
        }

    def store_parameters(self, spark: SparkSession, model_dir: str) -> dict:
        write_table(self.nodes.filter(col("scope") == FULL), f"{model_dir}/nodes")
        return {"averaged": self.averaged, "features": TREE_FEATURES}

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        model_dir: str,
        preprocessor: Preprocessor,
        parameters: dict,
    ) -> TreeModel:
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(f"{model_dir}/nodes")
        return cls(preprocessor, nodes_df, parameters["averaged"])


def _with_tree_predictions(df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    nodes = (
        nodes_df.drop("gain")
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    node_scopes = nodes["scope"].to_numpy()
    nodes_by_scope = {
        scope: nodes.filter(node_scopes == scope)
        for scope in np.unique(node_scopes).tolist()
    }
    broadcast_nodes = df.sparkSession.sparkContext.broadcast(nodes_by_scope)

    @arrow_udf("double")
    def add_predictions(
        scopes: pa.Array, features: pa.Array, prev_totals: pa.Array
    ) -> pa.Array:
        scopes = scopes.to_numpy()
        matrix = as_matrix(features)
        totals = np.array(prev_totals)
        for scope in np.unique(scopes).tolist():
            mask = scopes == scope
            totals[mask] = add_tree_predictions(
                broadcast_nodes.value[scope], matrix[mask], totals[mask]
            )
        return pa.array(totals)

    scored_df = materialize(
        df.withColumn("prediction", add_predictions("scope", "features", "prediction"))
    )
    broadcast_nodes.destroy()
    return scored_df
