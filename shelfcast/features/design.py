"""Linear and tree design matrices, built as column expressions over preprocessed rows.

Linear models use standardised numeric features, one-hot indicators and standardised target
encodings. Tree models use unscaled numeric features, ordinal codes and unscaled target encodings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    size,
)

from shelfcast.features.levels import POSITION_COLUMNS, level_codes, list_levels
from shelfcast.features.preprocessor import Preprocessor, encoded_columns
from shelfcast.features.rows import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET_KEYS
from shelfcast.functions.folds import FULL, FULL_FIT, Scopes, at_scope, slots
from shelfcast.functions.literals import nested_literal, sql_array
from shelfcast.functions.shrinkage import AUTO, Smoothing
from shelfcast.sources.schemas import INT, TEXT, schema
from shelfcast.workspace import create_local_dataframe

ENCODED_FEATURES = tuple(f"{key}_enc" for key in TARGET_KEYS)
DENSE_FEATURES = NUMERIC_FEATURES + ENCODED_FEATURES
TREE_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + ENCODED_FEATURES

_FEATURE_NAMES_SCHEMA = schema(position=INT, feature=TEXT)

# A standard deviation this small relative to the column's magnitude is rounding error, so the
# column is treated as constant.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and population standard deviation per slot."""

    columns: tuple[str, ...]
    moments: list[list[list[float]] | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: tuple[str, ...], scopes: Scopes = FULL_FIT
    ) -> Scaler:
        def build_moments_sql(name: str) -> str:
            has_variance = (
                f"stddev_pop({name}) > {_EPSILON} * greatest(1, abs(avg({name})))"
            )
            return f"array(avg({name}), IF({has_variance}, stddev_pop({name}), 1))"

        moments_expr = expr(sql_array(map(build_moments_sql, columns)))
        moments_by_scope = dict(train_df.groupBy("scope").agg(moments_expr).collect())
        return cls(columns, [moments_by_scope.get(scope) for scope in slots(scopes)])

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise the columns using the statistics of each row's scope.

        A constant column is only centred. A null, or a value without a fitted mean, becomes 0.
        """
        scaled_columns = {
            name: expr(
                f"coalesce(({name} - moments[{index}][0]) / moments[{index}][1], 0)"
            )
            for index, name in enumerate(self.columns)
        }
        moments = at_scope(nested_literal(self.moments, "array<array<array<double>>>"))
        return (
            df.withColumn("moments", moments)
            .withColumns(scaled_columns)
            .drop("moments")
        )


def require_encodings(prepared_df: DataFrame, smoothing: Smoothing) -> None:
    if not set(encoded_columns(smoothing)) <= set(prepared_df.columns):
        raise ValueError(
            f"the rows were not prepared with the target smoothing {smoothing}"
        )


def with_encodings(prepared_df: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Rename the target encoding columns for ``smoothing`` to ``ENCODED_FEATURES``."""
    require_encodings(prepared_df, smoothing)
    source_columns = encoded_columns(smoothing)
    return prepared_df.withColumnsRenamed(
        dict(zip(source_columns, ENCODED_FEATURES, strict=True))
    )


@dataclass(frozen=True)
class LinearDesign:
    """Linear design matrix, ordered as numeric features, one-hot indicators, target encodings."""

    smoothing: Smoothing
    scaler: Scaler

    @classmethod
    def fit(
        cls, train_df: DataFrame, smoothing: Smoothing, scopes: Scopes = FULL_FIT
    ) -> LinearDesign:
        """Fit the scaler on the numeric features and the cross-fitted target encodings."""
        return cls(
            smoothing,
            Scaler.fit(with_encodings(train_df, smoothing), DENSE_FEATURES, scopes),
        )

    def apply(self, prepared_df: DataFrame) -> DataFrame:
        """Return the preprocessed rows with standardised ``DENSE_FEATURES`` columns."""
        return self.scaler.apply(with_encodings(prepared_df, self.smoothing))


def hot_positions(offset: int = 0) -> Column:
    """Return the positions of a row's active one-hot indicators, in ascending order."""
    positions = [f"coalesce({name} + {offset}, -1)" for name in POSITION_COLUMNS]
    return expr(f"array_remove({sql_array(positions)}, -1)")


def sparse_vector(n_levels: int) -> list[Column]:
    """Build sparse ``width``, ``positions`` and ``entries`` from ``LinearDesign.apply`` output."""
    width = len(DENSE_FEATURES) + n_levels
    active_positions = hot_positions(offset=len(NUMERIC_FEATURES))
    numeric_positions = list(range(len(NUMERIC_FEATURES)))
    encoded_positions = list(range(width - len(ENCODED_FEATURES), width))
    ones = array_repeat(lit(1.0), size(active_positions))
    return [
        lit(width).alias("width"),
        concat(lit(numeric_positions), active_positions, lit(encoded_positions)).alias(
            "positions"
        ),
        concat(array(*NUMERIC_FEATURES), ones, array(*ENCODED_FEATURES)).alias(
            "entries"
        ),
    ]


def linear_feature_names(spark: SparkSession, preprocessor: Preprocessor) -> DataFrame:
    """Map ``position`` to ``feature`` name for the linear design fitted on all labelled rows."""
    encoding_offset = len(NUMERIC_FEATURES) + preprocessor.n_levels(FULL)
    dense_features = [
        *enumerate(NUMERIC_FEATURES),
        *enumerate(ENCODED_FEATURES, encoding_offset),
    ]
    indicators_df = list_levels(preprocessor.levels).select(
        (col("position") + len(NUMERIC_FEATURES)).alias("position"),
        concat_ws("=", "column", "level").alias("feature"),
    )
    return create_local_dataframe(
        spark, dense_features, _FEATURE_NAMES_SCHEMA
    ).unionByName(indicators_df)


def with_tree_features(prepared_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add ``features``, an array of the twenty tree model inputs in ``TREE_FEATURES`` order."""
    features = array(
        *NUMERIC_FEATURES, *level_codes(preprocessor.levels), *ENCODED_FEATURES
    )
    return with_encodings(prepared_df, AUTO).withColumn("features", features)


def tree_feature_names(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(TREE_FEATURES), _FEATURE_NAMES_SCHEMA
    )
