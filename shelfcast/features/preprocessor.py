"""Fitted preprocessing and the training set shared by all models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.features import state
from shelfcast.features.levels import (
    LEVEL_GROUPINGS,
    POSITION_COLUMNS,
    fit_levels,
    with_level_positions,
)
from shelfcast.features.rows import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ROW_KEY,
    TARGET_KEYS,
    as_labelled,
    as_unlabelled,
    with_derived_columns,
    is_labelled,
    pool,
    recomputable_columns,
)
from shelfcast.features.statistics import Statistics, fit_concurrently
from shelfcast.features.summaries import fit_quartiles, median_of
from shelfcast.features.tally import GroupedAggregates
from shelfcast.features.target_encoding import (
    encoding,
    evidence_cells,
    aggregate_level_stats,
    label_totals,
    aggregate_global_stats,
    with_row_target_stats,
)
from shelfcast.functions.folds import (
    FULL,
    FULL_FIT,
    Scopes,
    explode_scopes,
    inner_fold_of,
    is_training_row,
    is_held_out,
    slot_of,
)
from shelfcast.functions.shrinkage import Smoothing
from shelfcast.operators.layout import break_codegen_stage, repartition_if_small
from shelfcast.operators.lookup import Lookup
from shelfcast.sources import files
from shelfcast.workspace import materialize, run_concurrently

# Numeric features that can be partially null. The others are null only when no labelled row has
# a value, in which case there is no median to impute either.
MEDIAN_IMPUTED_COLUMNS = ("x6", "log_x6", "outlet_years")


def encoded_columns(smoothing: Smoothing) -> list[str]:
    """Return the names of the target encoding columns for the given smoothing."""
    return [f"{key}_enc_{smoothing}".replace(".", "_") for key in TARGET_KEYS]


def impute_numeric(features_df: DataFrame) -> DataFrame:
    """Impute the remaining numeric nulls with the joined medians, falling back to 0."""
    medians = {name: [median_of(name)] for name in MEDIAN_IMPUTED_COLUMNS}
    return features_df.withColumns(
        {
            name: coalesce(name, *medians.get(name, []), lit(0.0))
            for name in NUMERIC_FEATURES
        }
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature state, medians, target statistics and levels, shared by all models.

    ``fit_id`` identifies saved copies that come from the same fit.
    """

    statistics: Statistics
    levels: Statistics
    fit_id: str

    @classmethod
    def fit(cls, rows: DataFrame, scopes: Scopes = FULL_FIT) -> Preprocessor:
        spark = rows.sparkSession

        def fit_from_aggregates() -> tuple[Statistics, Statistics]:
            aggregates = GroupedAggregates.of(
                rows, [*LEVEL_GROUPINGS, "outlet_years", ("x5_x11", "inner_fold")]
            )
            feature_stats = fit_concurrently(
                spark,
                partial(fit_quartiles, aggregates, MEDIAN_IMPUTED_COLUMNS, scopes),
                partial(state.fit_size_modes, aggregates, scopes),
            )
            feature_stats |= state.price_edges(feature_stats)
            levels, type_lookup = run_concurrently(
                spark,
                partial(fit_levels, aggregates, feature_stats, scopes),
                lambda: Lookup.of(
                    aggregate_level_stats(aggregates.by("x5_x11"), "x5_x11", scopes),
                    "x5_x11",
                ),
            )
            target_stats = Statistics({"x5_x11_evidence": type_lookup})
            return (
                feature_stats
                | target_stats
                | aggregate_global_stats(aggregates.totals, scopes),
                levels,
            )

        def fit_by_item_and_outlet() -> Statistics:
            labelled_df = rows.filter(is_labelled()).withColumn(
                "inner_fold", inner_fold_of("row_id")
            )
            if max(scopes) == FULL:
                # No outer fold is held out, so each item only needs one aggregate per inner fold.
                labelled_df = labelled_df.withColumn("fold", lit(0))
            target_stats_df = aggregate_level_stats(
                evidence_cells(labelled_df, "x1"), "x1", scopes
            )
            return state.fit_numeric_state(rows, scopes, by_item=target_stats_df)

        (aggregate_stats, levels), item_outlet_stats = run_concurrently(
            spark, fit_from_aggregates, fit_by_item_and_outlet
        )
        return cls(item_outlet_stats | aggregate_stats, levels, uuid4().hex)

    def prepare(
        self,
        rows: DataFrame,
        smoothings: Iterable[Smoothing],
        scope: Column | None = None,
        keep: Sequence[str] = (),
        were_fitted: bool = False,
    ) -> DataFrame:
        """Transform pooled rows with derived columns into numeric inputs for either design matrix.

        Set ``were_fitted`` if every row, labelled or not, was seen during the fit. Singleton pairs
        can then be dropped from the pair lookup table before the join.
        """
        encodings = {
            name: encoding(key, smoothing)
            for smoothing in smoothings
            for key, name in zip(TARGET_KEYS, encoded_columns(smoothing), strict=True)
        }
        statistics = (
            state.drop_singleton_pairs(self.statistics)
            if were_fitted
            else self.statistics
        )
        joined_df = statistics.join_to(rows, scope, redundant=recomputable_columns())
        joined_df = with_row_target_stats(
            state.fill_singleton_pair_counts(joined_df) if were_fitted else joined_df
        )
        features_df = impute_numeric(state.engineer_features(joined_df)).withColumns(
            encodings
        )
        output_columns = (
            *ROW_KEY,
            "fold",
            "scope",
            "y",
            *NUMERIC_FEATURES,
            *encodings,
            *keep,
        )
        projected_df = break_codegen_stage(
            features_df.select(*output_columns, *CATEGORICAL_FEATURES)
        )
        return break_codegen_stage(
            with_level_positions(projected_df, self.levels).select(
                *output_columns, *POSITION_COLUMNS
            )
        )

    def prepare_unlabelled(self, test: DataFrame, *smoothings: Smoothing) -> DataFrame:
        return self.prepare(
            with_derived_columns(as_unlabelled(repartition_if_small(test))), smoothings
        )

    @property
    def spark(self) -> SparkSession:
        return self.levels.tables["levels"].table.sparkSession

    def n_fitting_rows(self, scope: int) -> int:
        return label_totals(self.statistics, scope)[0]

    def mean_label(self, scope: int) -> float:
        label_count, label_sum = label_totals(self.statistics, scope)
        return label_sum / label_count

    def n_levels(self, scope: int) -> int:
        return self.levels.overall["n_levels"].values[slot_of(scope)]

    def level_sizes(self, scope: int) -> list[int]:
        """Return the cardinality of each categorical column."""
        offsets = self.levels.overall["level_starts"].values[slot_of(scope)]
        return [
            end - start for start, end in pairwise([*offsets, self.n_levels(scope)])
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        run_concurrently(
            spark,
            partial(self.statistics.save, spark, f"{folder}/state"),
            partial(self.levels.save, spark, f"{folder}/levels"),
        )
        files.write_text(spark, f"{folder}/fit_id.txt", self.fit_id)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        return cls(
            Statistics.load(spark, f"{folder}/state"),
            Statistics.load(spark, f"{folder}/levels"),
            files.read_text(spark, f"{folder}/fit_id.txt"),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, preprocessed once per scope and reusable across models."""

    preprocessor: Preprocessor
    rows: DataFrame
    scopes: Scopes

    @classmethod
    def plan(
        cls,
        train: DataFrame,
        pool_with: DataFrame | None,
        smoothings: Iterable[Smoothing],
        scopes: Scopes = FULL_FIT,
        optional_folds: bool = False,
    ) -> TrainingSet:
        """Fit the preprocessor without materializing the rows, for single-pass models.

        ``pool_with`` holds unlabelled rows, used only for the pooled statistics. Holding out a fold
        that contains all rows leaves no training data; with ``optional_folds`` it is skipped.
        """
        preprocessor = Preprocessor.fit(
            with_derived_columns(pool(train, pool_with)), scopes
        )
        trainable_scopes = [
            scope for scope in scopes if preprocessor.n_fitting_rows(scope)
        ]
        if len(trainable_scopes) < len(scopes) and not (
            optional_folds and FULL in trainable_scopes
        ):
            raise ValueError(
                "too few labelled rows: a fit would have none to learn from"
            )
        labelled_df = with_derived_columns(as_labelled(repartition_if_small(train)))
        scope = explode_scopes(trainable_scopes)
        prepared_df = preprocessor.prepare(
            labelled_df, smoothings, scope, were_fitted=True
        )
        return cls(preprocessor, prepared_df.drop("split"), trainable_scopes)

    @classmethod
    def build(cls, *args, **kwargs) -> TrainingSet:
        """Like ``plan``, but materialize the rows for models that make multiple passes."""
        return cls.plan(*args, **kwargs).stored()

    def stored(self) -> TrainingSet:
        return replace(self, rows=materialize(self.rows))

    def only(self, scopes: Scopes) -> TrainingSet:
        return TrainingSet(
            self.preprocessor, self.rows.filter(col("scope").isin(*scopes)), scopes
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def fitting_rows(self) -> DataFrame:
        return self.rows.filter(is_training_row())

    @property
    def held_out_rows(self) -> DataFrame:
        return self.rows.filter(is_held_out())
