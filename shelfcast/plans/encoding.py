"""Jobs for feature scaling, category indexing, target encoding and design matrix assembly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.features import design, state
from shelfcast.features.levels import (
    LEVEL_GROUPINGS,
    fit_levels,
    level_codes,
    list_levels,
    with_level_positions,
)
from shelfcast.features.preprocessor import (
    MEDIAN_IMPUTED_COLUMNS,
    Preprocessor,
    impute_numeric,
)
from shelfcast.features.rows import (
    NUMERIC_FEATURES,
    ROW_KEY,
    is_labelled,
    read_labelled_pool,
    read_pool,
)
from shelfcast.features.statistics import Statistics, fit_concurrently
from shelfcast.features.summaries import fit_quartiles
from shelfcast.features.tally import GroupedAggregates
from shelfcast.features.target_encoding import (
    encodings,
    fit_target_stats,
    list_encodings,
    with_row_target_stats,
)
from shelfcast.functions.folds import (
    FULL,
    FULL_FIT,
    VALIDATION,
    Scopes,
    explode_scopes,
    inner_fold_of,
    is_held_out,
)
from shelfcast.functions.shrinkage import AUTO, Smoothing
from shelfcast.settings import LINEAR_SMOOTHING
from shelfcast.workspace import materialize, resolve_output_folder, write_table


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ten numeric features by the labelled rows' mean and standard deviation.

    This lets regularization treat all features equally. Nulls are imputed with the median first.
    """
    df = read_pool(spark, data_dir)
    statistics = fit_concurrently(
        spark,
        partial(state.fit_numeric_state, df),
        lambda: fit_quartiles(
            GroupedAggregates.of(df, MEDIAN_IMPUTED_COLUMNS), MEDIAN_IMPUTED_COLUMNS
        ),
    )
    features_df = statistics.join_to(df).withColumns(state.numeric_features())
    imputed_df = materialize(
        impute_numeric(features_df).select(*ROW_KEY, "scope", *NUMERIC_FEATURES)
    )
    return (
        design.Scaler.fit(imputed_df.filter(is_labelled()), NUMERIC_FEATURES)
        .apply(imputed_df)
        .drop("scope")
    )


def _index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None, index_column: str
) -> tuple[DataFrame, Statistics]:
    df = read_pool(spark, data_dir)
    aggregates = GroupedAggregates.of(df, LEVEL_GROUPINGS)
    statistics = state.fit_categorical_state(aggregates)
    levels = fit_levels(aggregates, statistics)
    path = f"{resolve_output_folder(spark, output_dir)}/level_{index_column}s"
    write_table(list_levels(levels).select("column", "level", index_column), path)
    categorical_df = statistics.join_to(df).withColumns(state.categorical_features())
    return with_level_positions(categorical_df, levels), levels


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active one-hot indices of the eight categorical features and save the level table.

    Levels not seen in the labelled rows are encoded as all zeros.
    """
    indexed_df, levels = _index_categories(spark, data_dir, output_dir, "position")
    width = levels.overall_column("n_levels").alias("width")
    return indexed_df.select(
        *ROW_KEY, width, design.hot_positions().alias("hot_positions")
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the eight categorical features for the tree models and save the level table.

    Levels not seen in the labelled rows are encoded as -1.
    """
    indexed_df, levels = _index_categories(spark, data_dir, output_dir, "code")
    return indexed_df.select(*ROW_KEY, *level_codes(levels))


def _encode_test_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None, smoothing: Smoothing
) -> DataFrame:
    df = read_pool(spark, data_dir)
    target_stats = fit_target_stats(df.filter(is_labelled()), crossfit=False)
    path = f"{resolve_output_folder(spark, output_dir)}/target_encoding_{smoothing}"
    write_table(list_encodings(target_stats, smoothing), path)
    joined_df = with_row_target_stats(target_stats.join_to(df.filter(~is_labelled())))
    return joined_df.withColumns(encodings(smoothing)).select(
        "row_id", *design.ENCODED_FEATURES
    )


def target_encode_smoothed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the item and type key of the test rows with a smoothing strength of 200.

    Each level's encoding is saved along with the global mean, the fallback for unseen levels.
    """
    return _encode_test_rows(spark, data_dir, output_dir, LINEAR_SMOOTHING)


def target_encode_auto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``target_encode_smoothed``, but with shrinkage based on each level's target variance."""
    return _encode_test_rows(spark, data_dir, output_dir, AUTO)


def _encode_labelled(
    labelled_df: DataFrame, smoothing: Smoothing, scopes: Scopes
) -> DataFrame:
    """Replicate labelled rows per scope and target-encode each without using its own label."""
    joined_df = fit_target_stats(labelled_df, scopes).join_to(
        labelled_df, explode_scopes(scopes)
    )
    return with_row_target_stats(joined_df).withColumns(encodings(smoothing))


def _crossfit(spark: SparkSession, data_dir: str, smoothing: Smoothing) -> DataFrame:
    encoded_df = _encode_labelled(
        read_labelled_pool(spark, data_dir), smoothing, FULL_FIT
    )
    return encoded_df.select(
        "row_id", inner_fold_of("row_id").alias("inner_fold"), *design.ENCODED_FEATURES
    )


def crossfit_encode_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled row for the linear models using the other four inner folds."""
    return _crossfit(spark, data_dir, LINEAR_SMOOTHING)


def crossfit_encode_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit the tree models' target encodings on inner folds with variance-based shrinkage."""
    return _crossfit(spark, data_dir, AUTO)


def nested_crossfit_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target encodings of every labelled row for each of the five validation fits.

    Each fit excludes the labels of its held-out fold and cross-fits the remaining rows.
    """
    encoded_df = _encode_labelled(
        read_labelled_pool(spark, data_dir), LINEAR_SMOOTHING, VALIDATION
    )
    return encoded_df.select(
        "row_id",
        col("scope").alias("outer_fold"),
        is_held_out().alias("held_out"),
        *design.ENCODED_FEATURES,
    )


def linear_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build sparse, scaled feature vectors for the linear models and save the feature names."""
    df = read_pool(spark, data_dir)
    preprocessor = Preprocessor.fit(df)
    feature_names = design.linear_feature_names(spark, preprocessor)
    write_table(
        feature_names,
        f"{resolve_output_folder(spark, output_dir)}/linear_feature_names",
    )
    prepared_df = preprocessor.prepare(df, [LINEAR_SMOOTHING], were_fitted=True)
    prepared_df = materialize(prepared_df.drop("y"), repetitive=True)
    linear_design = design.LinearDesign.fit(
        prepared_df.filter(is_labelled()), LINEAR_SMOOTHING
    )
    scaled_df = linear_design.apply(prepared_df)
    return scaled_df.select(
        *ROW_KEY, *design.sparse_vector(preprocessor.n_levels(FULL))
    )


def tree_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the twenty unscaled features for the tree models and save the feature names."""
    df = read_pool(spark, data_dir)
    preprocessor = Preprocessor.fit(df)
    feature_names = design.tree_feature_names(spark)
    write_table(
        feature_names, f"{resolve_output_folder(spark, output_dir)}/tree_feature_names"
    )
    prepared_df = preprocessor.prepare(df, [AUTO], were_fitted=True)
    return design.with_tree_features(prepared_df, preprocessor).select(
        *ROW_KEY, "features"
    )
