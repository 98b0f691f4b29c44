"""Cleaning, imputation and feature engineering jobs, both end to end and as individual steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from shelfcast.features import state
from shelfcast.features.preprocessor import MEDIAN_IMPUTED_COLUMNS
from shelfcast.features.rows import ENGINEERED, ROW_KEY, is_labelled, pool, read_pool
from shelfcast.features.statistics import Statistics, fit_concurrently
from shelfcast.features.summaries import fit_counts, fit_modes, fit_quartiles, median_of
from shelfcast.features.tally import GroupedAggregates
from shelfcast.functions.cleaning import first_non_null_name
from shelfcast.functions.folds import VALIDATION
from shelfcast.sources.schemas import RAW_FEATURES
from shelfcast.sources.tables import read_labelled, read_table
from shelfcast.workspace import resolve_output_folder, scratch, write_table

# Categorical features that can still be null after feature engineering.
_MODE_FILLED = ("x1_prefix", "x3", "x5", "x7", "x10", "x11")


def pooled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and unlabelled rows, without the label, as the input for pooled statistics.

    Feature columns missing from the unlabelled table become null; extra columns are ignored.
    """
    test = read_table(spark, data_dir, "test_rows", optional=RAW_FEATURES)
    return pool(read_labelled(spark, data_dir), test).select(*ROW_KEY, *RAW_FEATURES)


def clean_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's item family and normalized fat-content label."""
    return read_pool(spark, data_dir).select(*ROW_KEY, "x1_prefix", "x3")


def derive_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stateless features: cleaned visibility, outlet age, log price, interaction key."""
    return read_pool(spark, data_dir).select(
        *ROW_KEY, "x4", "outlet_years", "log_x6", "x5_x11"
    )


def impute_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weight and visibility with the item's training mean, falling back to the global mean.

    ``x2_source`` and ``x4_source`` record the source of each value.
    """
    pooled_df = read_pool(spark, data_dir)
    columns = ("x2", "x4")
    sources = {
        name: first_non_null_name({"own": name, "item": f"{name}_mean"}, "global")
        for name in columns
    }
    joined = state.fit_item_means(pooled_df.filter(is_labelled())).join_to(pooled_df)
    return joined.select(
        *ROW_KEY,
        *[state.impute_from_item_mean(name).alias(name) for name in columns],
        *[source.alias(f"{name}_source") for name, source in sources.items()],
    )


def impute_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute outlet size with the mode for the outlet type, falling back to the global mode."""
    pooled_df = read_pool(spark, data_dir)
    source = first_non_null_name({"own": "x9", "type": "x9_mode"}, "global")
    joined = state.fit_size_modes(
        GroupedAggregates.of(pooled_df, [state.SIZE_BY_TYPE])
    ).join_to(pooled_df)
    return joined.select(
        *ROW_KEY, state.filled_size().alias("x9"), source.alias("x9_source")
    )


def _count_encode(df: DataFrame, fit_df: DataFrame) -> DataFrame:
    fit_tasks = [
        partial(fit_counts, fit_df, keys) for keys in state.COUNT_FEATURE_KEYS.values()
    ]
    counts = [
        state.count_or_zero(name).alias(name) for name in state.COUNT_FEATURE_KEYS
    ]
    return (
        fit_concurrently(df.sparkSession, *fit_tasks)
        .join_to(df)
        .select(*ROW_KEY, *counts)
    )


def pooled_count_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode item, outlet and item-outlet pair using combined train and test counts."""
    pooled_df = read_pool(spark, data_dir)
    return _count_encode(pooled_df, pooled_df)


def train_only_count_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each test row's item, outlet and item-outlet pair using training counts only."""
    pooled_df = read_pool(spark, data_dir)
    return _count_encode(
        pooled_df.filter(~is_labelled()), pooled_df.filter(is_labelled())
    ).drop("split")


def visibility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide imputed visibility by the outlet mean to normalize for shelf size."""
    pooled_df = read_pool(spark, data_dir)
    joined = state.fit_visibility(pooled_df.filter(is_labelled())).join_to(pooled_df)
    return joined.select(
        *ROW_KEY,
        state.outlet_visibility().alias("outlet_mean"),
        state.visibility_ratio().alias("x4_ratio"),
    )


def visibility_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of imputed visibility from the item mean over train and test rows."""
    pooled_df = read_pool(spark, data_dir)
    joined = state.fit_item_means(pooled_df).join_to(pooled_df)
    return joined.select(
        *ROW_KEY,
        state.pooled_visibility().alias("pooled_mean"),
        state.visibility_deviation().alias("x4_dev_x1"),
    )


def price_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin prices into Q1 to Q4 using the exact quartiles of the training prices.

    Prices that are missing, or above or below the training range, are assigned to Q1.
    """
    pooled_df = read_pool(spark, data_dir)
    joined = state.fit_price_edges(GroupedAggregates.of(pooled_df, ["x6"])).join_to(
        pooled_df
    )
    return joined.select(*ROW_KEY, "x6", state.price_bin().alias("x6_bin"))


def impute_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute price, log price and outlet age with their exact training medians."""
    pooled_df = read_pool(spark, data_dir)
    joined = fit_quartiles(
        GroupedAggregates.of(pooled_df, MEDIAN_IMPUTED_COLUMNS), MEDIAN_IMPUTED_COLUMNS
    ).join_to(pooled_df)
    imputed_flags = [
        (isnull(c) & median_of(c).isNotNull()).cast("int")
        for c in MEDIAN_IMPUTED_COLUMNS
    ]
    return joined.select(
        *ROW_KEY,
        *[
            coalesce(name, median_of(name)).alias(name)
            for name in MEDIAN_IMPUTED_COLUMNS
        ],
        sum(imputed_flags).alias("n_filled"),
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical features left null by feature engineering with their training mode."""
    pooled_df = read_pool(spark, data_dir)
    joined = fit_modes(
        GroupedAggregates.of(pooled_df, _MODE_FILLED), _MODE_FILLED
    ).join_to(pooled_df)
    imputed_columns = [
        coalesce(name, f"global_{name}_mode").alias(name) for name in _MODE_FILLED
    ]
    return joined.select(*ROW_KEY, *imputed_columns)


def feature_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save all feature statistics, then reload and list them.

    Load the ``feature_state`` folder with ``Statistics.load`` to transform other rows.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/feature_state"
    with scratch(spark):
        state.fit_feature_state(read_pool(spark, data_dir)).save(spark, folder)
    return state.list_state(spark, Statistics.load(spark, folder)).drop("scope")


def engineered_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 20 model features for train and test rows and write them partitioned by split."""
    pooled_df = read_pool(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/engineered_features"
    with scratch(spark):
        engineered = state.engineer_features(
            state.fit_feature_state(pooled_df).join_to(pooled_df)
        )
        return write_table(engineered.select(*ROW_KEY, *ENGINEERED), path, ["split"])


def fold_feature_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the feature statistics for each held-out fold, excluding that fold's rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/fold_feature_state"
    with scratch(spark):
        fitted_state = state.fit_feature_state(read_pool(spark, data_dir), VALIDATION)
        state_df = state.list_state(spark, fitted_state, VALIDATION)
        return write_table(
            state_df.withColumnRenamed("scope", "outer_fold"), path, ["outer_fold"]
        )


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled row's validation features from statistics fitted without its fold."""
    pooled_df = read_pool(spark, data_dir)
    fitted_state = state.fit_feature_state(pooled_df, VALIDATION)
    joined = fitted_state.join_to(pooled_df.filter(is_labelled()), scope=col("fold"))
    return state.engineer_features(joined).select("row_id", "fold", *ENGINEERED)
