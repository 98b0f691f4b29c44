"""A common schema for labelled and unlabelled rows, and their stateless derived features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.functions import cleaning
from shelfcast.functions.folds import fold_of
from shelfcast.sources.schemas import RAW_FEATURES
from shelfcast.sources.tables import read_inputs, read_labelled

TRAIN = "train"
TEST = "test"
ROW_KEY = ("split", "row_id")

NUMERIC_FEATURES = (
    "x2",
    "x4",
    "x6",
    "outlet_years",
    "x4_ratio",
    "x1_count",
    "x7_count",
    "x1_x7_count",
    "log_x6",
    "x4_dev_x1",
)
CATEGORICAL_FEATURES = ("x1_prefix", "x3", "x5", "x6_bin", "x7", "x9", "x10", "x11")
TARGET_KEYS = ("x1", "x5_x11")
ENGINEERED = NUMERIC_FEATURES + CATEGORICAL_FEATURES + TARGET_KEYS


def is_labelled() -> Column:
    return col("split") == TRAIN


def as_labelled(train_df: DataFrame) -> DataFrame:
    """Project labelled rows to the common schema. If absent, ``fold`` defaults to row_id mod 5."""
    fold = col("fold") if "fold" in train_df.columns else fold_of("row_id")
    split = lit(TRAIN).alias("split")
    return train_df.select(split, "row_id", *RAW_FEATURES, "y", fold.alias("fold"))


def as_unlabelled(test_df: DataFrame) -> DataFrame:
    return test_df.selectExpr(
        f"'{TEST}' AS split",
        "row_id",
        *RAW_FEATURES,
        "double(NULL) AS y",
        "int(NULL) AS fold",
    )


def pool(train_df: DataFrame, test_df: DataFrame | None = None) -> DataFrame:
    """Union labelled and unlabelled rows. ``split`` and ``row_id`` form the composite key."""
    labelled_df = as_labelled(train_df)
    return (
        labelled_df
        if test_df is None
        else labelled_df.unionByName(as_unlabelled(test_df))
    )


def recomputable_columns() -> dict[str, Column]:
    """Return the derived columns whose inputs ``with_derived_columns`` leaves unchanged."""
    return {
        "x1_prefix": cleaning.item_family(col("x1")),
        "log_x6": cleaning.log_price(col("x6")),
        "x5_x11": cleaning.interaction_key(col("x5"), col("x11")),
    }


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Clean the fat label and visibility; add item family, outlet age, log price and type key."""
    derived_columns = recomputable_columns()
    item_family = derived_columns.pop("x1_prefix")
    return df.withColumns(
        {
            "x1_prefix": item_family,
            "x3": cleaning.clean_fat_label(col("x3"), item_family),
            "x4": cleaning.zero_as_missing(col("x4")),
            "outlet_years": cleaning.outlet_age(col("x8")).cast("double"),
            **derived_columns,
        }
    )


def read_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both input tables, then add the derived columns."""
    return with_derived_columns(pool(*read_inputs(spark, data_dir)))


def read_labelled_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the labelled table, with the same schema as ``read_pool``."""
    return with_derived_columns(pool(read_labelled(spark, data_dir)))
