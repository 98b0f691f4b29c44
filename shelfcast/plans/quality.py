"""Data quality checks for training inputs and for predictions before submission."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from shelfcast import settings
from shelfcast.features.rows import TEST, TRAIN, is_labelled, pool
from shelfcast.functions.calibration import outside_band
from shelfcast.functions.cleaning import item_family
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.reshape import unpivot_values
from shelfcast.sources.tables import read_inputs, read_table, read_unlabelled
from shelfcast.workspace import run_concurrently


def input_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each feature or target range rule, by split.

    Nulls fail only the two missing-id rules.
    """
    train, test = read_inputs(spark, data_dir)
    min_price, max_price = train.agg(F.min("x6"), F.max("x6")).collect()[0]
    fat_labels = [
        name for names in settings.FAT_LABEL_SPELLINGS.values() for name in names
    ]
    rules = {
        "item_missing": isnull("x1"),
        "outlet_missing": isnull("x7"),
        "prefix_unknown": ~item_family(col("x1")).isin(*settings.ITEM_FAMILIES),
        "label_unlisted": ~col("x3").isin(fat_labels),
        "price_negative": col("x6") < 0,
        "price_out_of_range": ~col("x6").between(min_price, max_price),
        "year_too_late": col("x8") > settings.BASE_YEAR,
    }
    label_rules = {"target_outside_band": outside_band(col("y"))}
    return _count_rule_failures(TRAIN, train, rules | label_rules).union(
        _count_rule_failures(TEST, test, rules)
    )


def _count_rule_failures(
    split: str, df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        count("*").alias("n_rows"),
        *[count_if(violation).alias(name) for name, violation in rules.items()],
    )
    by_rule = unpivot_values({name: col(name) for name in rules}, "rule", "n_failed")
    return counts.select("n_rows", by_rule).select(
        lit(split).alias("split"), "rule", "n_rows", "n_failed"
    )


def _summarize_test_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each test key with its test row count ``n`` and whether it was ``seen`` in training."""
    return (
        df.groupBy(key)
        .agg(count_if(~is_labelled()).alias("n"), bool_or(is_labelled()).alias("seen"))
        .filter("n > 0")
    )


def item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows whose item appears in the training data, as item means require."""

    def row_count_sql(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    return (
        _summarize_test_keys(pool(*read_inputs(spark, data_dir)), "x1")
        .selectExpr(
            "coalesce(sum(n), 0) AS n_rows",
            f"{row_count_sql('x1 IS NOT NULL AND seen')} AS n_seen",
            f"{row_count_sql('x1 IS NOT NULL AND NOT seen')} AS n_unseen",
            f"{row_count_sql('x1 IS NULL')} AS n_no_item",
            "count(x1) FILTER (WHERE NOT seen) AS n_unseen_items",
        )
        .withColumn("seen_share", try_divide("n_seen", "n_rows"))
    )


def unseen_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows whose item is unseen in training; their predictions use fallbacks."""
    train, test = read_inputs(spark, data_dir)
    unseen = _summarize_test_keys(pool(train, test), "x1").filter(
        "x1 IS NOT NULL AND NOT seen"
    )
    outlets = train.select("x7").dropna().distinct()
    unseen_items, seen_outlets = run_concurrently(
        spark,
        lambda: Lookup.of(unseen.selectExpr("x1", "true AS item_unseen"), "x1"),
        lambda: Lookup.of(outlets.selectExpr("x7", "true AS outlet_seen"), "x7"),
    )
    joined = attach(attach(test, [unseen_items]).filter("item_unseen"), [seen_outlets])
    return joined.selectExpr(
        "row_id", "x1", "x7", "outlet_seen IS NOT NULL AS outlet_seen"
    )


def submission_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived model has one non-null prediction per test row and no extra ids."""
    expected = read_unlabelled(spark, data_dir).selectExpr("row_id", "true AS expected")
    is_valid = col("expected") & isnotnull("prediction")
    counts = (
        read_table(spark, data_dir, "score_archive")
        .join(expected, "row_id", "left")
        .groupBy("model")
        .agg(
            lit(expected.count()).cast("long").alias("n_expected"),
            count_if(is_valid).alias("n_usable"),
            count_if(col("expected") & isnull("prediction")).alias("n_no_value"),
            count_if(isnull("expected")).alias("n_stray"),
            count_if(is_valid & outside_band(col("prediction"))).alias(
                "n_outside_band"
            ),
        )
    )
    return counts.selectExpr(
        "model",
        "n_expected",
        "n_usable",
        "n_no_value",
        "n_expected - n_usable - n_no_value AS n_absent",
        "n_stray",
        "n_outside_band",
        "n_usable = n_expected AND n_stray = 0 AS is_complete",
    )
