"""Feature state: the label-independent statistics used by the twenty engineered features.

All fits take pooled (labelled and unlabelled) rows with their derived columns. Imputation means,
modes and price bin edges are fitted on labelled rows only. Counts and pooled visibility also use
unlabelled rows, which improves the estimates for rare items without leaking labels.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfcast.features.rows import is_labelled
from shelfcast.features.statistics import GlobalStatistic, Statistics, fit_concurrently
from shelfcast.features.summaries import (
    MeanSpec,
    fit_counts,
    fit_means,
    fit_quartiles,
    mode_by_scope,
    row_counts,
)
from shelfcast.features.tally import GroupedAggregates
from shelfcast.functions.binning import quartile_bin
from shelfcast.functions.cleaning import ratio_or_one
from shelfcast.functions.folds import FULL, FULL_FIT, Scopes, slot_of, slots
from shelfcast.functions.literals import nested_literal
from shelfcast.operators.lookup import Lookup, attach, table_bytes
from shelfcast.settings import DEFAULT_OUTLET_SIZE
from shelfcast.sources.schemas import DOUBLE, INT, TEXT, schema
from shelfcast.workspace import materialize_with_metrics, create_local_dataframe

COUNT_FEATURE_KEYS = {
    "x1_count": ("x1",),
    "x7_count": ("x7",),
    "x1_x7_count": ("x1", "x7"),
}
SIZE_BY_TYPE = ("x11", "x9")

# Padding for the outer price bin edges, so that the minimum and maximum fall inside the bins.
_EDGE_MARGIN = 0.000001

_STATE_TABLE_SCHEMA = schema(
    scope=INT, statistic=TEXT, key1=TEXT, key2=TEXT, num_value=DOUBLE, text_value=TEXT
)


def fit_item_means(
    rows: DataFrame, scopes: Scopes = FULL_FIT, by_item: DataFrame | None = None
) -> Statistics:
    """Fit per-item and global means of weight and visibility, plus pooled row counts per item."""
    mean_specs = [
        MeanSpec("x2_mean", "global_x2_mean", "IF(fold IS NULL, NULL, x2)"),
        MeanSpec("x4_mean", "global_x4_mean", "IF(fold IS NULL, NULL, x4)"),
        MeanSpec("pooled_x4_mean", "global_pooled_x4_mean", "x4"),
    ]
    return fit_means(rows, "items", "x1", mean_specs, scopes, beside=by_item)


def fit_visibility(
    rows: DataFrame, scopes: Scopes = FULL_FIT, by_item: DataFrame | None = None
) -> Statistics:
    """Fit the item means, then the mean imputed visibility and pooled row count per outlet."""
    item_stats = fit_item_means(rows, scopes, by_item)

    # Only the few labelled rows with null visibility need the join to the large item table.
    projected_df = rows.select("split", "row_id", "fold", "x1", "x7", "x4")
    needs_imputation = is_labelled() & col("x4").isNull()
    enriched_df = (
        attach(projected_df.filter(needs_imputation), [item_stats.tables["items"]])
        .unionByName(projected_df.filter(~needs_imputation), allowMissingColumns=True)
        .withColumn(
            "fallback",
            nested_literal(
                item_stats.overall["global_x4_mean"].values, "array<double>"
            ),
        )
    )
    imputed_sql = (
        "IF(fold IS NULL, NULL, coalesce(x4, x4_mean[{slot}], fallback[{slot}]))"
    )
    mean_spec = MeanSpec("outlet_x4_mean", "global_filled_x4_mean", imputed_sql)
    return item_stats | fit_means(enriched_df, "outlets", "x7", [mean_spec], scopes)


def fit_size_modes(tally: GroupedAggregates, scopes: Scopes = FULL_FIT) -> Statistics:
    """Fit the most frequent outlet size, per outlet type and globally."""
    modes_df = (
        tally.by("x9")
        .filter("x9 IS NOT NULL")
        .selectExpr("*", "explode(array(false, true)) AS overall")
        .groupBy(
            "overall", expr("IF(overall, NULL, x11) AS x11"), col("x9").alias("level")
        )
        .agg(row_counts(scopes, "n").alias("counts"))
        .groupBy("overall", "x11")
        .agg(mode_by_scope(scopes).alias("x9_mode"))
    )
    materialized_df, (size_bytes, observed_modes) = materialize_with_metrics(
        modes_df, table_bytes(modes_df), expr("max(IF(overall, x9_mode, NULL))")
    )
    observed_modes = observed_modes or [None] * len(slots(scopes))
    global_modes = [
        DEFAULT_OUTLET_SIZE if mode is None else mode for mode in observed_modes
    ]
    type_lookup = Lookup(
        materialized_df.dropna(subset="x11").drop("overall"), ("x11",), size_bytes
    )
    return Statistics(
        {"outlet_types": type_lookup},
        {"global_x9_mode": GlobalStatistic(global_modes, "string")},
    )


def price_edges(quartile_stats: Statistics) -> Statistics:
    """Derive the five price bin edges from the fitted price quartiles."""
    quartiles = quartile_stats.overall["x6_quartiles"].values
    edges = [
        q and [q[0] - _EDGE_MARGIN, *q[1:-1], q[-1] + _EDGE_MARGIN] for q in quartiles
    ]
    return Statistics(overall={"price_edge": GlobalStatistic(edges, "array<double>")})


def fit_price_edges(tally: GroupedAggregates, scopes: Scopes = FULL_FIT) -> Statistics:
    return price_edges(fit_quartiles(tally, ["x6"], scopes))


def fit_numeric_state(
    rows: DataFrame, scopes: Scopes = FULL_FIT, by_item: DataFrame | None = None
) -> Statistics:
    """Fit the state for ``numeric_features``. ``by_item`` adds statistics to the item table."""
    return fit_concurrently(
        rows.sparkSession,
        partial(fit_counts, rows, COUNT_FEATURE_KEYS["x1_x7_count"], scopes),
        partial(fit_visibility, rows, scopes, by_item),
    )


def fit_categorical_state(
    tally: GroupedAggregates, scopes: Scopes = FULL_FIT
) -> Statistics:
    """Fit the state for ``categorical_features`` from aggregates by price and by ``SIZE_BY_TYPE``."""
    return fit_concurrently(
        tally.cells.sparkSession,
        partial(fit_size_modes, tally, scopes),
        partial(fit_price_edges, tally, scopes),
    )


def fit_feature_state(rows: DataFrame, scopes: Scopes = FULL_FIT) -> Statistics:
    return fit_concurrently(
        rows.sparkSession,
        partial(fit_numeric_state, rows, scopes),
        lambda: fit_categorical_state(
            GroupedAggregates.of(rows, ["x6", SIZE_BY_TYPE]), scopes
        ),
    )


def drop_singleton_pairs(state: Statistics) -> Statistics:
    """Prune single-row pairs from a large pair table; ``fill_singleton_pair_counts`` restores them."""
    pair_lookup = state.tables["x1_x7_count"].narrowed(
        col("x1_x7_count")[slot_of(FULL)] > 1
    )
    return state | Statistics({"x1_x7_count": pair_lookup})


def fill_singleton_pair_counts(joined_df: DataFrame) -> DataFrame:
    """Fill null pair counts. In the fitted pool, an unmatched row is its pair's only row."""
    singleton_count_sql = (
        "bigint(x1 IS NOT NULL AND x7 IS NOT NULL AND fold IS DISTINCT FROM scope)"
    )
    return joined_df.withColumn(
        "x1_x7_count", coalesce("x1_x7_count", expr(singleton_count_sql))
    )


def numeric_features() -> dict[str, Column]:
    """Return the numeric features that depend on fitted statistics."""
    return {
        "x2": impute_from_item_mean("x2"),
        "x4": impute_from_item_mean("x4"),
        "x4_ratio": visibility_ratio(),
        "x4_dev_x1": visibility_deviation(),
        **{name: count_or_zero(name).cast("double") for name in COUNT_FEATURE_KEYS},
    }


def categorical_features() -> dict[str, Column]:
    """Return the categorical features that depend on fitted statistics."""
    return {"x6_bin": price_bin(), "x9": filled_size()}


def engineer_features(joined_df: DataFrame) -> DataFrame:
    """Compute the rest of the twenty features for rows already joined to the feature state."""
    return joined_df.withColumns(numeric_features() | categorical_features())


def impute_from_item_mean(column: str) -> Column:
    return coalesce(column, f"{column}_mean", f"global_{column}_mean")


def filled_size() -> Column:
    return coalesce("x9", "x9_mode", "global_x9_mode")


def outlet_visibility() -> Column:
    return coalesce("outlet_x4_mean", "global_filled_x4_mean")


def pooled_visibility() -> Column:
    return coalesce("pooled_x4_mean", "global_pooled_x4_mean")


def visibility_ratio() -> Column:
    return ratio_or_one(impute_from_item_mean("x4"), outlet_visibility())


def visibility_deviation() -> Column:
    return impute_from_item_mean("x4") - pooled_visibility()


def price_bin() -> Column:
    return quartile_bin(col("x6"), col("price_edge"))


def count_or_zero(column: str) -> Column:
    return coalesce(column, lit(0))


def list_state(
    spark: SparkSession, state: Statistics, scopes: Scopes = FULL_FIT
) -> DataFrame:
    """Return the state in long format: one row per scope, statistic and key that has a value."""
    state_dfs = [
        create_local_dataframe(spark, _overall_rows(state, scopes), _STATE_TABLE_SCHEMA)
    ]
    for lookup in state.tables.values():
        key1, key2 = (*lookup.keys, "''")[:2]
        for name in lookup.values:
            is_text = lookup.table.schema[name].dataType.elementType == TEXT
            state_dfs.append(
                lookup.table.selectExpr(
                    *lookup.keys, f"posexplode({name}) AS (slot, value)"
                )
                .filter(
                    "value > 0" if name in COUNT_FEATURE_KEYS else "value IS NOT NULL"
                )
                .selectExpr(
                    f"slot + ({FULL}) AS scope",
                    f"'{name}' AS statistic",
                    f"{key1} AS key1",
                    f"{key2} AS key2",
                    f"double({'NULL' if is_text else 'value'}) AS num_value",
                    f"string({'value' if is_text else 'NULL'}) AS text_value",
                )
            )
    return reduce(DataFrame.unionByName, state_dfs).filter(col("scope").isin(*scopes))


def _overall_rows(state: Statistics, scopes: Scopes) -> list[tuple]:
    rows = []
    for name, statistic in state.overall.items():
        for scope in scopes:
            value = statistic.values[slot_of(scope)]
            if isinstance(value, list):
                rows += [
                    (scope, name, str(i), "", element, None)
                    for i, element in enumerate(value)
                ]
            elif isinstance(value, str):
                rows.append((scope, name, "", "", None, value))
            elif value is not None:
                rows.append((scope, name, "", "", value, None))
    return rows
