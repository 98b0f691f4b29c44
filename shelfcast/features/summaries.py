"""Counts, modes and exact quantiles of arbitrary columns, fitted for several scopes at once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.features.statistics import GlobalStatistic, Statistics
from shelfcast.features.tally import GroupedAggregates
from shelfcast.functions.folds import FULL_FIT, Scopes, inside, slots
from shelfcast.functions.literals import sql_array
from shelfcast.operators.lookup import Lookup, table_bytes
from shelfcast.operators.quantiles import QUARTILES, exact_quantiles
from shelfcast.operators.reshape import unpivot_values
from shelfcast.workspace import materialize_with_metrics


def row_counts(scopes: Scopes, weight: str = "1L") -> Column:
    """Count the rows in each scope, weighted by the SQL expression ``weight``."""
    return expr(
        sql_array(f"sum(IF({inside(scope)}, {weight}, 0L))" for scope in slots(scopes))
    )


def fit_counts(
    rows: DataFrame, keys: Sequence[str], scopes: Scopes = FULL_FIT
) -> Statistics:
    """Count rows per key as ``<keys>_count``, excluding rows with a null in any key column."""
    name = "_".join([*keys, "count"])
    counts_df = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(row_counts(scopes).alias(name))
    )
    return Statistics({name: Lookup.of(counts_df, *keys, repetitive=True)})


class MeanSpec(NamedTuple):
    """Names of a per-key and a global mean, and the SQL to average, which may use ``{slot}``."""

    by_key: str
    overall: str
    value: str


def fit_means(
    rows: DataFrame,
    table_name: str,
    key: str,
    mean_specs: Sequence[MeanSpec],
    scopes: Scopes = FULL_FIT,
    beside: DataFrame | None = None,
) -> Statistics:
    """Fit per-key means and row counts, and global means (including null keys), in one scan.

    ``beside`` holds extra statistics on the same key. They are stored in the same lookup table
    to avoid separate joins downstream.
    """
    key_aggs = [row_counts(scopes).alias(f"{key}_count")]
    weight_aggs = []
    global_exprs = []
    for name, _, value_sql in mean_specs:
        agg_clauses = [
            f"({value_sql.format(slot=slot)}) FILTER (WHERE {inside(scope)})"
            for slot, scope in enumerate(slots(scopes))
        ]
        key_aggs.append(
            expr(sql_array(f"avg{clause}" for clause in agg_clauses)).alias(name)
        )
        weight_aggs.append(
            expr(sql_array(f"count{clause}" for clause in agg_clauses)).alias(
                f"{name}_n"
            )
        )
        global_exprs.append(
            sql_array(
                f"try_divide(sum({name}[{slot}] * {name}_n[{slot}]), sum({name}_n[{slot}]))"
                for slot in range(len(agg_clauses))
            )
        )
    grouped_df = rows.groupBy(key).agg(*key_aggs, *weight_aggs)
    lookup_cols = grouped_df.columns[: 1 + len(key_aggs)]
    null_check_cols = [key]
    if beside is not None:
        # Null keys don't match in this join, so only the null-key row from ``beside`` is retained.
        grouped_df = grouped_df.join(beside.hint("merge"), key, "full")
        lookup_cols = lookup_cols + beside.drop(key).columns
        null_check_cols = beside.columns
    materialized_df, (size_bytes, *global_means) = materialize_with_metrics(
        grouped_df,
        table_bytes(grouped_df.select(lookup_cols)),
        *map(expr, global_exprs),
        repetitive=True,
    )
    return Statistics(
        {
            table_name: Lookup(
                materialized_df.dropna("all", subset=null_check_cols).select(
                    lookup_cols
                ),
                (key,),
                size_bytes,
            )
        },
        {
            spec.overall: GlobalStatistic(global_means[i], "double")
            for i, spec in enumerate(mean_specs)
        },
    )


def level_counts(
    tally: GroupedAggregates, columns: Sequence[str], scopes: Scopes
) -> DataFrame:
    """Return one row per ``column`` and non-null ``level``, with its per-scope ``counts``."""
    return (
        tally.by(*columns)
        .select(
            "fold",
            "n",
            unpivot_values({name: col(name) for name in columns}, "column", "level"),
        )
        .filter("level IS NOT NULL")
        .groupBy("column", "level")
        .agg(row_counts(scopes, "n").alias("counts"))
    )


def mode_by_scope(scopes: Scopes, among: str = "true") -> Column:
    """Compute the mode per scope from ``level`` and ``counts``, breaking ties by smallest level."""
    mode_exprs = [
        f"min(IF({among} AND counts[{slot}] > 0, struct(-counts[{slot}], level), NULL)).level"
        for slot in range(len(slots(scopes)))
    ]
    return expr(sql_array(mode_exprs))


def fit_modes(
    tally: GroupedAggregates, columns: Sequence[str], scopes: Scopes = FULL_FIT
) -> Statistics:
    """Fit the most frequent value of each column as ``global_<column>_mode``."""
    counts_df = level_counts(tally, columns, scopes)
    modes = dict(counts_df.groupBy("column").agg(mode_by_scope(scopes)).collect())
    null_modes = [None] * len(slots(scopes))
    return Statistics(
        overall={
            f"global_{name}_mode": GlobalStatistic(
                modes.get(name, null_modes), "string"
            )
            for name in columns
        }
    )


def fit_quartiles(
    tally: GroupedAggregates, columns: Sequence[str], scopes: Scopes = FULL_FIT
) -> Statistics:
    """Fit each column's minimum, exact quartiles and maximum as the array ``<column>_quartiles``."""
    value_counts_df = level_counts(tally, columns, scopes).selectExpr(
        "column", "level AS value", "posexplode(counts) AS (slot, rows)"
    )
    quartiles_df = exact_quantiles(
        value_counts_df.filter("rows > 0"),
        ["column", "slot"],
        [0, *QUARTILES, 1],
        weight="rows",
        identity="value",
        is_small=tally.is_small,
    )
    quartiles = {
        (row.column, row.slot): row.quantiles for row in quartiles_df.collect()
    }
    slot_indices = range(len(slots(scopes)))
    return Statistics(
        overall={
            f"{name}_quartiles": GlobalStatistic(
                [quartiles.get((name, slot)) for slot in slot_indices], "array<double>"
            )
            for name in columns
        }
    )


def median_of(column: str) -> Column:
    """Return the median from the joined ``<column>_quartiles`` array."""
    return expr(f"{column}_quartiles[2]")
