"""Index the levels of the categorical features for one-hot and ordinal encoding.

All levels share one index, ordered by column and then by code point. The index is a level's
one-hot position; subtracting its column's start offset gives the ordinal code.
Levels are stored in a distributed table, so column cardinality is not limited.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    substr,
    substring,
    when,
)

from shelfcast.features.rows import CATEGORICAL_FEATURES
from shelfcast.features.state import SIZE_BY_TYPE, categorical_features
from shelfcast.features.statistics import GlobalStatistic, Statistics
from shelfcast.features.summaries import level_counts, mode_by_scope
from shelfcast.features.tally import GroupedAggregates
from shelfcast.functions.folds import (
    FULL_FIT,
    Scopes,
    at_scope,
    explode_scopes,
    is_training_row,
    slots,
)
from shelfcast.functions.literals import nested_literal, sql_array
from shelfcast.operators.lookup import Lookup, attach, table_bytes
from shelfcast.operators.ranking import exclusive_prefix_sum, with_prefix_sums
from shelfcast.operators.reshape import unpivot_values
from shelfcast.settings import INLINE_VALUES
from shelfcast.workspace import materialize, materialize_with_metrics

POSITION_COLUMNS = tuple(f"{column}_position" for column in CATEGORICAL_FEATURES)

_STATELESS_COLUMNS = ("x1_prefix", "x3", "x5", "x7", "x10", "x11")
# Grouping sets needed to derive all levels: item category, outlet and price. Each grouping set
# adds a copy of every row, so columns that describe the same entity share one.
LEVEL_GROUPINGS = (
    ("x1_prefix", "x3", "x5"),
    ("x7", "x10", *SIZE_BY_TYPE),
    ("x6", "log_x6"),
)

# A level's join key is its column tag followed by its value, so that keys sort in index order
# and all columns can reuse one broadcast of the lookup table.
_COLUMN_TAGS = {column: str(index) for index, column in enumerate(CATEGORICAL_FEATURES)}
# Up to this many levels, a linear search of an array literal is faster than a join.
_MAX_INLINE_LEVELS = 48


def fit_levels(
    tally: GroupedAggregates, state: Statistics, scopes: Scopes = FULL_FIT
) -> Statistics:
    """Fit the level index and mode of each categorical column.

    ``state`` holds the size modes and price bin edges, which two of the columns depend on.
    """
    counts_df = tally.gathered(_count_levels(tally, state, scopes))
    indexed_df = _index_levels(counts_df, len(slots(scopes)), tally.is_small)
    modes = [
        mode_by_scope(scopes, among=f"column = '{name}'")
        for name in CATEGORICAL_FEATURES
    ]
    cardinalities = sql_array(
        sql_array(
            f"count_if(column = '{name}' AND counts[{slot}] > 0)"
            for name in CATEGORICAL_FEATURES
        )
        for slot in range(len(slots(scopes)))
    )
    collect_limit = INLINE_VALUES.of(indexed_df.sparkSession) // len(slots(scopes))
    collect_levels_sql = f"collect_list(IF(array_min(position) < {collect_limit}, struct(position, level), NULL))"
    materialized_df, (size_bytes, modes, cardinalities, collected_levels) = (
        materialize_with_metrics(
            indexed_df,
            table_bytes(indexed_df.select("key", "position")),
            array(*modes),
            expr(cardinalities),
            expr(collect_levels_sql),
        )
    )
    offsets = [
        list(accumulate(scope_cardinalities, initial=0))
        for scope_cardinalities in cardinalities
    ]
    return Statistics(
        {
            "levels": Lookup(
                materialized_df.select("key", "position"), ("key",), size_bytes
            )
        },
        {
            "level_modes": GlobalStatistic(
                [list(scope_modes) for scope_modes in zip(*modes)], "array<string>"
            ),
            "level_starts": GlobalStatistic(
                [scope_offsets[:-1] for scope_offsets in offsets], "array<int>"
            ),
            "n_levels": GlobalStatistic(
                [scope_offsets[-1] for scope_offsets in offsets], "int"
            ),
            "few_levels": GlobalStatistic(
                _low_cardinality_levels(collected_levels, collect_limit, offsets),
                "array<array<string>>",
            ),
        },
    )


def _low_cardinality_levels(
    collected_levels: list[Row], collect_limit: int, offsets: list[list[int]]
) -> list:
    """Return the ordered levels per slot and column.

    An entry is None if the column has too many levels to inline or not all were collected.
    """

    def get_slot_levels(slot: int) -> list:
        level_by_position = {
            positions[slot]: level for positions, level in collected_levels
        }
        return [
            (
                [level_by_position[position] for position in range(start, end)]
                if end <= min(start + _MAX_INLINE_LEVELS, collect_limit)
                else None
            )
            for start, end in pairwise(offsets[slot])
        ]

    return [get_slot_levels(slot) for slot in range(len(offsets))]


def _count_levels(
    tally: GroupedAggregates, state: Statistics, scopes: Scopes
) -> DataFrame:
    scope_counts_sql = sql_array(
        f"sum(IF(scope = {scope}, n, 0L))" for scope in slots(scopes)
    )
    stateful_counts_df = (
        tally.gathered(
            state.join_to(tally.by("x6", "x9"), explode_scopes(scopes), identity="x6")
        )
        .filter(is_training_row())
        .select(
            "scope",
            "n",
            "by_x9",
            unpivot_values(categorical_features(), "column", "level"),
        )
        .filter("by_x9 = (column = 'x9')")
        .groupBy("column", "level")
        .agg(expr(scope_counts_sql).alias("counts"))
    )
    return level_counts(tally, _STATELESS_COLUMNS, scopes).unionByName(
        stateful_counts_df
    )


def _index_levels(counts_df: DataFrame, n_slots: int, is_small: bool) -> DataFrame:
    tag = array_position(lit(list(CATEGORICAL_FEATURES)), col("column")) - 1
    keyed_df = counts_df.withColumn("key", concat(tag.cast("string"), "level"))
    presence_flags = {
        f"position_{slot}": expr(f"int(counts[{slot}] > 0)") for slot in range(n_slots)
    }
    if is_small:
        prefix_sums = {
            name: exclusive_prefix_sum(flag, ["key"])
            for name, flag in presence_flags.items()
        }
        indexed_df = keyed_df.withColumns(prefix_sums)
    else:
        indexed_df = with_prefix_sums(keyed_df, ["key"], presence_flags)
    positions = [
        when(flag == 1, col(name).cast("int")) for name, flag in presence_flags.items()
    ]
    return indexed_df.select(*keyed_df.columns, array(*positions).alias("position"))


def _with_level_keys(features_df: DataFrame, levels: Statistics) -> DataFrame:
    """Add a ``<column>_key`` join key per column, imputing nulls with the column's mode."""
    keys = {
        f"{column}_key": expr(
            f"concat('{tag}', coalesce({column}, level_modes[{index}]))"
        )
        for index, (column, tag) in enumerate(_COLUMN_TAGS.items())
    }
    modes = levels.overall_column("level_modes")
    return (
        features_df.withColumn("level_modes", modes)
        .withColumns(keys)
        .drop("level_modes")
    )


def with_level_positions(features_df: DataFrame, levels: Statistics) -> DataFrame:
    """Add ``<column>_position`` per column; it is null for levels unseen in the row's scope."""
    inline_positions = _low_cardinality_positions(levels)
    lookups = [
        levels.tables["levels"]
        .narrowed(col("key").startswith(tag))
        .renamed({"key": f"{column}_key", "position": f"{column}_position"})
        for column, tag in _COLUMN_TAGS.items()
        if f"{column}_position" not in inline_positions
    ]
    keyed_df = _with_level_keys(features_df, levels)
    if not all(lookup.is_small for lookup in lookups):
        # Joining a large lookup scans the input twice; materialize to avoid rerunning upstream joins.
        keyed_df = materialize(keyed_df)
    joined_df = attach(keyed_df, lookups)
    return joined_df.withColumns(
        {name: at_scope(name) for name in POSITION_COLUMNS} | inline_positions
    )


def _low_cardinality_positions(levels: Statistics) -> dict[str, Column]:
    """Build join-free position expressions for columns with low cardinality in every scope."""
    if "few_levels" not in levels.overall:
        return {}
    stat_names = ("few_levels", "level_modes", "level_starts")
    column_stats = zip(
        CATEGORICAL_FEATURES,
        *[zip(*levels.overall[name].values) for name in stat_names],
    )
    return {
        f"{column}_position": _inline_position_lookup(
            column, levels_by_slot, modes, offsets
        )
        for column, levels_by_slot, modes, offsets in column_stats
        if None not in levels_by_slot
    }


def _inline_position_lookup(
    column: str, levels_by_slot: Sequence, modes: Sequence, offsets: Sequence
) -> Column:
    """Look up a level's position with one array search and one literal table.

    This keeps the generated code small enough to compile.
    """
    vocabulary = sorted(set().union(*levels_by_slot))
    position_maps = [
        {level: position for position, level in enumerate(*levels_and_offset)}
        for levels_and_offset in zip(levels_by_slot, offsets)
    ]
    # Per slot: None for unseen levels, each known level's position, then the mode's for nulls.
    position_table = [
        [None, *map(position_map.get, [*vocabulary, mode])]
        for position_map, mode in zip(position_maps, modes)
    ]
    vocabulary_index = array_position(
        nested_literal(vocabulary, "array<string>"), col(column)
    )
    table_index = coalesce(vocabulary_index.cast("int"), lit(len(vocabulary) + 1))
    return get(
        at_scope(nested_literal(position_table, "array<array<int>>")), table_index
    )


def level_codes(levels: Statistics) -> list[Column]:
    """Convert level positions to ordinal codes, aliased by feature name. Nulls become -1."""
    offsets = levels.overall_column("level_starts")
    return [
        coalesce(col(POSITION_COLUMNS[index]) - offsets[index], lit(-1)).alias(column)
        for index, column in enumerate(CATEGORICAL_FEATURES)
    ]


def list_levels(levels: Statistics) -> DataFrame:
    """List the levels fitted on all labelled rows: ``column``, ``level``, ``position``, ``code``."""
    column_index = substring("key", 1, 1).cast("int")
    position = col("position")[0]
    return (
        levels.tables["levels"]
        .table.filter(position.isNotNull())
        .select(
            lit(list(CATEGORICAL_FEATURES))[column_index].alias("column"),
            substr("key", lit(2)).alias("level"),
            position.alias("position"),
            (
                position - lit(levels.overall["level_starts"].values[0])[column_index]
            ).alias("code"),
        )
    )
