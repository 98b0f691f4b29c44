"""Skew-aware left joins against lookup tables of any size.

A lookup table's size is estimated while it is materialized. Small tables are broadcast. Larger
ones use a salted shuffle join: the rows of a skewed key are spread over as many salt buckets as
needed, and the lookup row for that key is replicated to each bucket. Large tables with the same
leading join key, such as items and item-outlet pairs, share one shuffle of the input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfcast.functions.literals import nested_literal
from shelfcast.operators.layout import estimate_size_bytes
from shelfcast.settings import BROADCAST_BYTES, INLINE_VALUES, ROWS_PER_KEY
from shelfcast.workspace import materialize_with_metrics

# Caps the broadcast list of skewed keys. Any key past the cap holds under a millionth of the rows
# and is joined without salting, which gives the same result.
_MAX_SALTED_KEYS = 1_000_000
# Far exceeds the task count, but takes three bytes instead of eight in a compressed shuffle.
_SALT_RANGE = 2**24
_WORD_BYTES = 8
_HASH_ENTRY_BYTES = 64
_PARTITION_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per key. Key matching is null-safe."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str, repetitive: bool = False) -> Lookup:
        """Materialize ``table`` and estimate its size in bytes."""
        materialized_df, (size_bytes,) = materialize_with_metrics(
            table, table_bytes(table), repetitive=repetitive
        )
        return cls(materialized_df, keys, size_bytes)

    @property
    def values(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def renamed(self, column_mapping: dict[str, str]) -> Lookup:
        keys = tuple(column_mapping.get(key, key) for key in self.keys)
        return Lookup(
            self.table.withColumnsRenamed(column_mapping), keys, self.size_bytes
        )

    def narrowed(self, predicate: Column) -> Lookup:
        """Filter a large table to the rows a join can match, which may make it broadcastable.

        A small table is returned unchanged so that several joins can reuse one broadcast.
        """
        if self.is_small:
            return self
        filtered_df = self.table.filter(predicate)
        return Lookup(
            filtered_df, self.keys, filtered_df.agg(table_bytes(filtered_df)).first()[0]
        )


def table_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the table's in-memory size, including string data."""
    return expr(f"coalesce(sum({_fields_bytes('', table.schema)}), 0)")


def _fields_bytes(prefix: str, schema: StructType) -> str:
    size_exprs = [
        _value_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    ]
    return " + ".join([f"{2 * _WORD_BYTES}L", *size_exprs])


def _value_bytes(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _fields_bytes(f"{value_expr}.", data_type)
    if isinstance(data_type, StringType):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes("item", data_type.elementType)
        is_variable_width = "item" in element_size
        payload_size = (
            f"aggregate({value_expr}, 0L, (bytes, item) -> bytes + {element_size})"
            if is_variable_width
            else f"array_size({value_expr}) * ({element_size})"
        )
        return f"{3 * _WORD_BYTES} + coalesce({payload_size}, 0)"
    return str(_WORD_BYTES)


def attach(
    rows: DataFrame,
    lookups: Iterable[Lookup],
    identity: str = "row_id",
    redundant: dict[str, Column] | None = None,
) -> DataFrame:
    """Left join each lookup's value columns to ``rows``, with nulls for unmatched keys.

    ``identity`` names a column that distinguishes rows with the same key. Deriving the salt from
    it, rather than at random, keeps partitioning deterministic across task retries.
    ``redundant`` columns are derived from the others and are recomputed instead of shuffled.
    """
    joined_df, pending = rows, list(lookups)
    while pending:
        lookup = pending.pop(0)
        if lookup.is_small:
            joined_df = _left_join(joined_df, broadcast(lookup.table), lookup.keys)
        elif pending and _can_copartition(lookup, pending[0]):
            pruned_lookups = [
                _prune_lookup(lkp, rows) for lkp in (lookup, pending.pop(0))
            ]
            skewed_keys = _find_skewed_keys(rows, _by_first_key(lookup))
            joined_df = _copartitioned_salted_join(
                joined_df, pruned_lookups, skewed_keys, identity
            )
        else:
            pruned = _prune_lookup(lookup, rows)
            joined_df = _salted_join(
                joined_df, pruned, _find_skewed_keys(rows, lookup), identity
            )
        if redundant and not lookup.is_small:
            joined_df = joined_df.withColumns(redundant)
    return joined_df


def with_values_by_index(
    rows: DataFrame,
    values: np.ndarray,
    indices: Mapping[str, str],
    identity: str = "row_id",
) -> DataFrame:
    """Add one column per entry of ``indices``, using its SQL expression to index into ``values``.

    Small arrays are inlined in the query plan. Larger ones are joined as a lookup table.
    """
    if len(values) <= INLINE_VALUES.of(rows.sparkSession):
        value_columns = {
            name: expr(f"_values[{index}]") for name, index in indices.items()
        }
        inlined_df = rows.withColumn(
            "_values", nested_literal(values.tolist(), "array<double>")
        )
        return inlined_df.withColumns(value_columns).drop("_values")
    arrow_table = pa.table({"place": np.arange(len(values)), "value": values})
    lookup = Lookup.of(rows.sparkSession.createDataFrame(arrow_table), "place")
    keys = {
        f"_{name}_place": expr(index).cast("long") for name, index in indices.items()
    }
    lookups = [
        lookup.renamed({"place": key, "value": name})
        for key, name in zip(keys, indices)
    ]
    return attach(rows.withColumns(keys), lookups, identity).drop(*keys)


def _left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *extra_conditions: str
) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in keys}
    key_conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    condition = expr(" AND ".join([*extra_conditions, *key_conditions]))
    return rows.join(table.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _key_hash(lookup: Lookup) -> Column:
    schema = lookup.table.schema
    return xxhash64(*[col(key).cast(schema[key].dataType) for key in lookup.keys])


def _prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    """Prune the lookup with a broadcast semi join if ``rows`` is small, e.g. a micro-batch."""
    threshold = BROADCAST_BYTES.of(rows.sparkSession)
    if (
        estimate_size_bytes(rows) > threshold
        or rows.count() * _HASH_ENTRY_BYTES > threshold
    ):
        return lookup
    key_hashes = broadcast(rows.select(_key_hash(lookup).alias("_hash")).distinct())
    pruned_df = lookup.table.join(
        key_hashes, _key_hash(lookup) == col("_hash"), "left_semi"
    )
    return replace(lookup, table=pruned_df)


def _find_skewed_keys(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the hash and salt bucket count of each key with too many rows for one task."""
    n_buckets = ceil(count("*") / ROWS_PER_KEY.of(rows.sparkSession))
    return (
        rows.groupBy(_key_hash(lookup).alias("_hash"))
        .agg(n_buckets.alias("_tasks"))
        .filter(col("_tasks") > 1)
        .orderBy(desc("_tasks"), "_hash")
        .limit(_MAX_SALTED_KEYS)
    )


def _add_salt(
    df: DataFrame, lookup: Lookup, skewed_keys: DataFrame, identity: str = ""
) -> DataFrame:
    """Salt rows by hashing ``identity``, or replicate them to every salt bucket if it is empty."""
    n_buckets = coalesce("_tasks", lit(1))
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    salt = pmod(xxhash64(identity), n_buckets) if identity else all_salts
    joined_df = df.join(
        broadcast(skewed_keys), _key_hash(lookup) == col("_hash"), "left"
    )
    return joined_df.withColumn("_salt", salt).drop("_hash", "_tasks")


def _salted_join(
    rows: DataFrame, lookup: Lookup, skewed_keys: DataFrame, identity: str
) -> DataFrame:
    left = _add_salt(rows, lookup, skewed_keys, identity)
    right = _add_salt(lookup.table, lookup, skewed_keys)
    joined_df = _left_join(
        left, right.hint(_choose_join_strategy(lookup)), [*lookup.keys, "_salt"]
    )
    return joined_df.drop("_salt")


def _by_first_key(lookup: Lookup) -> Lookup:
    return replace(lookup, keys=lookup.keys[:1])


def _can_copartition(*lookups: Lookup) -> bool:
    """Check that all lookups are large, share the same first key, and are not skewed on it."""
    first_keys = {
        (lkp.keys[0], lkp.table.schema[lkp.keys[0]].dataType) for lkp in lookups
    }
    if len(first_keys) > 1 or any(lkp.is_small for lkp in lookups):
        return False
    multi_key_lookups = [lkp for lkp in lookups if len(lkp.keys) > 1]
    return all(
        _find_skewed_keys(lkp.table, _by_first_key(lkp)).isEmpty()
        for lkp in multi_key_lookups
    )


def _copartitioned_salted_join(
    rows: DataFrame, lookups: Sequence[Lookup], skewed_keys: DataFrame, identity: str
) -> DataFrame:
    """Co-partition all inputs by the first key and salt, then join each lookup on its full key.

    Spark must be configured to accept partitioning on a subset of the join keys. If the session
    explicitly requires all keys, that setting is respected at the cost of extra shuffles.
    """
    spark = rows.sparkSession
    prefix_lookup = _by_first_key(lookups[0])
    if spark.conf.get(_PARTITION_BY_ALL_KEYS, None) is None:
        spark.conf.set(_PARTITION_BY_ALL_KEYS, "false")

    def repartition_salted(df: DataFrame, partition_column: str) -> DataFrame:
        partition_key = pmod(xxhash64(_key_hash(prefix_lookup), "_salt"), _SALT_RANGE)
        return (
            df.withColumn(partition_column, partition_key)
            .drop("_salt")
            .repartition(partition_column)
        )

    joined_df = repartition_salted(
        _add_salt(rows, prefix_lookup, skewed_keys, identity), "_route"
    )
    for lookup in lookups:
        table = repartition_salted(
            _add_salt(lookup.table, prefix_lookup, skewed_keys), "_their_route"
        )
        partition_condition = "_route = _their_route"
        joined_df = _left_join(
            joined_df,
            table.hint(_choose_join_strategy(lookup)),
            lookup.keys,
            partition_condition,
        )
        joined_df = joined_df.drop("_their_route")
    return joined_df.drop("_route")


def _choose_join_strategy(lookup: Lookup) -> str:
    """Choose a shuffle hash join to avoid a sort if lookup partitions are small, else sort-merge."""
    spark = lookup.table.sparkSession
    bytes_per_partition = lookup.size_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash" if bytes_per_partition <= BROADCAST_BYTES.of(spark) else "merge"
    )
