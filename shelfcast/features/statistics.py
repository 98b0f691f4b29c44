"""A collection of fitted statistics that can be joined to a DataFrame, saved and loaded."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfcast.functions.folds import FULL, at_scope
from shelfcast.functions.literals import nested_literal
from shelfcast.operators.layout import break_codegen_stage
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.sources import files
from shelfcast.workspace import run_concurrently, write_table

_MANIFEST_FILE = "statistics.json"


class GlobalStatistic(NamedTuple):
    """A statistic with no grouping key: one value per scope, of the given SQL type."""

    values: list
    data_type: str


@dataclass(frozen=True)
class Statistics:
    """Distributed lookup tables, plus a small number of global statistics held on the driver.

    Every value column and global statistic has one slot per scope. Instances can be merged with
    ``|``, so a job only needs to fit the statistics it uses.
    """

    tables: dict[str, Lookup] = field(default_factory=dict)
    overall: dict[str, GlobalStatistic] = field(default_factory=dict)

    def __or__(self, other: Statistics) -> Statistics:
        return Statistics(self.tables | other.tables, self.overall | other.overall)

    def overall_column(self, name: str) -> Column:
        """Return the value of a global statistic for the row's ``scope``."""
        values, data_type = self.overall[name]
        return at_scope(nested_literal(values, f"array<{data_type}>"))

    def join_to(
        self,
        rows: DataFrame,
        scope: Column | None = None,
        identity: str = "row_id",
        redundant: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Add a ``scope`` column and one column per statistic with its value for that scope.

        ``scope`` may explode a row into several scopes. It is applied after the joins, so each
        row is shuffled once regardless of the number of scopes.
        """
        lookup_cols = {
            name: at_scope(name)
            for lookup in self.tables.values()
            for name in lookup.values
        }
        lookups = [
            _drop_validation_slots(lookup) if scope is None else lookup
            for lookup in self.tables.values()
        ]
        return (
            break_codegen_stage(attach(rows, lookups, identity, redundant))
            .withColumn("scope", lit(FULL) if scope is None else scope)
            .withColumns(
                lookup_cols | {name: self.overall_column(name) for name in self.overall}
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the statistics for the ``FULL`` scope, omitting the validation fold slots."""

        def write_lookup(name: str, lookup: Lookup) -> dict:
            full_fit_df = _drop_validation_slots(lookup).table
            write_table(full_fit_df, f"{folder}/{name}")
            return {
                "keys": lookup.keys,
                "size_bytes": lookup.size_bytes,
                "schema": full_fit_df.schema.jsonValue(),
            }

        files.write_text(spark, f"{folder}/{_MANIFEST_FILE}", "")
        table_metadata = run_concurrently(
            spark, *[partial(write_lookup, *entry) for entry in self.tables.items()]
        )
        global_stats = {
            name: (values[:1], data_type)
            for name, (values, data_type) in self.overall.items()
        }
        manifest = {
            "tables": dict(zip(self.tables, table_metadata)),
            "overall": global_stats,
        }
        files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return files.read_marker(spark, f"{folder}/{_MANIFEST_FILE}") is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Statistics:
        manifest = files.read_marker(spark, f"{folder}/{_MANIFEST_FILE}")
        if manifest is None:
            raise FileNotFoundError(f"no completely saved statistics in {folder}")
        tables = {
            name: Lookup(
                spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
                    f"{folder}/{name}"
                ),
                tuple(entry["keys"]),
                entry["size_bytes"],
            )
            for name, entry in manifest["tables"].items()
        }
        return cls(
            tables,
            {
                name: GlobalStatistic(*entry)
                for name, entry in manifest["overall"].items()
            },
        )


def _drop_validation_slots(lookup: Lookup) -> Lookup:
    """Return the lookup with only the ``FULL`` slot of each value column."""
    full_fit_cols = {name: F.slice(name, 1, 1) for name in lookup.values}
    return replace(lookup, table=lookup.table.withColumns(full_fit_cols))


def fit_concurrently(
    spark: SparkSession, *fits: Callable[[], Statistics]
) -> Statistics:
    """Run independent fits concurrently and merge their results."""
    merged_stats = Statistics()
    for stats in run_concurrently(spark, *fits):
        merged_stats |= stats
    return merged_stats
