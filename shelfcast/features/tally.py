"""Single-pass aggregation of labelled rows for all statistics with low-cardinality keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr

from shelfcast.features.rows import is_labelled
from shelfcast.functions.folds import inner_fold_of
from shelfcast.functions.shrinkage import TargetStats, target_stats_aggregates
from shelfcast.settings import SORTABLE_ROWS
from shelfcast.workspace import materialize_with_metrics

Grouping = str | Sequence[str]

# Downstream, each cell expands to one row per scope (up to six) and column (up to two).
_ROWS_PER_CELL = 12


@dataclass(frozen=True)
class GroupedAggregates:
    """Partial aggregates (``cells``) with the row count ``n`` and label sums per fold and group.

    ``totals`` holds the aggregates over all labelled rows, by fold and inner fold.
    """

    cells: DataFrame
    n_cells: int
    totals: list[Row]

    @classmethod
    def of(cls, df: DataFrame, groupings: Iterable[Grouping]) -> GroupedAggregates:
        """Aggregate the labelled rows of ``df`` by each grouping set of one or more columns."""
        grouping_sets = [
            [grouping] if isinstance(grouping, str) else list(grouping)
            for grouping in groupings
        ]
        keys = sorted(
            {column for columns in grouping_sets for column in columns} - {"inner_fold"}
        )
        aggregates_df = (
            df.filter(is_labelled())
            .withColumn("inner_fold", inner_fold_of("row_id"))
            .groupingSets(
                [["fold", *columns] for columns in [*grouping_sets, ["inner_fold"]]],
                "fold",
                "inner_fold",
                *keys,
            )
            .agg(
                *target_stats_aggregates(),
                *[expr(f"grouping({key}) = 0 AS by_{key}") for key in keys],
            )
        )
        struct_sql = f"struct(fold, inner_fold, {', '.join(TargetStats._fields)})"
        totals_agg = expr(
            f"collect_list(IF({_grouped_by_any_sql(keys)}, NULL, {struct_sql}))"
        )
        materialized_df, (n_cells, totals) = materialize_with_metrics(
            aggregates_df, count("*"), totals_agg
        )
        return cls(materialized_df, n_cells, totals)

    @property
    def is_small(self) -> bool:
        return self.n_cells * _ROWS_PER_CELL <= SORTABLE_ROWS.of(
            self.cells.sparkSession
        )

    def by(self, *columns: str) -> DataFrame:
        """Select the grouping sets containing any of ``columns``. Keys outside a set are null."""
        return self.gathered(self.cells.filter(_grouped_by_any_sql(columns)))

    def gathered(self, derived_df: DataFrame) -> DataFrame:
        """Coalesce to one partition if ``is_small``, so aggregations and sorts need no shuffle."""
        return derived_df.coalesce(1) if self.is_small else derived_df


def _grouped_by_any_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f"by_{column}" for column in columns)
