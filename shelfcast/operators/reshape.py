"""Unpivot columns into rows so that one aggregation can cover several columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def unpivot_values(
    columns: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Return a ``stack`` expression that emits one (name, value) row per entry of ``columns``."""
    stack_args = [arg for name, value in columns.items() for arg in (lit(name), value)]
    return stack(lit(len(columns)), *stack_args).alias(name_column, value_column)
