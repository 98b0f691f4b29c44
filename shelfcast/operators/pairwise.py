"""Pairwise comparison of named series, using the rows where both values are non-null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def compare_series(df: DataFrame, with_itself: bool = False) -> DataFrame:
    """Return ``n``, Pearson ``correlation`` and ``mean_abs_difference`` per pair ``a``, ``b``.

    Each input row has ``entries``, an array of (``name``, ``value``) structs in a consistent name
    order. Pairs are generated and partially aggregated in the same task, so any number of series
    takes one scan and only partial aggregates are shuffled. The correlation is null if either
    series is constant.
    """
    right_entries = f"slice(entries, at + {1 if with_itself else 2}, size(entries))"
    pairs_df = (
        df.selectExpr("entries", "posexplode(entries) AS (at, ours)")
        .selectExpr("ours", f"explode({right_entries}) AS theirs")
        .selectExpr(
            "ours.name AS a",
            "theirs.name AS b",
            "IF(theirs.value IS NULL, NULL, ours.value) AS x",
            "IF(ours.value IS NULL, NULL, theirs.value) AS y",
        )
    )
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    correlation = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return pairs_df.groupBy("a", "b").agg(
        expr("count(x) AS n"),
        expr(f"IF({has_variance}, IF(a = b, 1D, {correlation}), NULL) AS correlation"),
        expr("avg(abs(x - y)) AS mean_abs_difference"),
    )
