"""Additive effects model: y = intercept + slope * log price + item + outlet.

Item and outlet effects have a ridge penalty. There are too many items for one machine, but each
item effect has a closed form given the other parameters. Substituting it leaves a reduced linear
system (the Schur complement) in the intercept, slope and outlet effects, solved by conjugate
gradients. Each iteration scans a table with one row per item and shuffles one sum per outlet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit

from shelfcast.models.gram import ConvergenceError
from shelfcast.operators.lookup import Lookup, attach, with_values_by_index
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources import files
from shelfcast.workspace import (
    cached,
    collect_bounded,
    materialize,
    run_concurrently,
    write_table,
)

# Coefficient order in the reduced system: intercept, slope, then the outlet effects.
_OUTLET_OFFSET = 2
_MAX_OUTLETS = 2_000_000
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class Effects:
    intercept: float
    price_slope: float
    mean_log_price: float
    items: Lookup
    outlets: Lookup

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen items and outlets get an effect of zero."""
        price_term = self.price_slope * coalesce("log_x6", lit(self.mean_log_price))
        effects = expr("coalesce(item_effect, 0) + coalesce(outlet_effect, 0)")
        joined_df = attach(df, [self.items, self.outlets])
        return joined_df.withColumn("prediction", self.intercept + price_term + effects)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        run_concurrently(
            spark,
            lambda: write_table(self.items.table, f"{model_dir}/item_effects"),
            lambda: write_table(self.outlets.table, f"{model_dir}/outlet_effects"),
        )
        scalars = {
            "intercept": self.intercept,
            "price_slope": self.price_slope,
            "mean_log_price": self.mean_log_price,
        }
        files.write_json(spark, f"{model_dir}/effects.json", scalars)


def fit_effects(labelled_df: DataFrame, penalty: float) -> Effects:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared effects.

    A null item or outlet is its own category. Missing prices are imputed with the mean log price.
    """
    mean_y, mean_z, sum_zz, sum_zy = labelled_df.selectExpr(
        "avg(y)",
        "coalesce(avg(log_x6), 0)",
        "IF(min(log_x6) < max(log_x6), var_pop(log_x6) * count(log_x6), 0)",
        "IF(min(log_x6) < max(log_x6), covar_pop(log_x6, y) * count(log_x6), 0)",
    ).collect()[0]
    if mean_y is None:
        raise ValueError("there are no labelled rows to learn from")
    z = coalesce(col("log_x6") - mean_z, lit(0.0)) if sum_zz else lit(0.0)
    item_outlet_df = materialize(
        labelled_df.groupBy("x1", "x7").agg(
            F.sum(lit(1.0)).alias("n"),
            F.sum(z).alias("z"),
            F.sum(col("y") - mean_y).alias("y"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "z", "y")]
    outlets = Lookup.of(
        with_row_number(item_outlet_df.groupBy("x7").agg(*sum_exprs), ["x7"], "outlet"),
        "x7",
    )
    outlet_sums = collect_bounded(
        outlets.table.select("outlet", "n", "z", "y"), _MAX_OUTLETS, "outlets"
    )

    # An item's terms are its design column sums. The outlet limit above bounds the array size.
    terms = expr(
        "concat(array((0 AS at, sum(n) AS amount), (1 AS at, sum(z) AS amount)), "
        f"collect_list((int(outlet + {_OUTLET_OFFSET}) AS at, n AS amount)))"
    )
    outlet_indices = Lookup(
        outlets.table.select("x7", "outlet"), outlets.keys, outlets.size_bytes
    )
    items_df = (
        attach(item_outlet_df, [outlet_indices], identity="x1")
        .groupBy("x1")
        .agg(
            terms.alias("terms"),
            F.sum("y").alias("y"),
            (F.sum("n") + penalty).alias("stiffness"),
        )
    )

    # Caching preserves the partitioning by item ID, so aggregating the terms needs no shuffle.
    with cached(items_df):
        by_outlet = np.array(sorted(outlet_sums))
        solution = _solve(items_df, by_outlet, sum_zz or 1.0, sum_zy, penalty)
        by_item = _with_load(items_df, solution).selectExpr(
            "x1", "(y - load) / stiffness item_effect"
        )
        index_exprs = {"outlet_effect": f"outlet + {_OUTLET_OFFSET}"}
        by_outlet = with_values_by_index(
            outlets.table, solution, index_exprs, identity="x7"
        )
        item_effects, outlet_effects = run_concurrently(
            labelled_df.sparkSession,
            lambda: Lookup.of(by_item, "x1"),
            lambda: Lookup.of(by_outlet.select("x7", "outlet_effect"), "x7"),
        )
    intercept, slope = solution[:_OUTLET_OFFSET].tolist()
    return Effects(
        mean_y + intercept - slope * mean_z, slope, mean_z, item_effects, outlet_effects
    )


def _with_load(items_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add ``load``, the sum of each item's fitted values excluding its item effect."""
    terms_df = items_df.select("x1", "y", "stiffness", inline("terms"))
    return (
        with_values_by_index(terms_df, coefficients, {"value": "at"}, identity="x1")
        .groupBy("x1", "y", "stiffness")
        .agg(
            expr("sum(amount * value) AS load"),
            expr("collect_list((at, amount)) AS terms"),
        )
    )


def _solve(
    items_df: DataFrame,
    outlet_sums: np.ndarray,
    sum_zz: float,
    sum_zy: float,
    penalty: float,
) -> np.ndarray:
    """Solve the reduced system, where z is the centred log price and y is the centred label."""
    _, n, z, y = outlet_sums.T
    n_coefficients = _OUTLET_OFFSET + len(n)
    dense_block = np.diag([n.sum(), sum_zz])
    cross_block = np.array([n, z])
    diagonal = n + penalty

    def compute_item_correction(df: DataFrame, column_name: str) -> np.ndarray:
        """Return the term subtracted from each equation when the item effects are eliminated."""
        terms_df = df.selectExpr(
            f"{column_name} / stiffness AS effect", "inline(terms)"
        )
        totals = terms_df.groupBy("at").agg(expr("sum(amount * effect)")).toArrow()
        return np.bincount(
            *(column.to_numpy() for column in totals.columns), n_coefficients
        )

    def matvec(coefficients: np.ndarray) -> np.ndarray:
        head, tail = np.split(coefficients, [_OUTLET_OFFSET])
        product = np.append(
            dense_block @ head + cross_block @ tail,
            head @ cross_block + diagonal * tail,
        )
        return product - compute_item_correction(
            _with_load(items_df, coefficients), "load"
        )

    def solve_without_items(rhs: np.ndarray) -> np.ndarray:
        head, tail = np.split(rhs, [_OUTLET_OFFSET])
        scaled = cross_block / diagonal
        head = np.linalg.solve(
            dense_block - scaled @ cross_block.T, head - scaled @ tail
        )
        return np.append(head, (tail - head @ cross_block) / diagonal)

    rhs = np.append([y.sum(), sum_zy], y) - compute_item_correction(items_df, "y")
    return _conjugate_gradients(matvec, solve_without_items, rhs)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = precondition(residual)
    rho = residual @ preconditioned
    for _ in range(_MAX_ITERATIONS):
        if np.abs(preconditioned).max() <= _TOLERANCE * max(
            1.0, np.abs(solution).max()
        ):
            return solution
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = precondition(residual)
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
    raise ConvergenceError(
        f"the effects were still moving after {_MAX_ITERATIONS:,} steps"
    )
