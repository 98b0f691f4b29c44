"""Lasso and L1-regularised median regression.

Both reduce to weighted least squares with an L1 penalty. The "gram" solver aggregates the Gram
matrices of all scopes in one scan and reuses them for any number of penalties. The "iterative"
solver runs MLlib once per scope; it is slower, but needs no Gram matrix. The caller selects the
solver. It is never inferred from the data, because the two may converge to different optima.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lit

from shelfcast.features.design import (
    DENSE_FEATURES,
    LinearDesign,
    Scaler,
    linear_feature_names,
    require_encodings,
)
from shelfcast.features.levels import POSITION_COLUMNS
from shelfcast.features.ml_vectors import with_linear_vector
from shelfcast.features.preprocessor import Preprocessor, TrainingSet
from shelfcast.features.rows import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shelfcast.functions.folds import FULL, at_scope, slot_of, slots
from shelfcast.functions.literals import nested_literal
from shelfcast.functions.metrics import mae, residual
from shelfcast.functions.shrinkage import Smoothing
from shelfcast.models import gram
from shelfcast.models.base import Model, InputFormat
from shelfcast.models.gram import ConvergenceError, Reweighting, SummedSet
from shelfcast.operators.layout import break_codegen_stage
from shelfcast.operators.lookup import with_values_by_index
from shelfcast.settings import LINEAR_SMOOTHING
from shelfcast.workspace import cached

Solver = Literal["gram", "iterative"]

# Bounds task memory: for n weights, "gram" holds an n x n matrix per scope, "iterative" n values.
_MAX_WEIGHTS = {"gram": 2048, "iterative": 2_000_000}
_MAX_SOLVER_ITERATIONS = 20_000
# Fraction of the last update extrapolated into the next reweighting; halves the number of scans.
_MOMENTUM = 0.5
# Residual floor for row weights, as a fraction of the objective, halved on each scan. The final
# value biases the fit by far less than 0.05%, and a smaller one would make the solves inexact.
_FIRST_FLOOR, _LAST_FLOOR = 0.3, 0.002
# Stop early after this many scans without improvement, even if the objective still fluctuates.
_PATIENCE = 4


class FitResult(NamedTuple):
    """Coefficients (dense features, then indicators, then intercept) and their objective value."""

    coefficients: np.ndarray
    objective: float


def _build_penalised_fit(
    loss: float, coefficients: np.ndarray, penalty: float
) -> FitResult:
    return FitResult(
        coefficients, float(loss + penalty * np.abs(coefficients[:-1]).sum())
    )


def _with_prediction(
    design_df: DataFrame, coefficients: dict[int, np.ndarray]
) -> DataFrame:
    width = max(map(len, coefficients.values())) - len(DENSE_FEATURES)
    dense = np.zeros((len(slots(list(coefficients))), len(DENSE_FEATURES) + 1))
    indicators = np.zeros((len(dense), width))
    for scope, weights in coefficients.items():
        dense[slot_of(scope)] = np.append(weights[: len(DENSE_FEATURES)], weights[-1])
        indicators[slot_of(scope), : len(weights) - len(DENSE_FEATURES) - 1] = weights[
            len(DENSE_FEATURES) : -1
        ]

    index_exprs = {
        f"{name}_weight": f"(scope - ({FULL})) * {width} + {name}"
        for name in POSITION_COLUMNS
    }
    terms = [f"{name} * w[{i}]" for i, name in enumerate(DENSE_FEATURES)]
    terms += [f"coalesce({name}, 0)" for name in index_exprs]
    return (
        with_values_by_index(
            break_codegen_stage(design_df), indicators.ravel(), index_exprs
        )
        .withColumn(
            "w", at_scope(nested_literal(dense.tolist(), "array<array<double>>"))
        )
        .withColumn("prediction", expr(" + ".join([*terms, "element_at(w, -1)"])))
        .drop("w", *index_exprs)
    )


@dataclass(frozen=True)
class LinearModel(Model):
    kind = "linear"

    design: LinearDesign
    fits: dict[int, FitResult]

    @property
    def smoothing(self) -> Smoothing:
        return self.design.smoothing

    def predict(self, prepared: DataFrame) -> DataFrame:
        coefficients = {scope: fit.coefficients for scope, fit in self.fits.items()}
        predictions_df = _with_prediction(self.design.apply(prepared), coefficients)
        return predictions_df.select("row_id", "fold", "y", "prediction")

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return ``feature``, ``weight`` and the final ``objective`` of the fit on all rows."""
        coefficients, objective = self.fits[FULL]
        numeric, encoded, indicators = np.split(
            coefficients[:-1], [len(NUMERIC_FEATURES), len(DENSE_FEATURES)]
        )
        weights = np.concatenate([numeric, indicators, encoded])
        weights_table = pa.table({"position": range(len(weights)), "weight": weights})
        names_df = linear_feature_names(spark, self.preprocessor)
        weights_df = names_df.join(
            spark.createDataFrame(weights_table), "position"
        ).select("feature", "weight")
        intercept_df = spark.range(1).select(
            lit("intercept"), lit(float(coefficients[-1]))
        )
        return weights_df.union(intercept_df).withColumn("objective", lit(objective))

    def store_parameters(self, spark: SparkSession, folder: str) -> dict:
        return {
            "smoothing": self.design.smoothing,
            "moments": self.design.scaler.moments[slot_of(FULL)],
            "coefficients": self.fits[FULL].coefficients.tolist(),
            "objective": self.fits[FULL].objective,
        }

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        folder: str,
        preprocessor: Preprocessor,
        parameters: dict,
    ) -> LinearModel:
        scaler = Scaler(DENSE_FEATURES, [parameters["moments"]])
        fit = FitResult(np.array(parameters["coefficients"]), parameters["objective"])
        return cls(
            preprocessor, LinearDesign(parameters["smoothing"], scaler), {FULL: fit}
        )


class GramSolver:
    """Solves all scopes from Gram matrices, which also provide the feature scaling statistics.

    A ``SummedSet`` already contains the matrices; any other training set is scanned once. With
    ``keep_held_out``, that scan also stores the ``held_out_rows``, so a lasso can be fitted and
    validated without materializing the training set.
    """

    def __init__(
        self, training: TrainingSet, smoothing: Smoothing, keep_held_out: bool = False
    ):
        validate_design_width(training, "gram")
        require_encodings(training.rows, smoothing)
        if not isinstance(training, SummedSet):
            training = SummedSet.of(training, [smoothing], keep_held_out)
        self.preprocessor = training.preprocessor
        self.held_out_rows = training.held_out_rows
        self._training = training

        sums_by_scope = {
            scope: training.sums[scope, smoothing] for scope in training.scopes
        }
        self._scalings = {
            scope: gram.Scaling.of(sums.gram) for scope, sums in sums_by_scope.items()
        }
        self._grams = {
            s: self._scalings[s].standardised(sums.gram)
            for s, sums in sums_by_scope.items()
        }
        moments = [None] * len(slots(training.scopes))
        for scope, (means, stddevs, _) in self._scalings.items():
            centres = means + gram.Layout.of(self.preprocessor, scope).origin
            moments[slot_of(scope)] = np.column_stack([centres, stddevs]).tolist()
        self.design = LinearDesign(smoothing, Scaler(DENSE_FEATURES, moments))

    def lasso(self, penalty: float, without: Collection[str] = ()) -> LinearModel:
        """Fit a lasso for each scope, fixing the weights of the features in ``without`` at 0."""
        fits = {}
        for scope, matrix in self._grams.items():
            features = [
                *DENSE_FEATURES,
                *np.repeat(CATEGORICAL_FEATURES, self.preprocessor.level_sizes(scope)),
            ]
            mask = np.array(
                [feature not in without for feature in features] + [True, True]
            )
            coefficients = gram.solve_lasso(matrix * np.outer(mask, mask), penalty)
            loss = gram.half_squared_error(matrix, coefficients)
            fits[scope] = _build_penalised_fit(loss, coefficients, penalty)
        return LinearModel(self.preprocessor, self.design, fits)

    @classmethod
    @contextmanager
    def with_rows_kept(
        cls, training: TrainingSet, smoothing: Smoothing
    ) -> Iterator[GramSolver]:
        validate_design_width(training, "gram")
        if isinstance(training, SummedSet) and training.has_blocks:
            yield cls(training, smoothing)
        else:
            with SummedSet.with_blocks(
                training, [smoothing], keep_held_out=False
            ) as summed_set:
                yield cls(summed_set, smoothing)

    def reweighted_lassos(
        self, penalty: float, reweighting: dict[int, Reweighting]
    ) -> dict[int, tuple[float, np.ndarray]]:
        """Return the MAE of the current coefficients and the weighted lasso solution per scope."""
        unscaled = {
            scope: Reweighting(
                self._scalings[scope].unscaled(coefficients), residual_floor
            )
            for scope, (coefficients, residual_floor) in reweighting.items()
        }
        sums_by_scope = self._training.reweighted(self.design.smoothing, unscaled)
        solutions = {}
        for scope, (matrix, current_mae) in sums_by_scope.items():
            standardised = self._scalings[scope].standardised(matrix)
            warm_start = reweighting[scope]
            solutions[scope] = current_mae, gram.solve_lasso(
                standardised, penalty, warm_start.coefficients
            )
        return solutions


class IterativeSolver:
    """MLlib-based alternative to ``GramSolver`` whose memory use is linear in the feature count."""

    def __init__(self, training: TrainingSet, smoothing: Smoothing):
        validate_design_width(training, "iterative")
        self.preprocessor = training.preprocessor
        self.design = design = LinearDesign.fit(
            training.fitting_rows, smoothing, training.scopes
        )
        self.rows = {
            scope: with_linear_vector(
                design.apply(training.only([scope]).fitting_rows),
                training.preprocessor,
                scope,
            )
            for scope in training.scopes
        }

    @staticmethod
    def _solve(
        df: DataFrame, penalty: float, weight: Column
    ) -> tuple[float, np.ndarray]:
        model = LinearRegression(
            labelCol="y",
            weightCol="weight",
            regParam=penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=_MAX_SOLVER_ITERATIONS,
            tol=1e-10,
        ).fit(df.withColumn("weight", weight))
        if model.summary.totalIterations >= _MAX_SOLVER_ITERATIONS:
            raise ConvergenceError(
                f"the lasso was still moving after {_MAX_SOLVER_ITERATIONS:,} steps"
            )
        coefficients = np.append(model.coefficients.toArray(), model.intercept)
        return model.summary.meanSquaredError / 2, coefficients

    def lasso(self, penalty: float) -> LinearModel:
        fits = {
            scope: _build_penalised_fit(*self._solve(df, penalty, lit(1.0)), penalty)
            for scope, df in self.rows.items()
        }
        return LinearModel(self.preprocessor, self.design, fits)

    @classmethod
    @contextmanager
    def with_rows_kept(
        cls, training: TrainingSet, smoothing: Smoothing
    ) -> Iterator[IterativeSolver]:
        solver = cls(training, smoothing)
        with cached(*solver.rows.values()):
            yield solver

    def reweighted_lassos(
        self, penalty: float, reweighting: dict[int, Reweighting]
    ) -> dict[int, tuple[float, np.ndarray]]:
        solutions = {}
        for scope, (coefficients, residual_floor) in reweighting.items():
            df = _with_prediction(self.rows[scope], {scope: coefficients})
            df = df.withColumnRenamed("prediction", "current")
            weight = 0.5 / greatest(F.abs(residual("current")), lit(residual_floor))
            current_mae, mean_weight = df.agg(mae("current"), avg(weight)).collect()[0]
            # MLlib divides the loss by the sum of the weights, not by the number of rows.
            solutions[scope] = (
                current_mae,
                self._solve(df, penalty / mean_weight, weight)[1],
            )
        return solutions


SOLVERS = {"gram": GramSolver, "iterative": IterativeSolver}


def validate_design_width(training: TrainingSet, solver: Solver) -> None:
    width = len(DENSE_FEATURES) + max(
        map(training.preprocessor.n_levels, training.scopes)
    )
    if width > _MAX_WEIGHTS[solver]:
        limits = ", ".join(f"{name} {limit:,}" for name, limit in _MAX_WEIGHTS.items())
        raise ValueError(
            f"{width:,} weights are too many for the solver {solver} ({limits})"
        )


@dataclass(frozen=True)
class Lasso:
    """Minimises mean(residual^2) / 2 + penalty * sum(|weights|), with an unpenalised intercept."""

    penalty: float
    smoothing: Smoothing = LINEAR_SMOOTHING
    solver: Solver = "gram"

    @property
    def reads(self) -> InputFormat:
        return "sums" if self.solver == "gram" else "rows"

    def fit(self, training: TrainingSet) -> LinearModel:
        return SOLVERS[self.solver](training, self.smoothing).lasso(self.penalty)


@dataclass(frozen=True)
class MedianRegression:
    """Minimises mean(|residual|) / 2 + penalty * sum(|weights|), with an unpenalised intercept.

    Uses iteratively reweighted least squares (IRLS), starting from the lasso solution. Weighting a
    row by 1 / |residual| turns its squared error into absolute error. A scope has converged once
    the relative change in its objective is below ``tolerance`` for two consecutive scans; the
    objective is then within about ten times that tolerance of its minimum.
    """

    penalty: float
    smoothing: Smoothing = LINEAR_SMOOTHING
    solver: Solver = "gram"
    tolerance: float = 5e-5
    max_scans: int = 200

    @property
    def reads(self) -> InputFormat:
        return "blocks" if self.solver == "gram" else "rows"

    def fit(self, training: TrainingSet) -> LinearModel:
        with SOLVERS[self.solver].with_rows_kept(training, self.smoothing) as solver:
            initial_fits = solver.lasso(self.penalty).fits
            states = {
                scope: _ReweightingState(fit, self.tolerance)
                for scope, fit in initial_fits.items()
            }
            for iteration in range(self.max_scans):
                floor_ratio = max(_FIRST_FLOOR / 2**iteration, _LAST_FLOOR)
                active = {
                    scope: state.reweighting(floor_ratio)
                    for scope, state in states.items()
                    if not state.done
                }
                for scope, (current_mae, solution) in solver.reweighted_lassos(
                    self.penalty, active
                ).items():
                    current_fit = _build_penalised_fit(
                        current_mae / 2, active[scope].coefficients, self.penalty
                    )
                    states[scope].advance(current_fit, solution)
                if all(state.done for state in states.values()):
                    fits = {scope: state.best for scope, state in states.items()}
                    return LinearModel(training.preprocessor, solver.design, fits)
        raise ConvergenceError(
            f"the median regression still moved after {self.max_scans} scans"
        )


class _ReweightingState:
    """Tracks the IRLS coefficients, best fit and convergence status for one scope."""

    def __init__(self, lasso: FitResult, tolerance: float):
        self.tolerance = tolerance
        self.solved = self.ahead = lasso.coefficients
        self.best = self.last = FitResult(lasso.coefficients, np.inf)
        self.typical_residual = np.sqrt(lasso.objective / 2)
        self.idle_scans, self.done = 0, False

    def reweighting(self, floor_ratio: float) -> Reweighting:
        return Reweighting(self.ahead, max(floor_ratio * self.typical_residual, 1e-12))

    def advance(self, current_fit: FitResult, solution: np.ndarray) -> None:
        min_improvement = max(self.tolerance * current_fit.objective, 1e-12)
        improvement = self.best.objective - current_fit.objective
        self.idle_scans = 0 if improvement > min_improvement else self.idle_scans + 1
        self.done = self.idle_scans >= (
            2 if improvement >= -min_improvement else _PATIENCE
        )

        momentum = (
            _MOMENTUM if current_fit.objective < self.last.objective < np.inf else 0.0
        )
        self.ahead = solution + momentum * (solution - self.solved)
        self.solved, self.last = solution, current_fit
        self.best = min(self.best, current_fit, key=lambda fit: fit.objective)
        self.typical_residual = self.best.objective
