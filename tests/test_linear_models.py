"""Check linear model fits against dense, single-machine reference solutions."""

from dataclasses import replace

import numpy as np
import pytest

from shelfcast.functions.folds import FULL_FIT
from shelfcast.models import gram
from shelfcast.models.gram import ConvergenceError
from shelfcast.models.linear import GramSolver, Lasso, MedianRegression
from shelfcast.plans.encoding_sql import LINEAR_DESIGN_MATRIX
from tests.compare import run_sql


def _build_design_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    sql = f"FROM ({LINEAR_DESIGN_MATRIX}) JOIN train_rows USING (row_id) WHERE split = 'train'"
    rows = run_sql(f"SELECT width, positions, entries, y {sql}", data_dir).to_pylist()
    design = np.zeros((len(rows), rows[0]["width"]))
    for design_row, row in zip(design, rows):
        design_row[row["positions"]] = row["entries"]
    return design, np.array([row["y"] for row in rows])


def _lasso_objective(design, y, weights, intercept, penalty=0.003) -> float:
    return (
        np.mean((y - intercept - design @ weights) ** 2) / 2
        + penalty * np.abs(weights).sum()
    )


def _median_objective(design, y, weights, intercept, penalty=0.001) -> float:
    return (
        np.mean(np.abs(y - intercept - design @ weights)) / 2
        + penalty * np.abs(weights).sum()
    )


def _minimize_lasso_objective(design, y, penalty=0.003, ridge=0.0) -> float:
    """Minimize by coordinate descent. ``ridge`` adds an L2 penalty on half the squared weights."""
    centred = design - design.mean(axis=0)
    residual = y - y.mean()
    weights = np.zeros(design.shape[1])
    variances = centred.var(axis=0)
    for _ in range(500):
        for j in np.flatnonzero(variances > 1e-12):
            rho = centred[:, j] @ residual / len(y) + variances[j] * weights[j]
            new_weight = (rho - np.clip(rho, -penalty, penalty)) / (
                variances[j] + ridge
            )
            residual, weights[j] = (
                residual - centred[:, j] * (new_weight - weights[j]),
                new_weight,
            )
    return (
        _lasso_objective(centred, y, weights, y.mean(), penalty)
        + ridge * weights @ weights / 2
    )


def _minimize_median_objective(design, y, penalty=0.001) -> float:
    """Solve as least absolute deviations by IRLS, adding one row per weight for its L1 penalty."""
    n, width = design.shape
    augmented = np.block(
        [[design, np.ones((n, 1))], [2 * n * penalty * np.eye(width, width + 1)]]
    )
    targets = np.append(y, np.zeros(width))
    row_weights = np.ones(n + width)
    for step in range(400):
        solution = np.linalg.solve(
            (augmented.T * row_weights) @ augmented,
            (augmented.T * row_weights) @ targets,
        )
        row_weights = 1 / np.maximum(
            np.abs(targets - augmented @ solution), max(0.95**step, 1e-7)
        )
    return _median_objective(design, y, solution[:-1], solution[-1], penalty)


def _align_weights_to_design(weight_rows) -> tuple[np.ndarray, float, float]:
    """Sort weights in design matrix order: numeric, one-hot by column, then target-encoded."""
    numeric = (
        "x2 x4 x6 outlet_years x4_ratio x1_count x7_count x1_x7_count log_x6 x4_dev_x1"
    )
    blocks = f"{numeric} x1_prefix x3 x5 x6_bin x7 x9 x10 x11 x1_enc x5_x11_enc intercept".split()
    rows = sorted(
        weight_rows,
        key=lambda row: (blocks.index(row.feature.split("=")[0]), row.feature),
    )
    (objective,) = {row.objective for row in rows}
    return np.array([row.weight for row in rows[:-1]]), rows[-1].weight, objective


def test_fit_raises_when_not_converged(odd_training, monkeypatch):
    with pytest.raises(ConvergenceError):
        MedianRegression(0.001, max_scans=1).fit(odd_training.only(FULL_FIT))
    monkeypatch.setattr(gram, "_SOLVER_STEPS", 3)
    with pytest.raises(ConvergenceError):
        Lasso(0.003).fit(odd_training.only(FULL_FIT))


def test_lasso_with_excluded_features_matches_fit_on_remaining_columns(
    spark, odd_tables, odd_training
):
    model = GramSolver(odd_training.only(FULL_FIT), 200).lasso(
        0.003, without=["log_x6", "x7"]
    )

    weights_df = model.weights(spark)
    weights, _, objective = _align_weights_to_design(weights_df.collect())
    mask_df = weights_df.withColumn("weight", ~weights_df.feature.rlike("^log_x6|^x7="))
    is_used = _align_weights_to_design(mask_df.collect())[0]
    design, y = _build_design_matrix(odd_tables)
    assert not weights[~is_used].any() and (~is_used).sum() > 3
    assert objective == pytest.approx(
        _minimize_lasso_objective(design[:, is_used], y), rel=1e-4
    )
