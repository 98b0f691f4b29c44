"""Check approximate and seeded sampling jobs against brute-force results."""

import os

import numpy as np
import pytest

from shelfcast.plans import exploration, exploration_sql, validation
from shelfcast.plans.tables_sql import POOLED
from shelfcast.sources.tables import read_labelled
from tests import made_up
from tests.compare import run_sql


@pytest.fixture(scope="module")
def larger_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module", params=["larger", "odd", "bare", "empty"])
def any_tables(request, larger_tables, tmp_path_factory) -> str:
    if request.param == "larger":
        return larger_tables
    tables = getattr(made_up, f"{request.param}_tables")()
    return made_up.write_tables(tmp_path_factory.mktemp(request.param), **tables)


def _assert_approx_quartiles(row, values: np.ndarray) -> None:
    n = len(values)
    assert row.n == n
    if not n:
        assert (row.lo, row.q1, row.q2, row.q3, row.hi) == (None,) * 5
        return
    assert (
        values.min() == row.lo <= row.q1 <= row.q2 <= row.q3 <= row.hi == values.max()
    )
    for probability, estimate in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
        assert (values < estimate).sum() <= (probability + 0.001) * n + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * n - 1


def test_approx_column_quartiles(spark, any_tables):
    numeric_values = run_sql(
        f"FROM {exploration_sql.NUMERIC_VALUES}", any_tables
    ).to_pandas()
    actual = exploration.approx_numeric_quartiles(spark, any_tables).collect()
    assert [row.column_name for row in actual] == list(numeric_values)
    for row in actual:
        _assert_approx_quartiles(
            row, numeric_values[row.column_name].dropna().to_numpy()
        )


def test_approx_group_quartiles(spark, any_tables):
    targets = run_sql(f"FROM {exploration_sql.GROUPED_TARGETS}", any_tables).to_pandas()
    groups = dict(list(targets.groupby(["group_column", "group_value"]).y))
    actual = exploration.approx_target_boxes(spark, any_tables).collect()
    assert len(actual) == len(groups)
    for row in actual:
        _assert_approx_quartiles(
            row, groups[row.group_column, row.group_value].to_numpy()
        )


def test_approx_level_counts(spark, any_tables):
    keys = """x1 || chr(1) || x7 AS x1_x7,
              coalesce(x5, 'nan') || '_' || coalesce(x11, 'nan') AS x5_x11"""
    pooled = run_sql(f"SELECT *, {keys} FROM {POOLED}", any_tables).to_pandas()
    actual = exploration.approx_level_counts(spark, any_tables).collect()
    assert len({(row.row_set, row.key_name) for row in actual}) == len(actual) == 27
    for row in actual:
        values = pooled[row.key_name][
            (pooled.split == row.row_set) | (row.row_set == "pooled")
        ]
        assert row.n_present == values.count()
        assert row.n_levels == pytest.approx(
            values.nunique(), rel=0.05, abs=min(2, row.n_present)
        )


def _assert_density(spark, data_dir: str) -> None:
    y = run_sql("SELECT y FROM train_rows", data_dir)["y"].to_numpy()
    curve = (
        exploration.target_density_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    if len(set(y)) < 2:
        assert curve.empty and list(curve) == [
            "point_no",
            "y_at",
            "bandwidth",
            "density",
        ]
        return
    bandwidth = y.std(ddof=1) * len(y) ** -0.2
    points = np.linspace(y.min(), y.max(), 200)
    kernels = np.exp(-0.5 * ((points[:, None] - y) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(curve.y_at, points, atol=1e-9)
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    np.testing.assert_allclose(
        curve.density, expected, rtol=0, atol=0.001 * expected.max()
    )


def test_density_curve(spark, any_tables):
    _assert_density(spark, any_tables)


def test_density_curve_with_extreme_outlier(spark, tmp_path):
    targets = [*np.random.default_rng(0).normal(7, 1, 20_000), 1e6]
    rows = [{"row_id": i, "y": y} for i, y in enumerate(targets)]
    _assert_density(spark, made_up.write_tables(tmp_path, train_rows=rows))


def test_scatter_sample_is_uniform(spark, larger_tables):
    eligible = run_sql(
        "SELECT row_id, x6, y FROM train_rows WHERE NOT isnan(x6)", larger_tables
    )
    eligible = eligible.to_pandas()
    sample = exploration.scatter_sample(spark, larger_tables).toPandas()
    assert sample.row_id.nunique() == len(sample.merge(eligible)) == 1000
    for column in sample:
        for threshold in eligible[column].quantile(np.linspace(0, 1, 50)):
            cdf_values = [(df[column] <= threshold).mean() for df in (sample, eligible)]
            assert cdf_values[0] == pytest.approx(cdf_values[1], abs=0.08)


def test_scatter_sample_ignores_row_order(spark, odd_tables, tmp_path):
    reversed_tables = made_up.write_tables(
        tmp_path, train_rows=made_up.make_edge_case_labelled()[::-1]
    )
    samples = [
        exploration.scatter_sample(spark, d, size=20)
        for d in (odd_tables, reversed_tables)
    ]
    assert samples[0].collect() == samples[1].collect()


def test_fold_plan_is_balanced_and_independent_of_partitioning(spark, odd_tables):
    plan = dict(validation.shuffled_fold_plan(spark, odd_tables).collect())
    assert np.bincount(list(plan.values())).tolist() == [62, 62, 61, 61, 61]
    repartitioned_df = read_labelled(spark, odd_tables).repartition(7, "x1")
    assert dict(validation.shuffled_folds(repartitioned_df).collect()) == plan


def test_fold_plan_is_shuffled(spark, small_tables):
    first, second = (
        validation.shuffled_fold_plan(spark, small_tables, seed=seed)
        .toArrow()
        .sort_by("row_id")["fold"]
        .to_numpy()
        for seed in (42, 43)
    )
    assert 0.15 <= (first[1:] == first[:-1]).mean() <= 0.25
    assert (first != second).mean() > 0.5
