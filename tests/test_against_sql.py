"""Check every job with an exact result against its reference SQL on each test dataset."""

import importlib
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import shelfcast
from shelfcast.workspace import changed_settings
from tests import made_up
from tests.compare import assert_same_rows, get_executed_plan, run_sql


def _discover_jobs_with_sql() -> dict[str, tuple]:
    """Pair each ``*_sql`` module constant with the job of the same name in its sibling module."""
    names = {
        module.name
        for module in pkgutil.walk_packages(shelfcast.__path__, "shelfcast.")
    }
    pairs = {}
    for name in sorted(names):
        if f"{name}_sql" in names:
            job_module, sql_module = map(importlib.import_module, (name, f"{name}_sql"))
            for constant, sql in vars(sql_module).items():
                if constant[0].isupper() and callable(
                    getattr(job_module, constant.lower(), None)
                ):
                    pairs[constant.lower()] = getattr(job_module, constant.lower()), sql
    return pairs


JOBS = _discover_jobs_with_sql()
DATASETS = {
    "supplied": (None, {}),
    "odd": (made_up.odd_tables, {}),
    "odd_as_if_huge": (made_up.odd_tables, made_up.LARGE_SCALE_SETTINGS),
    "bare": (made_up.bare_tables, {}),
    "empty": (made_up.empty_tables, {}),
}


@pytest.fixture(scope="module", params=DATASETS)
def outcomes(
    request, spark, small_tables, tmp_path_factory
) -> tuple[str, dict[str, Future]]:
    """Run the selected jobs on one dataset concurrently, since each mostly waits on Spark."""
    build_tables, settings = DATASETS[request.param]
    tmp_dir = tmp_path_factory.mktemp(request.param)
    data_dir = (
        made_up.write_tables(tmp_dir, **build_tables())
        if build_tables
        else small_tables
    )
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_jobs = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]

    def run_job(name: str):
        result_df = JOBS[name][0](spark, data_dir)
        assert "Cartesian" not in get_executed_plan(result_df)
        # Without prices the price bin is constant, so its lookup is a one-row nested loop join.
        assert get_executed_plan(result_df).count("NestedLoop") <= (
            request.param in ("bare", "empty")
        )
        return result_df.toArrow()

    with changed_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_same_rows(futures[name].result(), run_sql(JOBS[name][1], data_dir))
