"""Validate every job against its reference SQL or brute-force check on three datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from snapweave.catalog import discover_jobs
from tests import brute_force
from tests.compare import assert_same_table, expected_sql, run_sql

JOBS = discover_jobs()

# Names of the Spark session and source directory fixtures for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def run_job(name: str, spark: SparkSession, source_dir: str) -> pa.Table:
    return JOBS[name](spark, source_dir).toArrow()


def assert_correct(name: str, result: pa.Table, source_dir: str) -> None:
    if sql := expected_sql(JOBS[name]):
        assert_same_table(result, run_sql(sql, source_dir))
    else:
        getattr(brute_force, name)(result.to_pylist(), source_dir)


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since one job cannot use all cores on small tables."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if item.originalname == test_job_result.__name__
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, case): pool.submit(
                run_job, name, *map(request.getfixturevalue, CASES[case])
            )
            for name, case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job_result(request, results, name, case):
    assert_correct(
        name, results[name, case].result(), request.getfixturevalue(CASES[case][1])
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_rolling_active_users",
        "approx_dashboard_users",
        "approx_hot_keys",
        "next_season_points_forecast",
    ],
)
def test_accuracy_on_large_sample(spark, large_sample_dir, name):
    assert_correct(name, run_job(name, spark, large_sample_dir), large_sample_dir)
