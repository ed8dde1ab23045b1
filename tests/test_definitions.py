"""Tests for catalog jobs, selected by whether they have a reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from jobtide.catalog import jobs
from jobtide.definitions import load_statements
from tests.support import collect_sorted_rows

JOBS = jobs()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates the runtime of small jobs."""

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["no_data"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_reference_sql_handles_empty_tables(results, name, data):
    expected = [("all", "", 0, 0)] if name == "approx_unique_companies" else []
    assert collect_sorted_rows(results[name, data].result()) == expected
