"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loamflow.plans import steps
from loamflow.plans.catalog import jobs, get_reference_sql
from tests.support import assert_same_rows, run_sql, write_tables

JOBS = jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
END_TO_END_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != steps.__name__
]


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, tmp_path_factory):
    return {
        "awkward": awkward_dir,
        "sample": sample_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Jobs run concurrently, as one small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [(name, "awkward") for name in JOBS_WITH_SQL]
    + [(name, "sample") for name in JOBS_WITH_SQL if name in END_TO_END_JOBS],
)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(JOBS[name]), folders[tables])
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in END_TO_END_JOBS]
)
def test_empty_input_returns_empty_result(results, name, tables):
    assert results[name, tables].result().num_rows == 0
