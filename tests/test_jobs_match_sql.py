"""Tests that every job with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillroll.check_sql import list_statement_names
from tillroll.cli import find_jobs

JOBS = {
    name: job for name, job in find_jobs().items() if name in list_statement_names()
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield a future per selected case. Cases run concurrently because stage scheduling dominates on tiny tables."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(request, running, name, data):
    assert_matches_sql(
        running[name, data].result(), request.getfixturevalue(data), name
    )
