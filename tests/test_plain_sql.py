"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketbook.jobs import discover_jobs
from basketbook.plain_sql import get_job_sql
from tests.support import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module", params=["sample_source", "odd_source", "empty_source"])
def comparisons(request, spark):
    """Start one source's selected comparisons in threads, as a serial run leaves cores idle."""
    source = request.getfixturevalue(request.param)
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare_with_sql(job):
        row_count = assert_matches_sql(job(spark, source), job, source)
        assert row_count > 0 or request.param == "empty_source"

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, JOBS[name]) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
