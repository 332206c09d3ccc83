"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milewatt.plans import steps
from milewatt.plans.catalog import JOBS, get_job_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]
# Steps also run as part of the other jobs, so testing them on one dataset is enough.
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if JOBS[name].__module__ != steps.__name__
]
CASES = [("awkward", job) for job in JOBS_WITH_SQL] + [
    (tables, job) for tables in ("sample", "empty") for job in END_TO_END_JOBS
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, sample, empty):
    """Yield a future per selected case, run concurrently because jobs on such small tables mostly wait."""
    locations = {"awkward": awkward, "sample": sample, "empty": empty}

    def assert_job_matches_sql(tables: str, job: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, locations[tables]), get_job_sql(job), locations[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["job"]): pool.submit(assert_job_matches_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_sql(comparisons, tables, job):
    comparisons[tables, job].result()
