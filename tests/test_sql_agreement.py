"""Test that every job with exact results matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tierwise.plans import get_jobs, get_sql_statement

JOBS_WITH_SQL = [name for name, job in get_jobs().items() if get_sql_statement(job)]
# The "measures" extracts use the same operators as the other jobs, so they only need one dataset.
MAIN_JOBS = [name for name in get_jobs() if name not in get_jobs("measures")]
CASES = [
    *[("awkward", name) for name in JOBS_WITH_SQL],
    *[("small", name) for name in MAIN_JOBS if name in JOBS_WITH_SQL],
    *[("empty", name) for name in MAIN_JOBS],
]


def run(spark, name, data_dir):
    """Run a job, validate it against its reference SQL if it has any, and return the row count."""
    job = get_jobs()[name]
    result = job(spark, data_dir)
    statement = get_sql_statement(job)
    return (
        assert_matches_sql(result, statement, data_dir) if statement else result.count()
    )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected test cases, keyed by dataset and job name.

    Cases run concurrently because a single job on small tables leaves cores idle.
    """
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in (item.callspec.params for item in selected):
        data_dir = request.getfixturevalue(f"{case['tables']}_dir")
        futures[case["tables"], case["name"]] = pool.submit(
            run, spark, case["name"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(outcomes, tables, name):
    row_count = outcomes[tables, name].result()
    has_fixed_rows = name in ("publish_reports", "event_quality_audit")
    assert (row_count > 0) == (tables != "empty" or has_fixed_rows)
