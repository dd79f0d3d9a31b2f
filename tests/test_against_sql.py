"""Test every job with an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.jobs import JOBS
from rollbook.sql import has_sql, sql_for
from tests.support import assert_same_as_sql, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample, messy, empty, name):
    def check_dataset(folder):
        assert_same_as_sql(JOBS[name](spark, folder), name, folder)

    # Run concurrently: query planning dominates on small tables and uses one core per job.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample, messy, empty]))


def test_every_reference_query_returns_rows_on_messy_data(messy):
    assert [
        name for name in JOBS_WITH_SQL if not run_sql(messy, sql_for(name))[1]
    ] == []
