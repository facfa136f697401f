"""Check that every deterministic job matches its SQL definition."""

import pytest

from squadledger.catalog import discover_batch_jobs
from squadledger.definitions import load_sql_definition
from tests.support.compare import assert_matches_sql
from tests.support.settings import CLUSTER_LIKE_CONF, changed_settings
from tests.support.together import run_checks_concurrently

JOBS_WITH_SQL = {
    name: job for name, job in discover_batch_jobs().items() if load_sql_definition(job)
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(spark, request):
    """Run the comparisons on each dataset, using a cluster-like config for the messy one."""
    tables = request.getfixturevalue(f"{request.param}_tables")

    def check_job(job):
        assert_matches_sql(job(spark, tables), load_sql_definition(job), tables)

    with changed_settings(spark, CLUSTER_LIKE_CONF if request.param == "messy" else {}):
        return run_checks_concurrently(request, "job", check_job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_its_sql_definition(comparisons, job):
    comparisons[job].result()
