"""Smoke tests for jobs without a SQL definition, on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import discover_jobs
from tests.odd_inputs import EDGE_CASE_TABLES
from tests.support import write_inputs

# The dump loader reads raw files rather than tables, so it is tested separately.
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name != "load_collection_dumps"
}

# Approximations and models have no exact result; their own tests check bounds. `refresh_reports` is
# compared against a fresh run.
JOBS_WITHOUT_SQL = {
    "refresh_reports",
    "approx_billed_entities",
    "approx_bill_percentiles",
    "churn_risk",
    "churn_outlook",
    "spend_forecast",
    "seasonal_segments",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.001")
    return write_inputs(
        tmp_path_factory.mktemp(request.param),
        **(EDGE_CASE_TABLES if request.param == "odd" else {})
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because a single job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        job: pool.submit(lambda run=JOBS[job]: run(spark, data_dir).toArrow())
        for job in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(JOBS_WITHOUT_SQL))
def test_job_without_sql_definition_runs(job, results):
    assert results[job].result().num_columns >= 4
