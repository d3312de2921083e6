"""Every batch job has scalable physical plans and matches its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from routeloom.jobs import get_all_jobs
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    recorded_plans,
    run_sql,
    get_reference_sql,
    find_unscalable_operators,
)

BATCH_JOBS = {
    name: job for name, job in get_all_jobs().items() if ".plans." in job.__module__
}


@pytest.fixture(scope="module")
def plans():
    """Collect the physical plans of all job results and intermediate table writes."""
    with recorded_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, rough_dir, plans):
    """Yield a future per selected job. Jobs run concurrently because each leaves most cores idle."""

    def run_job(name):
        result_df = BATCH_JOBS[name](spark, rough_dir)
        plans.append(physical_plan(result_df))
        return result_df.toArrow()

    cases = (
        item
        for item in request.session.items
        if item.originalname == "test_job_agrees_with_its_statement"
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in (case.callspec.params["name"] for case in cases)
        }


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_agrees_with_its_statement(name, results, rough_dir):
    assert results[name].result().num_rows > 0
    if reference_sql := get_reference_sql(BATCH_JOBS[name]):
        assert_same_rows(results[name].result(), run_sql(rough_dir, reference_sql))


def test_plans_have_no_unscalable_operators(results, plans):
    for future in results.values():
        future.result()
    assert not find_unscalable_operators(plans)
