"""Compare each job with its SQL spec on realistic, messy and empty tables, and with all skew handling forced on."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mealgrid.registry import find_jobs
from mealgrid.specs import spec_files
from tests.checks import assert_matches_spec

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & spec_files().keys())
JOBS_WITHOUT_SQL = sorted(JOBS.keys() - spec_files().keys())

# Names of the Spark session and data directory fixtures for each scenario.
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "messy": ("spark", "messy_dir"),
    "strained": ("strained_spark", "messy_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected test case. Small jobs spend most of their time waiting, so they run concurrently."""

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, SCENARIO_FIXTURES[case["setting"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("setting", SCENARIO_FIXTURES)
def test_job_matches_sql_spec(name, setting, results, request):
    _, data_fixture = SCENARIO_FIXTURES[setting]
    result = results[name, setting].result()
    assert_matches_spec(result, name, request.getfixturevalue(data_fixture))
    assert (result.num_rows == 0) == (setting == "empty")


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("setting", ["empty"])
def test_job_without_sql_spec_handles_empty_tables(name, setting, results):
    assert results[name, setting].result().num_rows == 0
