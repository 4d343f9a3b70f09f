"""Every job that has a SQL definition must return what that statement returns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.jobs import discover_jobs
from tallystar.sql_definitions import get_sql_definition
from tests.helpers import assert_tables_equal, physical_plan, run_duckdb

JOBS = {name: job for name, job in discover_jobs().items() if get_sql_definition(job)}

# Results must not depend on the session, so each input is run under other settings.
SETTINGS = {
    "generated_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
    "empty_dir": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark):
    """The input folder and each selected job's result on it. Jobs run side by side to save time."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_matches_its_sql_definition.__name__
    }

    def run(name):
        session = spark.newSession()
        for key, value in SETTINGS[request.param].items():
            session.conf.set(key, value)
        result = JOBS[name](session, data_dir)
        return result.toArrow(), physical_plan(result)

    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(run, name) for name in JOBS if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql_definition(results, name):
    data_dir, pending = results
    table, plan = pending[name].result()
    assert_tables_equal(table, run_duckdb(get_sql_definition(JOBS[name]), data_dir))
    for costly in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert costly not in plan


def test_only_estimates_models_and_storage_reports_lack_a_definition():
    assert set(discover_jobs()) - set(JOBS) == {
        "approx_cardinality_profile",
        "approx_distinct_customers",
        "approx_line_amount_quantiles",
        "business_account_classifier",
        "learned_forecast_benchmark",
        "purchase_pattern_clusters",
        "star_constraint_audit",
        "star_full_refresh",
    }
