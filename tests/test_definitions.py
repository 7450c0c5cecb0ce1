"""Tests that every job with a SQL definition matches it on clean, messy and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from adtally.catalogue import BATCH_JOBS
from adtally.definitions import definition_names, sql_definition
from tests.support.compare import assert_matches_definition

SQL_DEFINITION_BY_JOB = {
    "load_traffic_mart": "traffic_mart",
    "load_revenue_mart": "revenue_mart",
    "refresh_dashboard": "dashboard_metrics",
    "delivery_latest_merge": "latest_delivery",
    **{name: name for name in definition_names()},
}
JOBS = {
    job.__name__: job for job in BATCH_JOBS if job.__name__ in SQL_DEFINITION_BY_JOB
}

# Names of the Spark session and input table fixtures for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "small_tables"),
    "messy": ("spark", "messy_tables"),
    "scaled": ("scaled_spark", "messy_tables"),
    "empty": ("spark", "empty_tables"),
}


def compare(name: str, session, folder: str) -> None:
    result_df = JOBS[name](session, folder)
    assert_matches_definition(result_df, folder, SQL_DEFINITION_BY_JOB[name])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since each is dominated by single-threaded query planning."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_equals_sql_definition
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(
            compare,
            case["name"],
            *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setting"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
@pytest.mark.parametrize("name", JOBS)
def test_equals_sql_definition(comparisons, name, setting):
    comparisons[name, setting].result()


@pytest.mark.parametrize(
    "job",
    [job for job in BATCH_JOBS if job.__name__ not in JOBS],
    ids=lambda job: job.__name__,
)
def test_jobs_without_sql_definition_return_no_rows_for_empty_tables(
    spark, empty_tables, job
):
    assert job(spark, empty_tables).collect() == []


def test_unknown_definition_error_includes_name():
    with pytest.raises(LookupError, match="no_such_report"):
        sql_definition("no_such_report")
