"""Test serving dashboard requests and metrics from materialized marts."""

import re
from pathlib import Path

import pytest

from adtally.cli import main
from adtally.plans.dashboard import load_marts
from adtally.plans.serving import Request, StoredMarts
from adtally.reports import revenue, traffic
from adtally.sources.schemas import AUDIENCE, DELIVERY, REQUESTS
from tests.support.compare import assert_same_rows
from tests.support.examples import revenue_example
from tests.support.sessions import get_final_plan
from tests.support.tables import day, records, write_tables

FEBRUARY = {"first_day": day(2, 1), "last_day": day(2, 5)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = revenue_example() | {
        REQUESTS: records(
            "date requests",
            (day(2, 1), 2000),
            pad_id=2,
            block_id=1,
            eid2="ex",
            load_date=day(2, 2),
        ),
        AUDIENCE: records(
            "server_received_date active_users",
            (day(2, 29), 400),
            model="Model X",
            metric="mau",
        ),
    }
    return write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="module")
def target(spark, source, tmp_path_factory):
    marts_dir = str(tmp_path_factory.mktemp("marts"))
    load_marts(spark, source, marts_dir)
    return marts_dir


def assert_scans_pruned_to_february(df):
    scans = [
        line
        for line in get_final_plan(df).splitlines()
        if "FileScan" in line and AUDIENCE not in line
    ]
    assert scans and not [
        scan for scan in scans if DELIVERY in scan or REQUESTS in scan
    ]
    assert all(
        re.search(r"PartitionFilters: \[[^]]*>= 2024-02-01[^]]*<= 2024-02-05", scan)
        for scan in scans
    )


def test_request_applies_date_range_to_marts_but_not_audience_and_writes_no_files(
    spark, source, target
):
    files_before = set(Path(target).rglob("*"))
    marts = StoredMarts(
        spark, f"{target}/traffic_mart", f"{target}/revenue_mart", source
    )
    filters = {"format_group": ["Display"], "app_name": ["no data"]}
    result_df = marts.answer(
        Request(grain="month", by=["model"], filters=filters, **FEBRUARY)
    )
    assert_same_rows(
        result_df,
        [
            (
                day(2, 1),
                "Model X",
                2000,
                800,
                None,
                None,
                0.4,
                2.0,
                150.0,
                135.0,
                187.5,
            ),
            (day(2, 1), "Model X02", 0, *[None] * 8),
        ],
    )
    assert_scans_pruned_to_february(result_df)
    assert set(Path(target).rglob("*")) == files_before


def test_cli_serves_revenue_by_campaign_without_source_tables(spark, target, tmp_path):
    main(
        [
            *(
                "dashboard_request",
                "--traffic-mart",
                "unused",
                "--revenue-mart",
                f"{target}/revenue_mart",
            ),
            *(
                "--metrics",
                '["gross_actual", "gross_forecast", "cpm"]',
                "--grain",
                "month",
                "--by",
                '["flight_id"]',
            ),
            *(
                "--filters",
                '{"flight_id": ["10"]}',
                "--first-day",
                "2024-01-11",
                "--target",
                str(tmp_path),
            ),
        ]
    )
    expected = [
        (day(1, 1), "10", 400.0, None, 1000.0),
        (day(2, 1), "10", None, 200.0, 1000.0),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


@pytest.mark.parametrize(
    "mistake",
    [{"by": ["flight_id"]}, {"by": ["colour"]}, {"metrics": ["joy"]}, {"metrics": []}],
)
def test_invalid_request_raises_value_error(mistake):
    with pytest.raises(ValueError):
        Request(**mistake)


@pytest.mark.parametrize(
    ("job", "mart"),
    [
        *(
            (job, "traffic")
            for job in (
                traffic.click_through_rate,
                traffic.fill_rate,
                traffic.impression_frequency,
            )
        ),
        *(
            (job, "revenue")
            for job in (
                revenue.effective_cpm,
                revenue.revenue_timeseries,
                revenue.revenue_breakdown,
            )
        ),
    ],
)
def test_metrics_from_stored_mart_match_raw_tables(spark, source, target, job, mart):
    job_kwargs = {**FEBRUARY, "filters": {"format": ["Banner"]}}
    result_df = job(spark, source, mart=f"{target}/{mart}_mart", **job_kwargs)
    assert_scans_pruned_to_february(result_df)
    rows = result_df.collect()
    assert {row.period_start for row in rows if row.grain == "day"} == {
        day(2, 1),
        day(2, 5),
    }
    assert_same_rows(job(spark, source, **job_kwargs), rows)
