"""Tests for the traffic mart's invariants and its output on a worked example."""

import pytest
from pyspark.sql import functions as F

from adtally import Inputs, Rules
from adtally.marts.schemas import TRAFFIC_SCHEMA
from adtally.marts.traffic import split_requests, traffic_mart, traffic_mart_conserving
from adtally.reports.traffic import click_through_rate, fill_rate, impression_frequency
from adtally.sources.schemas import AUDIENCE, DELIVERY, MODELS, REQUESTS
from tests.support.compare import assert_same_rows
from tests.support.examples import traffic_example
from tests.support.tables import day, write_tables


@pytest.fixture
def rows():
    return traffic_example()


@pytest.fixture
def mart(spark, rows, tmp_path):
    """Return a factory that builds the mart from ``rows``, including any changes made by the test."""
    return lambda **overrides: traffic_mart(
        spark, write_tables(tmp_path, rows), rules=Rules(**overrides)
    )


def test_worked_example_has_expected_schema_and_rows(mart):
    result_df = mart()
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRAFFIC_SCHEMA
    ]
    assert_same_rows(
        result_df.drop("pad_id", "block_id", "format_group", "bp_format", "space_id"),
        [
            (day(1, 1), "Rewarded Video", "Model X", "TV", "a", 750, 600, 30, "b2c"),
            (
                day(1, 1),
                "Rewarded Video",
                "Model X02",
                "Devices",
                "a",
                250,
                100,
                2,
                "b2b2c",
            ),
            (day(1, 1), "Banner", "Model Y", "Mobile", "no data", 200, 50, 1, "b2c"),
            (day(1, 1), "no data", "no data", "no data", "a", 7, None, None, "b2c"),
            (day(1, 1), "no data", "no data", "no data", "a", None, 3, 0, "b2c"),
            (day(1, 2), "Rewarded Video", "Model X", "TV", "a", 3, None, None, "b2c"),
            (
                day(1, 2),
                "Rewarded Video",
                "Model X02",
                "Devices",
                "a",
                3,
                None,
                None,
                "b2b2c",
            ),
            (day(1, 2), "Banner", "Model X02", "Partner", "a", None, 9, 0, "b2b2c"),
            (day(1, 3), "Rewarded Video", "Model X", "TV", "a", 80, None, None, "b2c"),
            (
                day(1, 3),
                "Rewarded Video",
                "Model X02",
                "Devices",
                "a",
                0,
                None,
                None,
                "b2b2c",
            ),
        ],
    )


@pytest.mark.parametrize(
    ("report", "metric", "expected"),
    [
        (click_through_rate, "ctr", 0.05),
        (fill_rate, "fill_rate", 0.8),
        (impression_frequency, "frequency", 8.0),
    ],
)
def test_worked_example_has_expected_metrics(
    spark, rows, tmp_path, report, metric, expected
):
    result_df = report(spark, write_tables(tmp_path, rows), grains=["day"])
    assert_same_rows(
        result_df.filter("impressions = 600").select("period_start", metric),
        [(day(1, 1), expected)],
    )


@pytest.mark.parametrize(
    ("merge", "expected"), [(False, [(250, 100), (10, 100)]), (True, [(260, 100)])]
)
def test_direct_hidden_model_requests_duplicate_delivery_unless_merged(
    rows, mart, merge, expected
):
    rows[REQUESTS].append(rows[REQUESTS][0] | {"eid2": "ex2", "requests": 10})
    hidden_model_df = mart(merge_split_rows=merge).filter(
        "model = 'Model X02' AND date = '2024-01-01'"
    )
    assert_same_rows(hidden_model_df.select("requests", "impressions"), expected)


def test_zero_active_users_allocates_all_requests_to_logged_model(rows, mart):
    for row in rows[AUDIENCE]:
        row["active_users"] = 0
    result_df = mart().filter("date = '2024-01-02' AND pad_id = 1")
    assert_same_rows(
        result_df.select("model", "requests"), [("Model X", 5), ("Model X02", 0)]
    )


def test_negative_requests_round_half_away_from_zero(rows, mart):
    rows[REQUESTS][4]["requests"] = -5
    assert_same_rows(
        mart().filter("date = '2024-01-02' AND pad_id = 1").select("requests"),
        [(-3,), (-3,)],
    )


def test_unsplit_counts_stay_exact_beyond_double_precision(rows, mart):
    rows[REQUESTS][2]["requests"] = 2**53 + 1
    assert mart().filter("model = 'Model Y'").first().requests == 2**53 + 1


def test_join_fans_out_when_model_has_multiple_surface_groups(rows, mart):
    rows[MODELS].append({"eid2": "ey2", "model": "Model Y", "surface_group": "Tablet"})
    rows[REQUESTS].append(rows[REQUESTS][2] | {"eid2": "ey2", "requests": 20})
    rows[DELIVERY].append(rows[DELIVERY][2] | {"eid2": "ey2", "impressions": 5})
    assert_same_rows(
        mart()
        .filter("model = 'Model Y'")
        .select("surface_group", "requests", "impressions"),
        [
            ("Mobile", 200, 50),
            ("Mobile", 200, 5),
            ("Tablet", 20, 50),
            ("Tablet", 20, 5),
        ],
    )


def test_logged_and_hidden_models_are_configurable(mart):
    result_df = mart(
        logged_model="Model Y",
        hidden_model="Model X",
        hidden_model_group="Box",
        partner_models=("Model X",),
    )
    assert_same_rows(
        result_df.filter("date = '2024-01-01' AND pad_id = 2").select(
            "model", "surface_group", "requests", "channel"
        ),
        [("Model Y", "Mobile", 185, "b2c"), ("Model X", "Box", 15, "b2b2c")],
    )


def test_split_requests_preserves_total(spark, rows, tmp_path):
    total = (
        split_requests(spark, write_tables(tmp_path, rows))
        .agg(F.sum("requests"))
        .first()[0]
    )
    assert total == pytest.approx(sum(row["requests"] for row in rows[REQUESTS]))


def test_conserving_mart_has_unique_keys_and_matches_source_totals(spark, messy_tables):
    inputs = Inputs(spark, messy_tables)
    mart_rows = traffic_mart_conserving(spark, inputs).collect()
    assert len({row[:6] for row in mart_rows}) == len(mart_rows)
    for source_df, metric in (
        (inputs.requests, "requests"),
        (inputs.delivery, "impressions"),
        (inputs.delivery, "clicks"),
    ):
        assert (
            sum(row[metric] for row in mart_rows)
            == source_df.agg(F.sum(metric)).first()[0]
        )
