"""Test the revenue mart against a worked example and check its invariants."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally import Inputs, Rules
from adtally.marts.revenue import (
    MONEY,
    RevenueMart,
    monthly_format_rates,
    payment_cutoffs,
    revenue_mart,
)
from adtally.marts.schemas import REVENUE_SCHEMA
from adtally.operators.allocation import ACTUALS
from adtally.operators.rates import BLENDED, FORECASTS, MONTHLY_RATES
from adtally.sources.schemas import DELIVERY, MODELS, PAYMENTS, TERMS
from tests.support.compare import assert_same_rows
from tests.support.examples import (
    february_invoice,
    invoice,
    example_lookups,
    revenue_example,
)
from tests.support.tables import day, records, write_tables

NULL_AMOUNTS = (None,) * 4


@pytest.fixture
def rows():
    return revenue_example()


@pytest.fixture
def mart(spark, rows, tmp_path):
    """Return a factory that builds the mart from ``rows``, including any changes made by the test."""
    return lambda **rules: revenue_mart(
        spark, write_tables(tmp_path, rows), rules=Rules(**rules)
    )


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    mart_df = revenue_mart(
        spark, write_tables(tmp_path_factory.mktemp("example"), revenue_example())
    ).cache()
    yield mart_df
    mart_df.unpersist()


def test_columns_match_declared_schema(example):
    assert example.dtypes == [
        (field.name, field.dataType.simpleString()) for field in REVENUE_SCHEMA
    ]


def test_actuals_match_worked_example(example):
    assert_same_rows(
        example.select(
            "id", "billable_units", "campaign_units", *ACTUALS, "paying_units"
        ),
        [
            (1, 600, 1000, 600.0, 96.0, 384.0, 120.0, 600),
            (2, 400, 1000, 400.0, 64.0, 256.0, 80.0, 400),
            (3, 200, 200, 600.0, 100.0, 400.0, 100.0, 200),
            (4, 1000, 1000, 500.0, 450.0, 0.0, 50.0, 1000),
            (5, 1000, 1000, *NULL_AMOUNTS, 0),
            (6, 200, 200, *NULL_AMOUNTS, 200),
            (7, 500, 500, *NULL_AMOUNTS, 500),
            (8, 100, None, *NULL_AMOUNTS, 100),
            (9, 300, 300, *NULL_AMOUNTS, 300),
        ],
    )


def test_rates_match_worked_example(example):
    rates = {
        (1, 2): (300.0, 1000, 1000.0, 1000, 1.0, 0.3, 1.0),
        (3,): (300.0, 200, 600.0, 200, 3.0, 0.5, 1.0),
        (4, 5): (50.0, 2000, 500.0, 1000, 0.5, 0.1, 0.5),
        (6,): (None, 200, None, 200, None, None, 1.0),
        (7, 9): (None, 800, None, 800, None, None, 1.0),
        (8,): (None, 100, None, 100, None, None, 1.0),
    }
    assert_same_rows(
        example.select("id", *MONTHLY_RATES),
        [(id_, *row) for ids, row in rates.items() for id_ in ids],
    )


def test_forecasts_match_worked_example(example):
    assert_same_rows(
        example.select(
            "id", "forecast_unit_price", "forecast_seller_share", *FORECASTS
        ),
        [
            *((id_, None, None, *NULL_AMOUNTS) for id_ in (1, 2, 3, 4, 5, 8)),
            (6, 1.0, 0.3, 200.0, 28.0, 112.0, 60.0),
            (7, 0.5, 0.1, 0.0, 0.0, 0.0, 25.0),
            (9, 0.5, 0.1, 150.0, 135.0, 0.0, 15.0),
        ],
    )


def test_blended_amounts_use_actuals_and_fall_back_to_forecasts(example):
    expected_df = (
        example.filter("id <= 4")
        .select("id", *ACTUALS)
        .union(example.filter("id > 4").select("id", *FORECASTS))
    )
    assert_same_rows(example.select("id", *BLENDED), expected_df)


def test_amounts_are_null_without_invoices(rows, mart):
    rows[PAYMENTS] = []
    assert_same_rows(mart().select(*MONEY, "paying_units"), [(None,) * 13] * 9)


def test_last_price_tie_is_broken_by_greater_measure(rows, mart):
    rows[DELIVERY][2]["date"] = day(1, 20)
    assert_same_rows(
        mart().filter("id = 6").select("forecast_unit_price", "gross_forecast"),
        [(3.0, 600.0)],
    )


def test_campaign_with_zero_units_has_null_actuals(rows, mart):
    rows[DELIVERY][2]["complete_views"] = 0
    assert_same_rows(
        mart().filter("id = 3").select(*ACTUALS, "paying_units"), [(*NULL_AMOUNTS, 0)]
    )


def test_invoice_line_with_null_net_is_excluded_from_seller_total(rows, mart):
    rows[PAYMENTS][1]["gross_revenue"] = None
    totals_df = (
        mart()
        .filter("id = 1")
        .select("campaign_gross", "campaign_net", "campaign_seller")
    )
    assert_same_rows(totals_df, [(Decimal(1000), Decimal(560), Decimal(140))])


def test_single_invoice_closes_month_for_all_campaigns(rows, mart):
    rows[PAYMENTS].append(february_invoice())
    february_df = mart().filter("id >= 6").select("id", "gross_blended")
    assert_same_rows(february_df, [(6, 260.0), (7, None), (8, None), (9, None)])


def test_duplicate_device_doubles_gross_but_duplicate_terms_split_it(rows, mart):
    rows[MODELS].append(rows[MODELS][0])
    rows[TERMS].append(rows[TERMS][0])
    assert_same_rows(
        mart().filter("id IN (1, 3)").select("id", "gross_actual"),
        [(1, 600.0)] * 2 + [(3, 300.0)] * 4,
    )


def test_corrections_compute_seller_share_per_measure_and_exclude_self_promotion(mart):
    corrected_df = mart(seller_share_by_measure=True, gate_seller_forecast=True).filter(
        "id IN (6, 7)"
    )
    seller_df = corrected_df.select("id", "forecast_seller_share", "seller_forecast")
    assert_same_rows(seller_df, [(6, 0.2, 40.0), (7, 0.1, 0.0)])


def test_shared_formats_and_platform_share_are_configurable(mart):
    result_df = mart(shared_formats=("Banner",), shared_platform_share=0.4).filter(
        "id IN (1, 4)"
    )
    assert_same_rows(
        result_df.select("id", "revenue_actual", "developer_actual"),
        [(1, 480.0, 0.0), (4, 180.0, 270.0)],
    )


def test_offsetting_credit_notes_net_monthly_gross_to_exactly_zero(spark, tmp_path):
    delivery = records(
        "flight_id income_source impressions",
        *[(1, "Com", 1), (1, "Barter", 6), (2, "Com", 3), (3, "Com", 3)],
        date=day(1, 5),
        pad_id=1,
        block_id=1,
    )
    payments = [
        invoice("1", "RV", "1000.10", 900),
        invoice("2", "RV", "0.20", 0),
        invoice("3", "RV", "-1000.30", -900),
    ]
    rates_df = monthly_format_rates(
        spark,
        write_tables(
            tmp_path, example_lookups() | {DELIVERY: delivery, PAYMENTS: payments}
        ),
    )
    assert tuple(rates_df.select("month_gross", "seller_share").first()) == (0.0, None)


@pytest.mark.parametrize(
    ("lines", "forecast_cutoff"),
    [
        ([(day(1, 31), day(9, 1)), (day(2, 29), day(3, 1))], day(1, 31)),
        ([(day(1, 31), None), (day(2, 29), day(9, 1))], day(1, 31)),
        (
            [(day(1, 31), day(9, 1)), (day(2, 29), day(9, 1)), (None, day(9, 1))],
            day(2, 29),
        ),
        ([(None, None), (day(2, 29), day(9, 1))], None),
    ],
)
def test_forecast_cutoff_uses_booking_with_latest_end_date(
    spark, tmp_path, lines, forecast_cutoff
):
    data_dir = write_tables(tmp_path, {PAYMENTS: records("month_end end_date", *lines)})
    assert_same_rows(payment_cutoffs(spark, data_dir), [(day(2, 29), forecast_cutoff)])


def test_row_filter_does_not_change_prices(spark, rows, tmp_path, example):
    filtered_df = RevenueMart(spark, write_tables(tmp_path, rows)).rows(
        F.col("id").isin(2, 6)
    )
    assert_same_rows(
        filtered_df.select(*example.columns), example.filter("id IN (2, 6)")
    )


def test_rates_are_independent_of_row_order_and_partitioning(
    spark, scaled_spark, messy_tables
):
    inputs = Inputs(scaled_spark, messy_tables)
    repartitioned = inputs.replace(
        {
            name: inputs.table(name).repartition(5)
            for name in (DELIVERY, PAYMENTS, TERMS)
        }
    )
    expected = monthly_format_rates(spark, messy_tables).collect()
    assert set(monthly_format_rates(scaled_spark, repartitioned).collect()) == set(
        expected
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    units=st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 10**9)), min_size=3, max_size=30
    ),
    cents=st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(0, 10**9)),
        min_size=3,
        max_size=3,
    ),
)
def test_allocation_preserves_totals(spark, tmp_path_factory, units, cents):
    delivery = records(
        "flight_id impressions", *units, date=day(1, 5), pad_id=1, block_id=1
    )
    payments = [
        invoice(str(n), "RV", f"{gross}e-2", f"{net}e-2")
        for n, (gross, net) in enumerate(cents, 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("money"),
        example_lookups() | {DELIVERY: delivery, PAYMENTS: payments},
    )
    mart_rows = revenue_mart(spark, data_dir).collect()
    assert len(mart_rows) == len(units)
    for row in mart_rows:
        campaign_amounts = [
            other.gross_actual
            for other in mart_rows
            if other.flight_id == row.flight_id
        ]
        assert sum(campaign_amounts) == pytest.approx(float(row.campaign_gross))
        allocated_total = row.revenue_actual + row.developer_actual + row.seller_actual
        assert allocated_total == pytest.approx(row.gross_actual, abs=1e-6)
