"""Tests for finance edge cases that random data is unlikely to cover, and for reports without a SQL definition."""

from collections import Counter
from decimal import Decimal

import pytest

from adtally import Rules
from adtally.definitions import sql_definition
from adtally.finance.forecasts import revenue_vintages
from adtally.finance.payouts import (
    allocation_in_cents,
    developer_statements,
    platform_share_scenarios,
)
from adtally.finance.reconciliation import invoice_key_repair, invoice_name_matching
from adtally.finance.sampling import revenue_audit_sample, sample_by_gross
from adtally.sources.schemas import DELIVERY, PAYMENTS
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.examples import (
    february_invoice,
    invoice,
    example_lookups,
    revenue_example,
)
from tests.support.tables import day, records, write_tables

JANUARY_VIDEO = {"date": day(1, 5), "pad_id": 1, "block_id": 1}


def test_each_vintage_matches_mart_as_of_load_cutoff(spark, scaled_spark, messy_tables):
    totals_sql = f"""
        SELECT month, format, count(*), sum(gross_actual), sum(gross_blended), sum(revenue_blended)
        FROM ({sql_definition("revenue_mart")}) GROUP BY 1, 2
    """
    expected = []
    for (cutoff,) in sql_rows(
        messy_tables, "SELECT DISTINCT last_day(load_date) FROM payment"
    ):
        load_filters = dict.fromkeys((DELIVERY, PAYMENTS), f"load_date <= '{cutoff}'")
        expected += [
            (cutoff.replace(day=1), *row)
            for row in sql_rows(messy_tables, totals_sql, only=load_filters)
        ]
    for session in (spark, scaled_spark):
        assert_same_rows(revenue_vintages(session, messy_tables), expected)


def test_cent_allocation_is_exact_at_column_type_limits(spark, tmp_path):
    units = {"a": 3_000_000_000_000_000_001, "b": 4_999_999_999_999_999_993, "c": 7}
    delivery = records(
        "app_id impressions", *units.items(), flight_id=1, **JANUARY_VIDEO
    )
    payments = [invoice("1", "RV", "-9999999999999999.99", 0)] * 23
    cents = 23 * 999_999_999_999_999_999
    total_units = sum(units.values())
    shares = {app: cents * count // total_units for app, count in units.items()}
    for app in sorted(units, key=lambda app: -(cents * units[app] % total_units))[
        : cents - sum(shares.values())
    ]:
        shares[app] += 1
    result_df = allocation_in_cents(
        spark,
        write_tables(
            tmp_path, example_lookups() | {DELIVERY: delivery, PAYMENTS: payments}
        ),
    )
    assert {row.app_name: -100 * row.gross for row in result_df.collect()} == shares


def test_remainder_cents_break_ties_by_name_and_skip_apps_without_units(
    spark, tmp_path
):
    delivery = records(
        "app_id impressions",
        ("b", 1),
        ("a", 1),
        ("C", 1),
        ("z", -1),
        flight_id=1,
        **JANUARY_VIDEO,
    )
    source = write_tables(
        tmp_path,
        example_lookups()
        | {DELIVERY: delivery, PAYMENTS: [invoice("1", "RV", "0.02", 0)]},
    )
    expected = [("C", Decimal("0.01")), ("a", Decimal("0.01")), ("b", Decimal(0))]
    assert_same_rows(
        allocation_in_cents(spark, source).select("app_name", "gross"), expected
    )


def test_malformed_invoice_keys_are_repaired(spark, tmp_path):
    expected_repairs = {
        ("RK-0010-2", " rv "): ("10", "RV", True),
        ("000", "rv"): ("0", "RV", False),
        ("0" + "9" * 30, "ßv"): ("9" * 30, "ßV", False),
        ("١٠", None): (None, None, False),
    }
    payments = [invoice(*key, 1, 1) for key in [*expected_repairs, ("10", "RV")]]
    result_df = invoice_key_repair(
        spark, write_tables(tmp_path, revenue_example() | {PAYMENTS: payments})
    )
    assert_same_rows(
        result_df.drop("period1", "amount"),
        [(*key, *repair) for key, repair in expected_repairs.items()],
    )


def test_fuzzy_matching_compares_full_names_within_month(spark, tmp_path):
    # The misspelt names are synthetic.
    long_prefix = "зимняя распродажа " * 110
    delivery = records(
        "flight_id campaign date",
        (5, "Café Crème", day(1, 5)),
        (3, "Café Crèmes", day(1, 5)),
        (1, "Other month", day(2, 5)),
        (7, long_prefix + "one", day(1, 5)),
        (6, long_prefix + "twelve", day(1, 5)),
        (2, "!!!", day(1, 5)),
    )
    matches = {
        "CAFÉ-crème!": (5, 0),
        "Café Crèmex": (3, 1),
        "cafe creme": (5, 2),
        "kafe creme": (None, None),
        "Other month": (None, None),
        long_prefix[1:] + "ne": (7, 2),
        "???": (None, None),
        None: (None, None),
    }
    payments = [invoice("n/a", "RV", 1, 1, rk_name=name) for name in matches] + [
        invoice("1", "RV", 1, 1, rk_name="x")
    ]
    result_df = invoice_name_matching(
        spark, write_tables(tmp_path, {DELIVERY: delivery, PAYMENTS: payments})
    )
    assert_same_rows(
        result_df.select("rk_name", "flight_id", "distance"),
        [(name, *match) for name, match in matches.items()],
    )


def test_rerun_overwrites_monthly_statements(spark, tmp_path):
    rows = revenue_example()
    target = tmp_path / "statements"
    columns = ("month", "settled", "pending", "settled_to_date")
    pending_df = developer_statements(
        spark, write_tables(tmp_path / "first", rows), str(target)
    )
    assert_same_rows(
        pending_df.select(*columns),
        [(day(1, 1), 1040.0, 0.0, 1040.0), (day(2, 1), 0.0, 112.0, 1040.0)],
    )
    rows[PAYMENTS].append(february_invoice())
    settled_df = developer_statements(
        spark, write_tables(tmp_path / "second", rows), str(target)
    )
    assert_same_rows(
        settled_df.select(*columns),
        [(day(1, 1), 1040.0, 0.0, 1040.0), (day(2, 1), 160.0, 0.0, 1200.0)],
    )
    assert sorted(partition.name for partition in target.glob("month=*")) == [
        "month=2024-01-01",
        "month=2024-02-01",
    ]
    del rows[DELIVERY][5]
    after_delete_df = developer_statements(
        spark, write_tables(tmp_path / "third", rows), str(target)
    )
    assert_same_rows(
        after_delete_df.select(*columns), [(day(1, 1), 1040.0, 0.0, 1040.0)]
    )


def test_scenarios_use_configured_formats_and_shares(spark, tmp_path):
    source = write_tables(tmp_path, revenue_example())
    result_df = platform_share_scenarios(
        spark, source, share_percents=[60], rules=Rules(shared_formats=("Banner",))
    )
    assert_same_rows(
        result_df,
        [
            (60, day(1, 1), "no data", 270.0, 180.0),
            (60, day(2, 1), "no data", 81.0, 54.0),
        ],
    )


def test_audit_sample_is_drawn_from_invoiced_rows_and_estimates_total(
    spark, sample_tables
):
    invoiced_sql = f"""
        SELECT id, date, flight_id, format, gross_actual FROM ({sql_definition("payment_allocation")})
        WHERE gross_actual > 0
    """
    population = sql_rows(sample_tables, invoiced_sql)
    total = sum(row[4] for row in population)
    sample = revenue_audit_sample(spark, sample_tables).collect()
    assert Counter(row[:4] for row in sample) <= Counter(row[:4] for row in population)
    assert len(sample) == pytest.approx(
        sum(min(1, 1000 * row[4] / total) for row in population), abs=120
    )
    assert sum(row.weighted_gross for row in sample) == pytest.approx(total, rel=0.12)
    assert all(
        row.probability == pytest.approx(min(1, 1000 * row.gross_actual / total))
        for row in sample
    )


def test_sampling_is_proportional_for_duplicates_and_deterministic_per_seed(spark):
    df = spark.range(9001).selectExpr(
        "if(id < 3000, 0, id) AS id", "if(id = 9000, 1000.0D, 1.0D) AS gross_actual"
    )
    sample = sample_by_gross(df, size=100, seed=1).collect()
    counts_by_id = Counter(row.id for row in sample)
    assert (counts_by_id[0], counts_by_id[9000]) == (30, 1)
    assert_same_rows(sample_by_gross(df.repartition(5), size=100, seed=1), sample)
    assert set(sample_by_gross(df, size=100, seed=2).collect()) != set(sample)
