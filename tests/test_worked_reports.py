"""Test reports and data quality checks on small synthetic tables against hand-calculated expected rows.

Unless a case overrides them, the revenue example uses the following prices. In January, video earns 1 per
impression and 3 per completed view, and banners earn 0.5. The seller's share is 30% for video and 10% for
banners, and the platform keeps 20% of net video revenue. February is forecast.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import pytest

from adtally.finance import forecasts, prices, reconciliation
from adtally.quality import billing, lookups, marts, sources, traffic
from adtally.reports import apps, campaigns, revenue
from adtally.sources.schemas import (
    AUDIENCE,
    DELIVERY,
    FORMATS,
    MODELS,
    PAYMENTS,
    REQUESTS,
    TERMS,
)
from tests.support.compare import assert_same_rows
from tests.support.examples import (
    february_invoice,
    invoice,
    revenue_example,
    traffic_example,
)
from tests.support.tables import (
    BILLED_BY_IMPRESSIONS,
    BILLED_BY_VIEWS,
    Rows,
    day,
    records,
    write_tables,
)

JAN, FEB, MAR = day(1, 1), day(2, 1), day(3, 1)
VIDEO = "Rewarded Video"


class Case(NamedTuple):
    job: Callable
    tables: Rows
    expected: Sequence[tuple]
    columns: str = "*"
    where: str = "true"


def with_extra_rows(tables: Rows, table_name: str, rows: Sequence[dict]) -> Rows:
    return {**tables, table_name: [*tables.get(table_name, []), *rows]}


def make_banner_tables(amounts: Sequence[int]) -> Rows:
    """Build tables where campaign n has 100 banner impressions in app n, invoiced at amounts[n] with no seller share."""
    campaign_apps = [(n, f"app {n:02d}") for n in range(len(amounts))]
    return revenue_example() | {
        DELIVERY: records(
            "flight_id app_id",
            *campaign_apps,
            date=day(1, 5),
            pad_id=2,
            block_id=1,
            impressions=100,
        ),
        PAYMENTS: [
            invoice(str(n), "BN", amount, amount) for n, amount in enumerate(amounts)
        ],
    }


EXAMPLE = revenue_example()
SETTLED = with_extra_rows(EXAMPLE, PAYMENTS, [february_invoice()])
UNDATED = with_extra_rows(
    EXAMPLE,
    DELIVERY,
    records("pad_id impressions", (2, 0), block_id=1, eid2="ex2", load_date=JAN),
)

REVENUE_CASES = {
    "cpm counts unpaid impressions and is null without money or impressions": Case(
        partial(revenue.effective_cpm, grains=["month"]),
        UNDATED,
        [
            ("month", JAN, VIDEO, "b2c", 1500, 1600.0, 1600 / 1.5),
            ("month", JAN, "Banner", "b2c", 2000, 500.0, 250.0),
            ("month", FEB, VIDEO, "b2c", 200, 200.0, 1000.0),
            ("month", FEB, "Banner", "b2c", 800, 150.0, 187.5),
            ("month", FEB, "no data", "b2c", 100, None, None),
            ("month", None, "Banner", "b2b2c", 0, None, None),
        ],
    ),
    "a week across two months breaks down alike by every dimension": Case(
        revenue.revenue_breakdown,
        UNDATED,
        [
            *(
                (day(1, 29), label, None, 135.0, 135.0, 150.0)
                for label in ("Banner", "Display", "Model X", "30")
            ),
            *(
                (day(1, 29), label, None, 135.0, 135.0, 150.0)
                for label in ("no data", "b2c")
            ),
            (day(1, 29), "40", None, None, None, None),
            *(
                (None, label, *[None] * 4)
                for label in (
                    "Banner",
                    "Display",
                    "Model X02",
                    "b2b2c",
                    *["no data"] * 2,
                )
            ),
        ],
        "period_start label revenue_actual revenue_forecast revenue_blended gross_blended",
        "grain = 'week' AND (period_start = '2024-01-29' OR period_start IS NULL)",
    ),
    "subtotals count each campaign once": Case(
        revenue.revenue_subtotals,
        UNDATED,
        [
            (None, 15, 3500, 4, 2100.0, 710.0),
            (VIDEO, 11, 1500, 2, 1600.0, 260.0),
            ("Banner", 11, 2000, 2, 500.0, 450.0),
        ],
        "format totalled impressions campaigns gross_blended revenue_blended",
        "totalled IN (11, 15) AND NOT month <=> '2024-02-01'",
    ),
    "month to date restarts and has no comparison before the calendar": Case(
        revenue.revenue_month_to_date,
        with_extra_rows(
            EXAMPLE, DELIVERY, records("date", (day(2, 12),), load_date=MAR)
        ),
        [
            *(
                (day(1, 11), 0.0, 0.0, None),
                (day(1, 12), 450.0, 450.0, None),
                (FEB, 135.0, 135.0, None),
            ),
            *((day(2, 11), 0.0, 135.0, 0.0), (day(2, 12), 0.0, 135.0, 450.0)),
        ],
        "date revenue month_to_date previous_month_to_date",
        "format = 'Banner' AND day(date) IN (1, 11, 12)",
    ),
    "filter values skip null dates": Case(
        revenue.dashboard_filter_values,
        UNDATED,
        [
            ("channel", "b2c", 9, 4600, day(1, 10), day(2, 6)),
            ("channel", "b2b2c", 1, 0, None, None),
        ],
        where="dimension = 'channel'",
    ),
    "unfilled requests are never negative": Case(
        revenue.unfilled_request_value,
        EXAMPLE
        | {
            REQUESTS: records(
                "pad_id requests", (1, 1000), (2, 5000), date=JAN, block_id=1, eid2="ex"
            )
        },
        [
            *(
                (VIDEO, "Model X", 1000, 0, 1600.0, 0.0),
                ("Banner", "Model X", 5000, 3000, 100.0, 750.0),
            ),
            *(
                (VIDEO, "Model X02", 0, 0, None, None),
                ("Banner", "Model X02", 0, 0, None, None),
            ),
        ],
        "format model requests unfilled gross_per_1000_requests unfilled_value",
        "month = '2024-01-01'",
    ),
    "a scorecard takes the latest name and has no cost without clicks": Case(
        campaigns.campaign_scorecard,
        with_extra_rows(
            EXAMPLE,
            DELIVERY,
            records(
                "date campaign",
                (None, "Zed"),
                (day(1, 20), "New"),
                (day(1, 20), "Last"),
                flight_id=10,
                clicks=0,
            ),
        ),
        [
            (
                "10",
                "New",
                day(1, 10),
                day(2, 5),
                3,
                0,
                1200,
                0,
                1200.0,
                260.0,
                0.0,
                1000.0,
                None,
            )
        ],
        where="flight_id = '10'",
    ),
}

APP_CASES = {
    "the top ten apps tie by id and share the total of all": Case(
        apps.top_apps_by_revenue,
        make_banner_tables([5] * 11 + [45]),
        [
            (1, "app 11", 45.0, 0.45),
            *((n + 2, f"app {n:02d}", 5.0, 0.05) for n in range(9)),
        ],
        "place app_id revenue_blended share",
    ),
    "the core ends once four fifths are reached": Case(
        apps.app_revenue_concentration,
        make_banner_tables([10, 55, 25, 10, 0, -5]),
        [
            ("app 01", 1, 0.55, True),
            ("app 02", 2, 0.8, True),
            ("app 00", 3, 0.9, False),
            ("app 03", 4, 1.0, False),
        ],
        "app_id place cumulative_share core",
    ),
    "rolling sums span calendar days and not rows": Case(
        apps.app_rolling_metrics,
        {
            REQUESTS: records("date requests", (JAN, 100), (None, 5)),
            DELIVERY: records(
                "date impressions clicks",
                (JAN, 10, 1),
                (day(1, 7), 30, None),
                (day(1, 8), 20, 5),
            ),
        },
        [
            ("no data", JAN, 100, 10, 1, 0, 0.1, 0.1),
            ("no data", day(1, 7), 100, 40, 1, 0, 0.4, 0.025),
            ("no data", day(1, 8), 0, 50, 5, 10, None, 0.1),
        ],
    ),
    "a cohort keeps its empty months and counts returners": Case(
        apps.app_cohort_retention,
        {
            REQUESTS: records(
                "app_id date requests",
                ("a", JAN, 1),
                ("b", JAN, 2),
                ("b", FEB, 0),
                ("a", MAR, 7),
            )
        },
        [(JAN, 0, 2, 2, 3, 1.0), (JAN, 1, 2, 0, 0, 0.0), (JAN, 2, 2, 1, 7, 0.5)],
    ),
}

FINANCE_CASES = {
    "a price is an outlier only beyond four times the median": Case(
        prices.campaign_price_outliers,
        make_banner_tables([24, 25, 80, 120, 400, 401, 0]),
        [
            (str(n), 6, 1.0, verdict)
            for n, verdict in enumerate(["low", *["usual"] * 4, "high"])
        ],
        "flight_id peers median_price verdict",
    ),
    "four prices are too few to judge": Case(
        prices.campaign_price_outliers,
        make_banner_tables([1, 1, 1, 900]),
        [("few_peers",)] * 4,
        "verdict",
    ),
    "the bridge divides a change into volume and price": Case(
        prices.price_volume_bridge,
        SETTLED,
        [("RV", None, FEB, 1000.0, -800.0, 60.0, 260.0)],
    ),
    "unbilled delivery takes an earlier price or none": Case(
        prices.unbilled_delivery_value,
        SETTLED,
        [
            ("30", "BN", FEB, None, 300, JAN, 0.5, 150.0),
            ("50", None, FEB, None, 100, None, None, None),
        ],
    ),
    "reconciliation gives the first status that applies": Case(
        reconciliation.invoice_reconciliation,
        with_extra_rows(EXAMPLE, PAYMENTS, [invoice(None, "BN", 1, 1)])
        | {
            TERMS: records(
                "flight_id", (20,), (30,), month_=JAN, measure=BILLED_BY_VIEWS
            )
        },
        [
            *(
                ("10", 2, 2, 1000, "allocated"),
                ("20", 1, 1, 200, "allocated"),
                ("30", 1, 1, 0, "no_units"),
            ),
            *(("40", 1, 0, 1000, "not_invoiced"), ("99", 0, 1, None, "no_delivery")),
            (None, 0, 1, None, "incomplete_key"),
        ],
        "flight_id delivery_rows invoice_lines campaign_units status",
        "month = '2024-01-01'",
    ),
    "the backtest knows only earlier prices": Case(
        forecasts.forecast_backtest,
        SETTLED,
        [
            (JAN, VIDEO, 1200, 1600.0, None, None, None, None),
            (FEB, VIDEO, 200, 260.0, 1.0, 200.0, 200 / 260, 60.0),
        ],
        where=f"format = '{VIDEO}'",
    ),
    "the corrected forecast stays within a measure and pays no seller for self-promotion": Case(
        forecasts.revenue_forecast_corrected,
        EXAMPLE,
        [
            (FEB, "10", "RV", None, JAN, 1.0, 0.2, 200.0, 40.0, 32.0, 128.0),
            (FEB, "30", "BN", None, JAN, 0.5, 0.1, 150.0, 15.0, 135.0, 0.0),
            (FEB, "40", "BN", None, JAN, 0.5, 0.1, 0.0, 0.0, 0.0, 0.0),
            (FEB, "50", *[None] * 9),
        ],
    ),
    "the corrections move only forecast money": Case(
        forecasts.forecast_rule_impact,
        EXAMPLE,
        [
            *(
                (JAN, VIDEO, 260.0, 260.0, 300.0, 300.0),
                (JAN, "Banner", 450.0, 450.0, 50.0, 50.0),
            ),
            *(
                (FEB, VIDEO, 28.0, 32.0, 60.0, 40.0),
                (FEB, "Banner", 135.0, 135.0, 40.0, 15.0),
            ),
            (FEB, "no data", None, None, None, None),
        ],
        "month format revenue_blended revenue_corrected seller_blended seller_corrected",
    ),
}

NOVEMBER = {"period1": date(2023, 11, 1), "month_end": date(2023, 11, 30)}
MISTYPED_YEAR = {"period1": date(2042, 4, 1), "month_end": date(2042, 4, 30)}

BILLING_CASES = {
    "lines that would move a cutoff are suspect": Case(
        billing.suspect_invoice_lines,
        {
            PAYMENTS: [
                invoice("sound", "RV", 10, 10, end_date=day(6, 30)),
                invoice("ties", "RV", -10, -8, **NOVEMBER, end_date=day(6, 30)),
                invoice("year", "RV", 10, 8, **MISTYPED_YEAR),
                invoice("booking", "RV", 10, 8, **NOVEMBER, end_date=date(2042, 1, 1)),
                invoice("endless", "RV", 10, 8, **NOVEMBER, end_date=None),
                invoice("month", "RV", 10, 8, month_end=day(1, 30)),
                invoice("swapped", "RV", 8, 10),
                invoice("signs", "RV", 10, -8),
                invoice("blank", "RV", 10, 8, amount=None),
                invoice("keyless", None, 8, 10),
            ]
        },
        [
            *(
                ("year", "future_month"),
                ("booking", "outlasting_booking"),
                ("endless", "no_end_date"),
            ),
            *(
                ("month", "wrong_month_end"),
                ("swapped", "net_above_gross"),
                ("signs", "opposite_signs"),
            ),
            *(("blank", "missing_money"), ("keyless", "incomplete_key")),
        ],
        "id_im problem",
    ),
    "terms are judged by what the mart bills": Case(
        billing.billing_terms_gaps,
        {
            DELIVERY: records(
                "flight_id", *zip(range(1, 10)), date=day(1, 9), income_source="Com"
            ),
            TERMS: records(
                "flight_id measure",
                *(
                    (1, BILLED_BY_VIEWS),
                    (1, None),
                    (2, BILLED_BY_VIEWS),
                    (2, BILLED_BY_VIEWS.upper()),
                    (3, BILLED_BY_VIEWS),
                    (3, BILLED_BY_IMPRESSIONS),
                ),
                *(
                    (4, f"{BILLED_BY_VIEWS} "),
                    (6, None),
                    (8, BILLED_BY_VIEWS),
                    (9, BILLED_BY_IMPRESSIONS),
                    (9, None),
                ),
                month_=JAN,
            )
            + records(
                "flight_id measure month_",
                (5, BILLED_BY_VIEWS, day(1, 15)),
                (8, None, day(1, 15)),
            ),
        },
        [*zip(range(1, 8), ["conflicting"] * 3 + ["ignored"] * 2 + ["missing"] * 2)],
        "flight_id status",
    ),
    "every invoiced campaign has a booking status": Case(
        billing.campaign_booking_status,
        {
            DELIVERY: records(
                "flight_id date impressions",
                *(
                    (1, day(2, 13), 1),
                    (2, day(2, 12), 1),
                    (3, day(1, 24), 1),
                    (4, day(1, 23), 1),
                    (5, day(2, 20), 1),
                ),
                *((6, day(2, 10), 1), (7, FEB, 0), (9, FEB, 1)),
            ),
            PAYMENTS: records(
                "id_im end_date",
                *(
                    ("1", MAR),
                    ("2", MAR),
                    ("3", day(1, 31)),
                    ("4", day(1, 31)),
                    ("5", FEB),
                    ("6", None),
                    ("7", MAR),
                ),
                *(("8", None), (None, MAR)),
            ),
        },
        [
            *(
                ("1", 7, "running"),
                ("2", 8, "stalled"),
                ("3", 7, "completed"),
                ("4", 8, "ended_early"),
            ),
            *(("5", 0, "overran"), ("6", 10, "open_ended")),
            *(("7", None, "never_delivered"), ("8", None, "never_delivered")),
        ],
        "flight_id idle_days status",
    ),
}


def make_request_series(
    app_id: str, history_days: int, latest_requests: int
) -> list[dict]:
    return records(
        "date requests",
        *(
            (day(1, 20 - n), 100 if n else latest_requests)
            for n in range(history_days + 1)
        ),
        app_id=app_id,
    )


QUALITY_CASES = {
    "nulls and invalid values are counted apart": Case(
        sources.source_validation,
        {
            AUDIENCE: records(
                "metric active_users", ("dau", 0), ("DAU", -1), (" ", None), (None, 5)
            )
        },
        [("metric", 4, 1, 2), ("active_users", 4, 1, 1), ("clicks", 0, 0, 0)],
        "column_name row_count null_count invalid_count",
        "column_name IN ('metric', 'active_users', 'clicks')",
    ),
    "copies may differ in their load date only": Case(
        sources.repeated_rows_report,
        {
            DELIVERY: records(
                "impressions load_date", (7, JAN), (7, JAN), (7, FEB), (8, FEB), id=1
            )
        },
        [(DELIVERY, None, 4, 1, 2, Decimal(14))],
    ),
    "lag quantiles are not interpolated": Case(
        sources.arrival_lag_profile,
        {
            REQUESTS: records(
                "load_date", *((day(1, n),) for n in range(1, 21)), date=day(1, 2)
            )
        },
        [(REQUESTS, JAN, 20, 8, 17, 18, 18)],
    ),
    "a conflict counts rows, variants and the delivery that it multiplies": Case(
        lookups.lookup_key_conflicts,
        with_extra_rows(EXAMPLE, MODELS, [EXAMPLE[MODELS][0], {"eid2": "ex"}, {}, {}]),
        [(MODELS, "ex", 3, 2, 9)],
    ),
    "a key with a null is unmapped": Case(
        lookups.unmapped_keys,
        traffic_example(),
        [
            (REQUESTS, "device", "ez", None, None, 1, 7, JAN, JAN),
            (REQUESTS, "placement", None, None, 1, 1, 7, JAN, JAN),
        ],
        where=f"table_name = '{REQUESTS}'",
    ),
    "tied votes go to the first format": Case(
        lookups.placement_mapping_suggestions,
        {
            FORMATS: EXAMPLE[FORMATS],
            REQUESTS: records(
                "pad_id adv_format",
                (1, "clip"),
                (2, "CLIP "),
                (7, "Clip"),
                (8, ""),
                block_id=1,
            ),
        },
        [(7, 1, "clip", "Banner", 1, 0.5), (8, 1, None, None, None, None)],
    ),
    "repeats in three lookups multiply in the revenue mart": Case(
        marts.mart_totals_audit,
        {
            table: rows * (2 if table in (MODELS, FORMATS, TERMS) else 1)
            for table, rows in EXAMPLE.items()
        },
        [
            (day(1, 10), 0, 0, 600, 2400, 2400, 1, 4, False),
            (day(1, 15), 0, 0, 500, 2000, 4000, 1, 8, False),
        ],
        where="date IN ('2024-01-10', '2024-01-15')",
    ),
    "only a sound audience has a share": Case(
        marts.audience_split_check,
        with_extra_rows(traffic_example(), AUDIENCE, traffic_example()[AUDIENCE][4:5]),
        [(JAN, "ok", 0.75, 600, 100, 6 / 7), (day(1, 2), "repeated", None, 0, 9, 0.0)],
    ),
    "an anomaly needs two weeks of history and more than five times the median": Case(
        traffic.request_anomalies,
        {
            REQUESTS: [
                *make_request_series("young", 13, 900),
                *(
                    row
                    for latest_requests in (19, 20, 500, 501)
                    for row in make_request_series(
                        str(latest_requests), 14, latest_requests
                    )
                ),
            ]
        },
        [
            ("19", day(1, 20), 19, 14, 100.0, "drop"),
            ("501", day(1, 20), 501, 14, 100.0, "spike"),
        ],
    ),
    "an app is suspect above three times its peers and ten expected clicks": Case(
        traffic.click_outlier_apps,
        {
            DELIVERY: records(
                "app_id pad_id clicks",
                *(
                    ("a", 1, 31),
                    ("peer", 1, 10),
                    ("b", 2, 30),
                    ("peer", 2, 10),
                    ("c", None, 90),
                    ("peer", None, 9),
                ),
                ("alone", 4, 99),
                impressions=128,
            )
        },
        [
            ("a", 128, 31, 10.0, 3.1, True),
            ("b", 128, 30, 10.0, 3.0, False),
            ("c", 128, 90, 9.0, 10.0, False),
        ],
        where="app_id <> 'peer'",
    ),
}

CASES = REVENUE_CASES | APP_CASES | FINANCE_CASES | BILLING_CASES | QUALITY_CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning."""

    def run_case(case: Case, data_dir) -> list:
        result_df = case.job(spark, write_tables(data_dir, case.tables))
        return result_df.filter(case.where).select(case.columns.split()).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_worked_case
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, CASES[name], tmp_path_factory.mktemp("case"))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_case(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
