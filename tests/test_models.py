"""Test fitted models against brute-force references and holdout baselines, and check for data leakage."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adtally import Inputs
from adtally.definitions import sql_definition
from adtally.models import clicks, invoices
from adtally.models.apps import app_format_recommendations, app_segments
from adtally.models.late_delivery import delivery_nowcast
from adtally.models.request_split import balanced_request_split
from adtally.models.requests import request_volume_forecast
from adtally.sources.schemas import AUDIENCE, DELIVERY, FORMATS, PAYMENTS, REQUESTS
from adtally.sources.workspace import materialize
from tests.support.compare import assert_same_rows, run_sql, sql_rows
from tests.support.examples import invoice, example_lookups
from tests.support.tables import day, records, write_tables

VALID_CLICKS_FILTER = "impressions > 0 AND clicks BETWEEN 0 AND impressions"
CAMPAIGN_KEY = ["flight_id", "billing_format", "month"]


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def solve_split(cells: dict, target_share: float) -> list[tuple]:
    """Solve one day's request split by bisection over all cells.

    ``cells`` maps each key to (requests, Model X impressions, Model X02 impressions).
    """
    requests, x_impressions, x02_impressions = np.array(
        list(cells.values()), dtype=float
    ).T
    low, high = -200.0, 200.0
    for _ in range(200):
        mid = (low + high) / 2
        x_requests = (
            requests
            * (1 + x_impressions)
            / (1 + x_impressions + np.exp(mid) * (1 + x02_impressions))
        )
        low, high = (
            (mid, high)
            if x_requests.sum() > target_share * requests.sum()
            else (low, mid)
        )
    return [
        (*key, int(total), float(allocated))
        for key, total, allocated in zip(cells, requests, x_requests)
    ]


def test_balanced_split_matches_reference_bisection(spark, messy_tables):
    def build_sum_sql(model: str, column: str) -> str:
        model_filter = (
            f"eid2 IN (SELECT eid2 FROM model_mapping WHERE model = '{model}')"
        )
        return (
            f"ifnull(sum({column}) FILTER ({column} > 0 AND {model_filter}), 0)::BIGINT"
        )

    cells_sql = f"""
        SELECT date, pad_id, block_id, ifnull(app_id, 'no data'), {build_sum_sql("Model X", "requests")} AS asked,
               {build_sum_sql("Model X", "impressions")}, {build_sum_sql("Model X02", "impressions")}
        FROM (FROM requests_report UNION ALL BY NAME FROM impressions_report) GROUP BY 1, 2, 3, 4 HAVING asked > 0
    """
    shares_sql = """
        SELECT server_received_date, sum(active_users) FILTER (model = 'Model X') / sum(active_users) FROM xau_b2b2c
        WHERE metric = 'dau' AND model IN ('Model X', 'Model X02') AND active_users > 0 GROUP BY 1
    """
    cells_by_date = defaultdict(dict)
    share_by_date = dict(sql_rows(messy_tables, shares_sql))
    for row in (row for row in sql_rows(messy_tables, cells_sql) if None not in row):
        cells_by_date[row[0]][row[:4]] = row[4:]
    expected = [
        row
        for date in cells_by_date
        for row in solve_split(cells_by_date[date], share_by_date.get(date) or 1)
    ]
    assert_same_rows(
        balanced_request_split(spark, messy_tables),
        [(*row, row[4] - row[5]) for row in expected],
    )


def test_balanced_split_handles_extreme_impression_ratios(spark, tmp_path):
    defaults = {"date": day(1, 1), "pad_id": 1, "block_id": 1}
    cells = {"a": (10**12, 10**15, 0), "b": (3, 0, 10**17), "c": (10**6, 7, 9)}
    users = [("Model X", 1), ("Model X02", 999)]
    tables = example_lookups() | {
        AUDIENCE: records(
            "model active_users", *users, server_received_date=day(1, 1), metric="dau"
        ),
        REQUESTS: [
            {"app_id": app, "eid2": "ex", "requests": counts[0], **defaults}
            for app, counts in cells.items()
        ],
        DELIVERY: [
            {"app_id": app, "eid2": device, "impressions": count, **defaults}
            for app, counts in cells.items()
            for device, count in zip(("ex", "ex2"), counts[1:])
        ],
    }
    result_df = balanced_request_split(spark, write_tables(tmp_path, tables)).select(
        "app_id", "requests", "x_requests"
    )
    assert_same_rows(
        result_df, solve_split({(app,): counts for app, counts in cells.items()}, 0.001)
    )


@pytest.mark.parametrize(("session", "sweeps"), [("spark", 10), ("scaled_spark", 2)])
def test_click_factors_match_row_level_fit(request, messy_tables, session, sweeps):
    columns = "flight_id::VARCHAR AS campaign, app_id AS app, pad_id, block_id, impressions, clicks"
    pdf = sql_to_pandas(
        messy_tables,
        f"SELECT {columns} FROM impressions_report WHERE {VALID_CLICKS_FILTER}",
    ).dropna()
    placements = pdf.groupby(["pad_id", "block_id"])
    baseline = (
        pdf["impressions"]
        * placements["clicks"].transform("sum")
        / placements["impressions"].transform("sum")
    )
    other_factor = 1.0
    totals = {
        dim: pdf.groupby(dim)[["impressions", "clicks"]].sum()
        for dim in ("campaign", "app")
    }
    for dim in ("campaign", "app") * sweeps:
        totals[dim]["factor"] = (totals[dim]["clicks"] + 10) / (
            (baseline * other_factor).groupby(pdf[dim]).sum() + 10
        )
        other_factor = pdf[dim].map(totals[dim]["factor"])
    result_df = clicks.click_rate_factors(
        request.getfixturevalue(session), messy_tables, sweeps=sweeps
    )
    assert_same_rows(
        result_df, [(dim, *row) for dim in totals for row in totals[dim].itertuples()]
    )


def test_click_model_beats_overall_ctr_baseline_and_reloads(
    spark, sample_tables, tmp_path
):
    result_df = clicks.click_rate_model(spark, sample_tables, str(tmp_path))
    split_sql = f"(SELECT *, max(date) OVER () - date < 28 AS held_out FROM impressions_report WHERE {VALID_CLICKS_FILTER})"
    holdout_sql = f"""
        SELECT flight_id, pad_id, block_id, eid2, app_id, sum(impressions)::BIGINT, sum(clicks)::BIGINT
        FROM {split_sql} WHERE held_out GROUP BY ALL
    """
    assert_same_rows(
        result_df.drop("predicted_ctr"), sql_rows(sample_tables, holdout_sql)
    )
    ((overall_ctr,),) = sql_rows(
        sample_tables,
        f"SELECT sum(clicks) / sum(impressions) FROM {split_sql} WHERE NOT held_out",
    )
    pdf = result_df.toPandas()

    def log_loss(ctr):
        return -(
            pdf["clicks"] * np.log(ctr)
            + (pdf["impressions"] - pdf["clicks"]) * np.log(1 - ctr)
        ).sum()

    assert log_loss(pdf["predicted_ctr"]) < 0.93 * log_loss(overall_ctr)
    loaded_model = clicks.load_click_model(spark, str(tmp_path))
    assert_same_rows(
        clicks.predict_clicks(loaded_model, result_df.drop("predicted_ctr")), result_df
    )


def test_click_model_predicts_unseen_feature_combinations(spark, tmp_path):
    def make_row(date, flight_id, app_id):
        ctr = 0.01 * (3 if flight_id is None else 1) * (2 if app_id == "a" else 1)
        return date, flight_id, app_id, 10**6, int(ctr * 10**6)

    train_rows = [
        make_row(day(1, 1), flight_id, app_id)
        for flight_id in (1, 2, None)
        for app_id in ("a", None)
    ] * 2
    invalid_rows = [
        (day(1, 1), 1, "a", 5, 10**6),
        (day(1, 1), 1, "a", -5, 0),
        (None, 1, "a", 10**9, 0),
    ]
    holdout_rows = [make_row(day(3, 1), None, "a"), make_row(day(3, 1), 9, "new")]
    columns = "date flight_id app_id impressions clicks"
    delivery = records(columns, *train_rows, *invalid_rows, eid2="old") + records(
        columns, *holdout_rows, eid2="new"
    )
    result_df = clicks.click_rate_model(
        spark, write_tables(tmp_path, {DELIVERY: delivery})
    )
    ctr_by_app = dict(result_df.select("app_id", "predicted_ctr").collect())
    assert ctr_by_app == pytest.approx({"a": 0.06, "new": 0.025}, rel=0.01)


def test_holdout_clicks_do_not_leak_into_training(spark, scaled_spark, messy_tables):
    inputs = Inputs(scaled_spark, messy_tables)
    inflated_clicks = F.expr(
        f"if(date > '2024-04-01' AND {VALID_CLICKS_FILTER}, impressions, clicks)"
    )
    modified_df = inputs.delivery.withColumn("clicks", inflated_clicks)
    result_df = clicks.click_rate_model(
        scaled_spark, inputs.replace({DELIVERY: modified_df})
    )
    assert_same_rows(
        result_df.drop("clicks"),
        clicks.click_rate_model(spark, messy_tables).drop("clicks"),
    )
    assert all(0 < row.predicted_ctr < 1 for row in result_df.collect())


def test_price_model_beats_last_price_baseline_and_reloads(
    spark, sample_tables, tmp_path
):
    examples = sql_to_pandas(
        sample_tables,
        f"""SELECT *, campaign_gross::DOUBLE AS gross FROM ({sql_definition("invoice_reconciliation")})
        WHERE status = 'allocated' AND campaign_units > 0 AND campaign_gross > 0""",
    ).assign(actual_price=lambda pdf: pdf["gross"] / pdf["campaign_units"])
    is_latest = examples["month"] == examples["month"].max()
    monthly_totals = (
        examples[~is_latest]
        .groupby(["billing_format", "month"])[["gross", "campaign_units"]]
        .sum()
    )
    last_price = (
        (monthly_totals["gross"] / monthly_totals["campaign_units"])
        .groupby("billing_format")
        .last()
    )
    result_df = invoices.unit_price_model(spark, sample_tables, str(tmp_path))
    assert_same_rows(
        result_df.drop("predicted_price"),
        examples[is_latest][result_df.columns[:-1]].itertuples(index=False),
    )
    result_pdf = result_df.toPandas()
    model_error, baseline_error = (
        np.log(predicted / result_pdf["actual_price"]).abs().mean()
        for predicted in (
            result_pdf["predicted_price"],
            result_pdf["billing_format"].map(last_price),
        )
    )
    assert model_error < 0.8 * baseline_error
    loaded_model = invoices.load_price_model(spark, str(tmp_path))
    scored_df = invoices.predict_prices(
        loaded_model, invoices.campaign_months(spark, sample_tables)
    )
    assert result_df.join(scored_df, [*CAMPAIGN_KEY, "predicted_price"]).count() == len(
        result_pdf
    )


def test_invoicing_model_ranks_invoiced_campaigns_higher_and_reloads(
    spark, sample_tables, tmp_path
):
    result_df = invoices.invoice_likelihood_model(
        spark, sample_tables, str(tmp_path / "model")
    )
    holdout_sql = f"""
        SELECT flight_id, billing_format, month, invoice_lines > 0 FROM ({sql_definition("invoice_reconciliation")})
        WHERE delivery_rows > 0 AND status <> 'incomplete_key' AND month <= (SELECT max(month_end) FROM payment)
        QUALIFY month = max(month) OVER ()
    """
    assert_same_rows(
        result_df.drop("probability"), sql_rows(sample_tables, holdout_sql)
    )
    result_pdf = result_df.toPandas()
    probabilities = result_pdf["probability"].to_numpy()
    margins = np.subtract.outer(
        probabilities[result_pdf["invoiced"]], probabilities[~result_pdf["invoiced"]]
    )
    assert (1 + np.sign(margins).mean()) / 2 > 0.8
    features_df = invoices.with_invoicing_features(
        invoices.campaign_months(spark, sample_tables)
    )
    scored_df = invoices.predict_invoicing(
        invoices.load_likelihood_model(spark, str(tmp_path / "model")), features_df
    )
    assert result_df.join(scored_df, [*CAMPAIGN_KEY, "probability"]).count() == len(
        result_pdf
    )


@pytest.fixture(scope="module")
def planted_deals(tmp_path_factory):
    """Write synthetic delivery and payment tables with known prices.

    Even-numbered campaigns pay twice as much, banners pay half as much, and every fifth campaign has no invoices.
    One invoice is inflated tenfold to simulate a data entry error.
    """
    delivery, payments = [], []
    for flight_id, month, (pad_id, billing_format) in product(
        range(40), (1, 2, 3, 4), ((1, "RV"), (2, "BN"))
    ):
        delivery.append(
            (flight_id, day(month, 5), pad_id, "Com" if flight_id % 5 else None, 100)
        )
        if flight_id % 5:
            gross = (
                (200 - 100 * (flight_id % 2))
                // pad_id
                * (10 if (flight_id, month, pad_id) == (1, 3, 1) else 1)
            )
            dates = {"period1": day(month, 1), "month_end": day(month, 28)}
            payments.append(invoice(str(flight_id), billing_format, gross, 0, **dates))
    delivery += [
        (None, day(4, 5), 1, "Com", 7),
        (1, None, 1, "Com", 7),
        (1, day(4, 5), 1, "Com", None),
    ]
    payments += [invoice("n/a", "RV", 10**6, 0), invoice("5", "RV", -50, 0)]
    rows = records(
        "flight_id date pad_id income_source impressions", *delivery, block_id=1
    )
    return write_tables(
        tmp_path_factory.mktemp("deals"),
        example_lookups() | {DELIVERY: rows, PAYMENTS: payments},
    )


def test_price_model_recovers_known_prices_despite_outlier_invoice(
    spark, planted_deals
):
    predictions = invoices.unit_price_model(spark, planted_deals).collect()
    assert len(predictions) == 64
    assert all(
        row.predicted_price == pytest.approx(row.actual_price, rel=0.06)
        for row in predictions
    )


def test_invoicing_model_separates_self_promotion_from_paid_campaigns(
    spark, planted_deals
):
    predictions = invoices.invoice_likelihood_model(spark, planted_deals).collect()
    assert len(predictions) == 80
    assert all(
        row.probability == pytest.approx(float(row.invoiced), abs=0.1)
        for row in predictions
    )


@pytest.mark.parametrize(
    "model", [invoices.unit_price_model, invoices.invoice_likelihood_model]
)
def test_holdout_invoices_do_not_leak_into_training(spark, small_tables, model):
    inputs = Inputs(spark, small_tables)
    is_holdout = F.coalesce(F.col("period1") >= day(4, 1), F.lit(False))
    modified_df = inputs.payments.where(
        ~is_holdout | (F.hash("id_im") % 3 != 0)
    ).withColumn("amount", F.when(is_holdout, 7).otherwise(F.col("amount")))
    expected, actual = (
        {row[:3]: row[-1] for row in model(spark, source).collect()}
        for source in (inputs, inputs.replace({PAYMENTS: modified_df}))
    )
    common_keys = expected.keys() & actual.keys()
    assert len(common_keys) > 10
    assert [actual[key] for key in common_keys] == pytest.approx(
        [expected[key] for key in common_keys]
    )


def test_invoicing_model_can_be_retrained_to_same_path(spark, planted_deals, tmp_path):
    with pytest.raises(FileNotFoundError):
        invoices.load_likelihood_model(spark, str(tmp_path))
    features_df = materialize(
        invoices.with_invoicing_features(invoices.campaign_months(spark, planted_deals))
    )
    first_model, second_model = (
        invoices.train_likelihood_model(features_df, str(tmp_path)) for _ in range(2)
    )
    assert (
        invoices.load_likelihood_model(spark, str(tmp_path)).uid
        == second_model.uid
        != first_model.uid
    )


def test_request_forecast_beats_recent_mean_baseline(spark, large_tables):
    daily_sql = """
        SELECT ifnull(adv_format1, 'no data') AS format, date, sum(requests)::BIGINT AS requests
        FROM requests_report LEFT JOIN adv_format_mapping USING (pad_id, block_id) WHERE date IS NOT NULL GROUP BY ALL
    """
    actual = (
        sql_to_pandas(large_tables, daily_sql)
        .pivot(index="date", columns="format", values="requests")
        .fillna(0)
    )
    forecast = (
        request_volume_forecast(spark, large_tables)
        .toPandas()
        .pivot(index="date", columns="format")
    )
    assert (forecast["requests"] == actual[-14:]).all(axis=None)
    model_error = (actual[-14:] - forecast["predicted_requests"]).abs().sum().sum()
    baseline_error = (actual[-14:] - actual[-42:-14].mean()).abs().sum().sum()
    assert model_error < 0.65 * baseline_error


def test_request_forecast_extrapolates_trend_and_weekly_seasonality_without_leakage(
    spark, tmp_path
):
    expected = {
        day(1, 1) + timedelta(n): (1000 + 5 * n) * (2 if n % 7 > 4 else 1)
        for n in range(84)
    }
    rows = [
        (date, 1, count if date < day(3, 11) else 1) for date, count in expected.items()
    ]
    rows += [(day(3, 20), 2, 50), (None, 1, 10**9), (day(2, 1), 1, None)]
    data_dir = write_tables(
        tmp_path,
        example_lookups()
        | {REQUESTS: records("date pad_id requests", *rows, block_id=1)},
    )
    predictions = request_volume_forecast(spark, data_dir).collect()
    assert len(predictions) == 28
    for row in predictions:
        assert row.predicted_requests == pytest.approx(
            expected[row.date] if row.format != "Banner" else 0, rel=0.01
        )


def test_nowcast_recovers_daily_totals_with_constant_lag_distribution(spark, tmp_path):
    arrivals = [
        (day(1, n), day(1, n + lag), n * weight)
        for n in range(2, 10)
        for lag, weight in ((-1, 1), (1, 7), (3, 2))
    ]
    arrivals = [row for row in arrivals if row[1] <= day(1, 10)] + [
        (None, day(1, 5), 99),
        (day(1, 2), day(1, 4), None),
    ]
    tables = example_lookups() | {
        DELIVERY: records("date load_date impressions", *arrivals, pad_id=2, block_id=1)
    }
    assert_same_rows(
        delivery_nowcast(spark, write_tables(tmp_path, tables), settle_days=4).drop(
            "format"
        ),
        [
            (day(1, 7), 70, 1.0, 70.0),
            (day(1, 8), 64, 0.8, 80.0),
            (day(1, 9), 72, 0.8, 90.0),
        ],
    )


def test_nowcast_is_closer_to_final_totals_than_partial_counts(spark, large_tables):
    partial_inputs = Inputs(spark, large_tables).restrict(
        [DELIVERY], F.col("load_date") <= day(3, 31)
    )
    daily_nowcast = (
        delivery_nowcast(spark, partial_inputs)
        .toPandas()
        .groupby("date")
        .sum(numeric_only=True)
    )
    actual = sql_to_pandas(
        large_tables,
        "SELECT date, sum(impressions)::BIGINT AS total FROM impressions_report GROUP BY 1",
    )
    errors = (
        daily_nowcast.sub(
            actual.set_index("date")["total"].reindex(daily_nowcast.index), axis=0
        )
        .abs()
        .sum()
    )
    assert errors["expected_impressions"] < 0.5 * errors["impressions"]


def test_app_segments_are_compact_and_centroids_are_saved(
    spark, sample_tables, tmp_path
):
    requests_sql = """
        SELECT app_id, ifnull(format, 'no data') AS format, sum(requests)::BIGINT AS requests FROM requests_report
        LEFT JOIN (SELECT pad_id, block_id, min(adv_format1) AS format FROM adv_format_mapping GROUP BY ALL)
            USING (pad_id, block_id)
        WHERE app_id IS NOT NULL AND requests > 0 GROUP BY 1, 2
    """
    requests = (
        sql_to_pandas(sample_tables, requests_sql)
        .pivot(index="app_id", columns="format", values="requests")
        .fillna(0)
    )
    profiles = requests.div(requests.sum(axis=1), axis=0)
    result_pdf = (
        app_segments(spark, sample_tables, str(tmp_path))
        .toPandas()
        .set_index("app_id")
        .sort_index()
    )
    centroids = profiles.groupby(result_pdf["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (result_pdf["requests"] == requests.sum(axis=1)).all()
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[range(len(result_pdf)), result_pdf["segment"]]
    )
    assert (distances.argmin(axis=1) == result_pdf["segment"]).mean() > 0.97
    assert (result_pdf["distance"] ** 2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    for row in spark.read.parquet(str(tmp_path)).collect():
        assert row.apps == (result_pdf["segment"] == row.segment).sum()
        assert [row.mean_profile[name] for name in centroids] == pytest.approx(
            list(centroids.loc[row.segment])
        )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each(spark, tmp_path, profiles):
    banner_counts = [0] * 200 + [1, 2, 3, 10**7][: profiles - 1]
    rows = [
        (f"app {n}", pad_id, count)
        for n, banners in enumerate(banner_counts)
        for pad_id, count in ((1, 10**6), (2, banners))
    ]
    data_dir = write_tables(
        tmp_path,
        example_lookups()
        | {REQUESTS: records("app_id pad_id requests", *rows, block_id=1)},
    )
    assignments = app_segments(spark, data_dir).collect()
    assert {row.segment for row in assignments} == set(range(profiles))
    assert max(row.distance for row in assignments) < 1e-12


def test_recommendations_recover_held_out_formats(spark, tmp_path):
    rng = random.Random(2)
    formats = ["Banner", "Rewarded Video", "Audio", "Fullscreen(COM)"]
    delivery, holdout = [], {}
    for i in range(40):
        primary_pad, secondary_pad = (0, 1) if i % 2 else (2, 3)
        impressions = rng.randrange(1000, 5000)
        delivery.append((f"app {i}", primary_pad, 10 * impressions))
        if i < 8:
            holdout[f"app {i}"] = (formats[secondary_pad], impressions)
        else:
            delivery.append((f"app {i}", secondary_pad, impressions))
    invalid_rows = [
        (None, 0, 0),
        ("app 0", 3, 0),
        ("app 1", 1, None),
        ("app 2", None, 50),
    ]
    tables = {
        FORMATS: records(
            "pad_id adv_format1 adv_format_com",
            *zip(range(4), formats, formats),
            block_id=1,
        ),
        DELIVERY: records(
            "app_id pad_id impressions",
            *delivery,
            *invalid_rows,
            block_id=1,
            flight_id=1,
            date=day(1, 5),
        ),
        PAYMENTS: [
            invoice("1", formats[pad_id], count, count) for _, pad_id, count in delivery
        ],
    }
    result_df = app_format_recommendations(
        spark, write_tables(tmp_path, tables), size=1
    )
    assert_same_rows(
        result_df.where(F.col("app_id").isin(*holdout)).select(
            "app_id", "format", "expected_gross", "expected_payout"
        ),
        [
            (app, name, float(impressions), 0.8 * impressions)
            for app, (name, impressions) in holdout.items()
        ],
    )
