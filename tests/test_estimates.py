"""Tests for approximate aggregates against exact results, and revenue change drivers against injected changes."""

import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest

from adtally import Inputs
from adtally.definitions import sql_definition
from adtally.reports.changes import (
    SEGMENT,
    explain_weekly_changes,
    revenue_change_drivers,
)
from adtally.reports.estimates import (
    approx_active_apps,
    approx_campaign_reach,
    approx_cpm_quantiles,
    estimate_active_apps,
)
from adtally.sources.schemas import DELIVERY
from tests.support.compare import assert_same_rows, run_sql, sql_rows
from tests.support.tables import day, make_dataframe, records


def assert_estimates_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key] == pytest.approx(exact[key], rel=0.04, abs=1) for key in exact
    )


@pytest.fixture(params=["messy_tables", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_campaign_reach_approximates_exact_counts(spark, folder):
    exact_sql = """
        SELECT flight_id, sum(impressions)::BIGINT, count(DISTINCT (app_id, space_id)),
               count(DISTINCT (app_id, space_id, pad_id, block_id, eid2))
        FROM impressions_report WHERE flight_id IS NOT NULL AND app_id IS NOT NULL AND impressions > 0 GROUP BY 1
    """
    estimates = approx_campaign_reach(spark, folder).collect()
    assert_estimates_close(
        {row[:2]: row[2:] for row in estimates},
        {row[:2]: row[2:] for row in sql_rows(folder, exact_sql)},
    )


def test_high_cardinality_reach_is_independent_of_duplicates_and_partitioning(spark):
    base_df = spark.range(60_000, numPartitions=1).selectExpr(
        "bigint(log10(id + 1)) AS flight_id",
        "string(id) AS app_id",
        "1L AS impressions",
    )
    delivery_df = base_df.unionByName(
        make_dataframe(spark, DELIVERY, []), allowMissingColumns=True
    )

    def estimate_reach(df) -> dict:
        result_df = approx_campaign_reach(spark, Inputs(spark, frames={DELIVERY: df}))
        return dict(result_df.select("flight_id", "apps").collect())

    baseline = estimate_reach(delivery_df)
    assert baseline == estimate_reach(delivery_df.union(delivery_df).repartition(7))
    assert_estimates_close(baseline, {0: 9, 1: 90, 2: 900, 3: 9000, 4: 50_001})


def test_active_app_estimates_are_reproducible_from_stored_sketches(
    spark, folder, tmp_path
):
    exact_sql = """
        SELECT grain, date_trunc(grain, date)::DATE, ifnull(adv_format1, 'no data'), count(DISTINCT app_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM requests_report)
        LEFT JOIN adv_format_mapping USING (pad_id, block_id)
        WHERE date IS NOT NULL AND app_id IS NOT NULL AND requests > 0 GROUP BY 1, 2, 3
    """
    estimates = approx_active_apps(spark, folder, str(tmp_path)).collect()
    exact_counts = {row[:3]: row[3] for row in sql_rows(folder, exact_sql)}
    assert_estimates_close(
        {row[:3]: row.active_apps for row in estimates}, exact_counts
    )
    assert_same_rows(estimate_active_apps(spark.read.parquet(str(tmp_path))), estimates)


def test_cpm_percentiles_are_within_rank_error_tolerance(spark, folder):
    exact_sql = f"""
        SELECT month, format, list(1000 * gross_actual / impressions) FROM ({sql_definition("allocated_rows")})
        WHERE gross_actual IS NOT NULL AND impressions > 0 GROUP BY 1, 2
    """
    cpms_by_group = {row[:2]: row[2] for row in sql_rows(folder, exact_sql)}
    quantiles = approx_cpm_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in quantiles],
        [(*key, percent) for key in cpms_by_group for percent in (10, 50, 90, 99)],
    )
    for row in quantiles:
        values, tolerance = cpms_by_group[row.month, row.format], 1e-9 * abs(row.cpm)
        assert row.row_count == len(values)
        assert (
            100 * sum(value < row.cpm - tolerance for value in values) / len(values)
            <= row.percent + 0.2
        )
        assert (
            100 * sum(value <= row.cpm + tolerance for value in values) / len(values)
            >= row.percent - 0.2
        )


def test_injected_changes_are_attributed_to_simplest_segments(spark):
    def get_uplift(format_name, model, app, flight_id):
        return 60.0 * (format_name == "Video" and app == "app 1") + 9.0 * (
            flight_id == "7" and app != "app 1"
        )

    cells = list(
        product(
            ["Video", "Banner", "Tile"], "XY", [f"app {n}" for n in range(6)], "5678"
        )
    )
    rows = [(day(1, 2), *cell, 10.0) for cell in cells] + [
        (day(1, 9), *cell, 10 + get_uplift(*cell)) for cell in cells
    ]
    revenue_rows = records(
        "date format model app_name flight_id revenue_blended", *rows, channel="b2c"
    )
    result_df = explain_weekly_changes(
        spark.createDataFrame(pa.Table.from_pylist(revenue_rows))
    )
    assert_same_rows(
        result_df.select("week_start", "place", *SEGMENT, "change", "week_change"),
        [
            (day(1, 8), 1, "Video", None, None, "app 1", None, 480.0, 750.0),
            (day(1, 8), 2, None, None, None, None, "7", 270.0, 750.0),
        ],
    )


def run_weekly_changes(spark, rows, **options):
    revenue_rows = records(
        "date format model app_name flight_id revenue_blended", *rows, channel="b2c"
    )
    return explain_weekly_changes(
        spark.createDataFrame(pa.Table.from_pylist(revenue_rows)), **options
    )


def test_detects_single_changed_campaign_and_compares_same_weekdays_for_partial_week(
    spark,
):
    rows = [
        (
            day(1, day_of_month),
            "AB"[flight_id % 2],
            "XY"[flight_id % 3 % 2],
            "app",
            str(flight_id),
            100.0,
        )
        for day_of_month, flight_id in product(range(1, 11), range(400))
    ]
    result_df = run_weekly_changes(
        spark, [*rows, (day(1, 9), "B", "Y", "app", "7", 500.0)], segments=2
    )
    expected = [(None, None, None, None, "7", 300.0, 800.0, 500.0, 3)]
    assert_same_rows(
        result_df.select(
            *SEGMENT, "previous_revenue", "revenue", "week_change", "days_compared"
        ),
        expected,
    )


def test_top_segment_per_week_matches_brute_force_search(spark):
    rng = random.Random(3)
    cells = list(product("ABC", "XY", map(str, range(8)), map(str, range(30))))
    weeks = [
        {cell: rng.paretovariate(1.5) for cell in rng.sample(cells, 500)}
        for _ in range(5)
    ]
    expected = []
    for week_index, (previous, current) in enumerate(zip(weeks, weeks[1:]), 1):
        totals = defaultdict(lambda: [0.0, 0.0])
        for cell, num_dims in product({*previous, *current}, range(4)):
            for fixed_dims in combinations(range(4), num_dims):
                total = totals[
                    tuple(cell[dim] if dim in fixed_dims else None for dim in range(4))
                ]
                total[0] += current.get(cell, 0) - previous.get(cell, 0)
                total[1] += current.get(cell, 0) + previous.get(cell, 0)
        total_change, total_weight = totals.pop((None,) * 4)
        gains = {
            change: excess**2 / (weight * (1 - weight / total_weight))
            for change, weight in totals.values()
            if (excess := change - total_change * weight / total_weight) * total_change
            > 0
            and change * total_change > 0
        }
        expected.append((day(1, 1 + 7 * week_index), max(gains, key=gains.get)))
    rows = [
        (day(1, 1 + 7 * n), *cell, revenue)
        for n, week in enumerate(weeks)
        for cell, revenue in week.items()
    ]
    assert_same_rows(
        run_weekly_changes(spark, rows, segments=1).select("week_start", "change"),
        expected,
    )


def test_segment_revenue_excludes_rows_in_higher_ranked_segments(spark, messy_tables):
    mart_pdf = (
        run_sql(messy_tables, sql_definition("revenue_mart"))
        .to_pandas()
        .dropna(subset=["date", "revenue_blended"])
    )
    mart_pdf["flight_id"] = mart_pdf["flight_id"].fillna("no data")
    segments_by_week = defaultdict(list)
    for segment in (
        revenue_change_drivers(spark, messy_tables).orderBy("place").collect()
    ):
        segments_by_week[segment.week_start].append(segment)
    assert len(segments_by_week) > 10
    for week_start, segments in segments_by_week.items():
        remaining_pdf = mart_pdf.assign(
            age=[(date - week_start).days // 7 for date in mart_pdf["date"]]
        )
        days_compared = min((max(mart_pdf["date"]) - week_start).days + 1, 7)
        assert {segment.days_compared for segment in segments} == {days_compared}
        remaining_pdf = remaining_pdf[
            [date.weekday() < days_compared for date in remaining_pdf["date"]]
        ]
        weekly_totals = remaining_pdf.groupby("age")["revenue_blended"].sum()
        for segment in segments:
            in_segment = remaining_pdf.eval(
                " and ".join(
                    f"{name} == {segment[name]!r}" for name in SEGMENT if segment[name]
                )
            )
            revenue = remaining_pdf[in_segment].groupby("age")["revenue_blended"].sum()
            assert (segment.previous_revenue, segment.revenue) == pytest.approx(
                (revenue.get(-1, 0), revenue.get(0, 0))
            )
            assert segment.week_change == pytest.approx(
                weekly_totals.get(0, 0) - weekly_totals.get(-1, 0)
            )
            remaining_pdf = remaining_pdf[~in_segment]
