"""Tests for revenue subtotals when the campaign table is too large to broadcast."""

from adtally.reports.revenue import revenue_subtotals
from tests.support.sessions import get_final_plan


def test_priced_rows_are_aggregated_by_campaign_in_single_shuffle(
    scaled_spark, messy_tables
):
    plan_lines = get_final_plan(
        revenue_subtotals(scaled_spark, messy_tables)
    ).splitlines()
    shuffles = [
        line
        for line in plan_lines
        if "Exchange hashpartitioning" in line and "flight_id" in line
    ]
    assert sum("channel" in line for line in shuffles) == 1
    assert sum("REPARTITION_BY_NUM" in line for line in shuffles) == 1
