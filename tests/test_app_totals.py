"""Tests for revenue by app when the campaign table is too large to broadcast."""

from adtally.marts.revenue import RevenueMart
from adtally.operators import allocation
from adtally.operators.billing import INVOICED
from adtally.operators.joins import BROADCAST_BYTES_SETTING, join_busiest_in_place
from adtally.reports.apps import app_revenue_concentration
from tests.support.compare import assert_matches_definition
from tests.support.sessions import get_final_plan, session_with


def test_delivery_is_not_shuffled_by_app_and_campaign_before_pricing(
    scaled_spark, messy_tables
):
    plan = get_final_plan(
        RevenueMart(scaled_spark, messy_tables).totals(["app_id"], ["gross_blended"])
    )
    assert (
        sum(
            "Exchange hashpartitioning" in line and "app_id" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_campaign_lookup_excludes_exact_invoice_totals(
    spark, messy_tables, monkeypatch
):
    lookup_columns = []

    def spy_join(df, lookup_df, *args, **kwargs):
        lookup_columns.append(lookup_df.columns)
        return join_busiest_in_place(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(allocation, "join_busiest_in_place", spy_join)
    ranked_df = app_revenue_concentration(
        session_with(spark, {BROADCAST_BYTES_SETTING: "600"}), messy_tables
    )
    assert len(lookup_columns) == 1 and set(INVOICED).isdisjoint(lookup_columns[0])
    assert_matches_definition(ranked_df, messy_tables, "app_revenue_concentration")
