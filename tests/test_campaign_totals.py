"""Tests that the campaign totals used to price delivery are read directly from the materialized ledger."""

from pyspark.sql import functions as F

from adtally.marts.revenue import RevenueMart
from adtally.operators.allocation import campaign_totals
from adtally.operators.billing import CAMPAIGN_KEY, INVOICED
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_final_plan


def test_campaign_totals_match_aggregated_ledger_without_shuffle(spark, messy_tables):
    ledger_df = RevenueMart(spark, messy_tables).actuals
    columns = [*CAMPAIGN_KEY, "measure", "term_rows", "campaign_units", *INVOICED]
    totals_df = campaign_totals(ledger_df).select(*columns, "row_count")
    expected_df = (
        ledger_df.withColumn("flight_id", F.col("flight_id").cast("long"))
        .groupBy(*columns)
        .sum("source_rows")
    )
    assert "Exchange" not in get_final_plan(totals_df)
    assert_same_rows(totals_df, expected_df)
