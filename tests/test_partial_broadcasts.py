"""Test that prices and terms are unchanged when only the hot campaign keys fit in a broadcast."""

import pytest

from adtally.marts import revenue
from adtally.operators.joins import BROADCAST_BYTES_SETTING
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_final_plan, session_with


@pytest.mark.parametrize(
    "query",
    [revenue.revenue_mart, revenue.payment_allocation, revenue.billable_delivery],
)
def test_broadcasting_only_hot_keys_preserves_results(spark, messy_tables, query):
    result_df = query(
        session_with(spark, {BROADCAST_BYTES_SETTING: "600"}), messy_tables
    )
    assert "LeftAnti, BuildRight" in get_final_plan(result_df)
    assert_same_rows(result_df, query(spark, messy_tables))
