"""Tests that lookups are broadcast based on in-memory size rather than file size."""

import pytest

from adtally.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from adtally.sources.workspace import materialize
from tests.support.sessions import get_final_plan, session_with


@pytest.mark.parametrize(
    ("lookup_rows", "is_broadcast"), [(100, True), (100_000, False)]
)
def test_planner_does_not_auto_broadcast_oversized_lookup(
    spark, lookup_rows, is_broadcast
):
    session = session_with(spark, {BROADCAST_BYTES_SETTING: "100000"})
    lookup_df = materialize(
        session.range(lookup_rows)
        .selectExpr("id div 1000 AS key", "'same' AS label")
        .coalesce(1)
    )
    df = session.range(-1, 1).toDF("key")
    joined_df = join_lookup(df, lookup_df, ["key"])
    assert "BroadcastHashJoin" in get_final_plan(df.join(lookup_df, "key", "left"))
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 1 + min(lookup_rows, 1000)
