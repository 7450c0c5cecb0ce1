"""Test that screening flags every row with a duplicate key, with few false positives."""

import pytest

from adtally.operators.joins import BROADCAST_BYTES_SETTING
from adtally.operators.screening import Screen
from tests.support.sessions import session_with


@pytest.mark.parametrize(("limit", "most_suspects"), [("1000000", 45), ("-1", 1000)])
def test_screen_has_no_false_negatives_even_when_saturated(spark, limit, most_suspects):
    session = session_with(spark, {BROADCAST_BYTES_SETTING: limit})
    df = session.range(1020).selectExpr("id AS word", "nullif(id % 1000, 3) AS bits")
    unique_ids, candidate_ids = (
        [row.word for row in split_df.collect()]
        for split_df in Screen.of_repeats(df, ["bits"]).split(df)
    )
    assert sorted(unique_ids + candidate_ids) == list(range(1020))
    assert {*range(20), *range(1000, 1020)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_suspects
