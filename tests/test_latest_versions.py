"""Tests that delivery deduplication only ranks rows with duplicate IDs."""

from adtally.operators.ranking import top_per_group
from adtally.plans import latest_delivery
from adtally.sources.schemas import DELIVERY
from tests.support.compare import assert_same_rows
from tests.support.tables import day, make_dataframe, records


def test_rows_with_unique_ids_are_not_ranked(spark, monkeypatch):
    expected = [*((n, 5) for n in range(50)), (None, 1), (None, 1)]
    ranked_counts = []

    def spy_top_per_group(df, *args):
        ranked_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(latest_delivery, "top_per_group", spy_top_per_group)
    delivery_df = make_dataframe(
        spark,
        DELIVERY,
        records("id impressions", *expected, (7, 4), load_date=day(1, 1)),
    )
    assert_same_rows(
        latest_delivery.latest_versions(delivery_df).select("id", "impressions"),
        expected,
    )
    assert ranked_counts == [2]
