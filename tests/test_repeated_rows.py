"""Test that the duplicate row report prefilters each table before grouping full rows."""

from adtally.operators.screening import Screen
from adtally.quality.sources import repeated_rows_report
from adtally.sources.schemas import DELIVERY
from tests.support.tables import day, records, write_tables


def test_groups_only_duplicates_but_counts_all_rows(spark, tmp_path, monkeypatch):
    candidate_counts = []

    def spy_split(screen, df, original_split=Screen.split):
        unique_df, candidates_df = original_split(screen, df)
        candidate_counts.append(candidates_df.count())
        return unique_df, candidates_df

    monkeypatch.setattr(Screen, "split", spy_split)
    delivery = records(
        "id impressions",
        *((n, 5) for n in [*range(50), 7, 7]),
        date=day(1, 1),
        load_date=day(1, 2)
    )
    (report,) = repeated_rows_report(
        spark, write_tables(tmp_path, {DELIVERY: delivery})
    ).collect()
    assert tuple(report)[2:] == (52, 1, 2, 10) and sum(candidate_counts) == 3
