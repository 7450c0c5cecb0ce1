"""Tests for aggregating by each dashboard dimension independently."""

from collections import Counter

import pytest

from adtally.operators.metrics import sum_by_dimension
from tests.support.compare import assert_same_rows
from tests.support.sessions import session_with


def make_label_cross_product(spark):
    """Build one day of rows covering every combination of 50 campaigns, 5 formats and 4 models."""
    return spark.range(0, 1000, 1, 2).selectExpr(
        *(
            "string(nullif(id % 50, 0)) AS flight_id",
            "string(id DIV 50 % 5) AS format",
            "string(id DIV 250) AS model",
        ),
        *("DATE '2024-01-01' AS date", "'app' AS app_name", "id AS money"),
    )


def count_shuffled_rows(node):
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_campaigns_are_not_shuffled_once_per_format_and_model(spark):
    df = make_label_cross_product(
        session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    )
    totals_df = sum_by_dimension(
        df, ["money"], ["format", "model", "flight_id", "app_name"]
    )
    assert len(totals_df.collect()) == 3 * (5 + 4 + 50 + 1)
    assert 0 < count_shuffled_rows(totals_df._jdf.queryExecution().executedPlan()) < 400


@pytest.mark.parametrize(
    "dimensions",
    [["format"], ["flight_id"], ["app_name", "flight_id"], ["flight_id", "model"]],
)
def test_each_row_is_counted_once_per_dimension(spark, dimensions):
    df = make_label_cross_product(spark)
    expected = Counter()
    for row in df.collect():
        expected.update(
            {
                (dimension, row[dimension] or "no data"): row.money
                for dimension in dimensions
            }
        )
    totals_df = sum_by_dimension(df, ["money"], dimensions, ["week"]).select(
        "dimension", "label", "money"
    )
    assert_same_rows(totals_df, [(*key, amount) for key, amount in expected.items()])
