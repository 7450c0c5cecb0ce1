"""Anomaly detection for app request volumes and click rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.measures import sums
from adtally.operators.dimensions import PLACEMENT
from adtally.operators.joins import join_skewed, materialise_unless_small
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def request_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 28,
    min_history: int = 14,
    factor: float = 5
) -> DataFrame:
    """Return the days on which an app's requests were more than ``factor`` times above or below its rolling median."""
    trailing_window = (
        Window.partitionBy("app_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    days = F.size("history")
    lower, upper = (
        F.get("history", ((days - offset) / 2).cast("int")) for offset in (1, 0)
    )
    requests = F.col("requests")
    baseline = F.col("baseline")
    direction = F.when(requests > factor * baseline, "spike").when(
        requests < baseline / factor, "drop"
    )
    return (
        open_inputs(spark, source)
        .requests.filter(
            "app_id IS NOT NULL AND date IS NOT NULL AND requests IS NOT NULL"
        )
        .groupBy("app_id", "date")
        .agg(*sums("requests"))
        .withColumn(
            "history", F.sort_array(F.collect_list("requests").over(trailing_window))
        )
        .select(
            "app_id",
            "date",
            "requests",
            days.alias("history_days"),
            (lower / 2 + upper / 2).alias("baseline"),
        )
        .withColumn("direction", direction)
        .filter(
            (F.col("history_days") >= min_history)
            & (baseline > 0)
            & F.col("direction").isNotNull()
        )
    )


def click_outlier_apps(
    spark: SparkSession, source: Source, *, factor: float = 3, min_expected: float = 10
) -> DataFrame:
    """Compare each app's actual and expected clicks, and flag outliers.

    Expected clicks are based on the CTR of other apps on the same placements and devices.
    """
    peer_keys = [*PLACEMENT, "eid2"]
    app_totals = materialize(
        open_inputs(spark, source)
        .delivery.filter("app_id IS NOT NULL AND impressions > 0 AND clicks >= 0")
        .groupBy("app_id", *peer_keys)
        .agg(*sums("impressions", "clicks"))
    )
    group_totals = materialise_unless_small(
        app_totals.groupBy(*peer_keys).agg(
            F.sum("impressions").alias("cell_impressions"),
            F.sum("clicks").alias("cell_clicks"),
        )
    )
    peer_ctr = (F.col("cell_clicks") - F.col("clicks")) / (
        F.col("cell_impressions") - F.col("impressions")
    )
    return (
        join_skewed(app_totals, group_totals, peer_keys, "inner", match_nulls=True)
        .filter("cell_impressions > impressions")
        .groupBy("app_id")
        .agg(
            *sums("impressions", "clicks"),
            F.sum(F.col("impressions") * peer_ctr).alias("expected_clicks")
        )
        .withColumn("click_ratio", F.try_divide("clicks", "expected_clicks"))
        .withColumn(
            "suspect",
            (F.col("expected_clicks") >= min_expected)
            & (F.col("click_ratio") > factor),
        )
    )
