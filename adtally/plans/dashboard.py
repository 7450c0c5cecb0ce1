"""Jobs that load the marts from the raw tables and compute dashboard metrics from the stored marts."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import period_start
from adtally.functions.measures import per_thousand, sums
from adtally.marts.traffic import TRAFFIC_COUNTS
from adtally.operators import metrics
from adtally.operators.metrics import PERIOD
from adtally.plans.loads import load_revenue_mart, load_traffic_mart
from adtally.rules import DEFAULT_RULES, DIRECT_CHANNEL, Rules
from adtally.session import run_concurrently
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import SCHEMAS
from adtally.sources.tables import table_in, write_table
from adtally.sources.workspace import new_target_location

VIEW_MEASURES = (
    "impressions",
    "revenue_actual",
    "revenue_forecast",
    "revenue_blended",
    "developer_blended",
)


def load_marts(
    spark: SparkSession, source: Source, target: str, *, rules: Rules = DEFAULT_RULES
) -> list[DataFrame]:
    """Validate all seven inputs, then overwrite ``traffic_mart`` and ``revenue_mart`` in ``target`` and return them."""
    inputs = open_inputs(spark, source, SCHEMAS)
    return run_concurrently(
        spark,
        lambda: load_traffic_mart(
            spark, inputs, table_in(target, "traffic_mart"), "overwrite", rules=rules
        ),
        lambda: load_revenue_mart(
            spark, inputs, table_in(target, "revenue_mart"), "overwrite", rules=rules
        ),
    )


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild both marts from the raw tables, then publish the dashboard metrics from them.

    Overwrites the ``traffic_mart``, ``revenue_mart`` and ``metrics`` tables in ``target``.
    """
    inputs = open_inputs(spark, source)
    target = target or new_target_location(spark, "dashboard")
    traffic, revenue = load_marts(spark, inputs, target, rules=rules)
    return write_table(
        dashboard_metrics(traffic, revenue, inputs.audience),
        table_in(target, "metrics"),
    )


def dashboard_metrics(
    traffic: DataFrame, revenue: DataFrame, audience: DataFrame
) -> DataFrame:
    """Compute CTR, fill rate, frequency, revenue and CPM for each device model by day, week and month."""
    key = [*PERIOD, "model"]
    has_date = F.col("date").isNotNull()
    counts = metrics.with_frequency(
        metrics.sum_by_period(traffic.filter(has_date), TRAFFIC_COUNTS, ["model"]),
        audience,
    )
    revenue_totals = (
        metrics.sum_by_period(
            revenue.filter(has_date),
            ["impressions", "gross_blended", "revenue_blended"],
            ["model"],
        )
        .withColumn("cpm", per_thousand("gross_blended", "impressions"))
        .drop("impressions")
    )
    return counts.join(revenue_totals, key, "left").select(
        *key,
        *TRAFFIC_COUNTS,
        F.try_divide("clicks", "impressions").alias("ctr"),
        F.try_divide("impressions", "requests").alias("fill_rate"),
        *("frequency", "gross_blended", "revenue_blended", "cpm"),
    )


def query_revenue_mart(
    revenue: DataFrame,
    grain: str = "week",
    by: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Mapping[str, Sequence[str]] | None = None,
    measures: Sequence[str] = VIEW_MEASURES,
) -> DataFrame:
    """Filter a stored revenue mart by date range and labels, then sum it by ``<grain>_start`` and ``by``."""
    filtered = metrics.filter_revenue(revenue, first_day, last_day, filters)
    return filtered.groupBy(
        period_start("date", grain).alias(f"{grain}_start"), *by
    ).agg(*sums(*measures))


def revenue_filtered_view(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    grain: str = "week",
    by: Sequence[str] = ("format", "app_name"),
    days: int = 90,
    last_day: date | None = None,
    filters: Mapping[str, Sequence[str]] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the revenue mart in ``target`` and query the ``days`` days ending on ``last_day``.

    Defaults to the last 90 days of the mart, filtered to the revenue-sharing formats in the direct channel.
    """
    revenue = load_revenue_mart(spark, source, target, "overwrite", rules=rules)
    last_day = last_day or revenue.agg(F.max("date")).first()[0]
    first_day = last_day and last_day - timedelta(days - 1)
    if filters is None:
        filters = {"format": rules.shared_formats, "channel": [DIRECT_CHANNEL]}
    return query_revenue_mart(
        revenue.filter(F.col("date").isNotNull()),
        grain,
        by,
        first_day,
        last_day,
        filters,
    )
