"""Chart data for requests, impressions and clicks."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import GRAINS, month_of, week_of
from adtally.functions.labels import paid_flag
from adtally.functions.measures import sum_where, sums
from adtally.marts.schemas import TRAFFIC_SCHEMA
from adtally.marts.traffic import TRAFFIC_INPUTS, delivered_traffic, traffic_mart
from adtally.operators import metrics
from adtally.operators.dimensions import PLACEMENT, with_format
from adtally.operators.joins import union_all
from adtally.operators.metrics import Filters
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import DELIVERY_COUNTS, FACTS
from adtally.sources.tables import read_table


def click_through_rate(
    spark: SparkSession,
    source: Source | None = None,
    *,
    by: Sequence[str] = ("format", "model"),
    grains: Sequence[str] = GRAINS,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
    mart: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute clicks per impression (CTR) by day, week and month.

    If ``mart`` is set, read the traffic mart at that location instead of the raw tables.
    """
    traffic = _traffic(
        spark, source, mart, rules, [*by, *(filters or ())], first_day, last_day
    )
    return metrics.click_rates(
        metrics.filter_traffic(traffic, first_day, last_day, filters), by, grains
    )


def fill_rate(
    spark: SparkSession,
    source: Source | None = None,
    *,
    by: Sequence[str] = ("format_group", "format", "channel"),
    grains: Sequence[str] = GRAINS,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
    mart: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of ad requests that became impressions, by day, week and month.

    If ``mart`` is set, read the traffic mart at that location instead of the raw tables.
    """
    traffic = _traffic(spark, source, mart, rules, ["requests"], first_day, last_day)
    return metrics.fill_rates(
        metrics.filter_traffic(traffic, first_day, last_day, filters), by, grains
    )


def impression_frequency(
    spark: SparkSession,
    source: Source | None = None,
    *,
    grains: Sequence[str] = GRAINS,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
    mart: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute impressions per active user for each device model, by day, week and month.

    If ``mart`` is set, read the traffic mart at that location and only the audience table from ``source``.
    """
    inputs = open_inputs(spark, source)
    traffic = _traffic(spark, inputs, mart, rules, filters or (), first_day, last_day)
    filtered = metrics.filter_traffic(traffic, first_day, last_day, filters).filter(
        F.col("date").isNotNull()
    )
    return metrics.with_frequency(
        metrics.sum_by_period(filtered, ["impressions"], ["model"], grains),
        inputs.audience,
    )


def delivery_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each placement's monthly funnel: requests, loads, impressions, views, completions and clicks."""
    inputs = open_inputs(spark, source)
    totals = (
        union_all([inputs.requests, inputs.delivery])
        .groupBy(month_of("date").alias("month"), *PLACEMENT)
        .agg(*sums("requests", *DELIVERY_COUNTS))
    )
    return totals.withColumns(
        {
            "load_rate": F.try_divide("loads", "requests"),
            "show_rate": F.try_divide("impressions", "loads"),
            "view_rate": F.try_divide("viewable_impressions", "impressions"),
            "completion_rate": F.try_divide("complete_views", "impressions"),
            "ctr": F.try_divide("clicks", "impressions"),
        }
    )


def paid_inventory_mix(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each format's weekly impressions into paid inventory and self-promotion."""
    inputs = open_inputs(spark, source)
    totals = (
        with_format(inputs.delivery, inputs.formats)
        .groupBy(week_of("date").alias("week_start"), "format")
        .agg(
            sum_where(
                F.col("income_source") == rules.commercial_source, "impressions"
            ).alias("commercial"),
            sum_where(
                F.col("income_source") == rules.special_source, "impressions"
            ).alias("special"),
            sum_where(paid_flag(rules) == 0, "impressions").alias("unpaid"),
        )
    )
    paid = F.col("commercial") + F.col("special")
    return totals.withColumn("paid_share", F.try_divide(paid, paid + F.col("unpaid")))


def _traffic(
    spark: SparkSession,
    source: Source | None,
    mart: str | None,
    rules: Rules,
    required_columns: Iterable[str],
    first_day: date | None,
    last_day: date | None,
) -> DataFrame:
    """Read the stored traffic mart, or build traffic rows for the date range from the raw tables.

    When building from the raw tables, use the cheapest query that provides ``required_columns``.
    """
    if mart:
        return read_table(spark, mart, TRAFFIC_SCHEMA)
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS).restrict(
        FACTS, metrics.selection(first_day, last_day, None)
    )
    delivery_only = {
        "requests",
        "app_name",
        "app_id",
        "space_id",
        "surface_group",
    }.isdisjoint(required_columns)
    return (delivered_traffic if delivery_only else traffic_mart)(
        spark, inputs, rules=rules
    )
