"""Chart data and filter values for the revenue dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import GRAINS, month_of
from adtally.functions.measures import or_zero, per_thousand, sums, sums_or_zero
from adtally.marts.revenue import MONEY, RevenueMart
from adtally.marts.schemas import REVENUE_SCHEMA
from adtally.marts.traffic import traffic_mart
from adtally.operators import billing, metrics
from adtally.operators.dimensions import with_format
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import DIMENSIONS, Filters
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.tables import read_table
from adtally.sources.workspace import materialize


def revenue_timeseries(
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
    """Aggregate actual, forecast and blended gross, revenue and payouts by day, week and month.

    If ``mart`` is set, read the revenue mart at that location instead of the raw tables.
    """
    revenue = _revenue(spark, source, mart, rules, (), first_day, last_day, filters)
    return metrics.sum_by_period(revenue, MONEY, grains=grains)


def effective_cpm(
    spark: SparkSession,
    source: Source | None = None,
    *,
    by: Sequence[str] = ("format", "channel"),
    grains: Sequence[str] = GRAINS,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
    mart: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute gross revenue per thousand impressions (eCPM) by day, week and month.

    If ``mart`` is set, read the revenue mart at that location instead of the raw tables.
    """
    return metrics.cpms(
        _revenue(spark, source, mart, rules, by, first_day, last_day, filters),
        by,
        grains,
    )


def revenue_breakdown(
    spark: SparkSession,
    source: Source | None = None,
    *,
    dimensions: Sequence[str] = DIMENSIONS,
    grains: Sequence[str] = GRAINS,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
    mart: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate revenue by day, week and month, broken down by each dashboard dimension separately.

    If ``mart`` is set, read the revenue mart at that location instead of the raw tables.
    """
    measures = (
        "revenue_actual",
        "revenue_forecast",
        "revenue_blended",
        "gross_blended",
    )
    revenue = _revenue(
        spark, source, mart, rules, dimensions, first_day, last_day, filters
    )
    return metrics.sum_by_dimension(revenue, measures, dimensions, grains)


def revenue_subtotals(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str] = ("format_group", "format", "model", "channel"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Precompute monthly revenue and campaign counts for every combination of dashboard filters.

    A null dimension is rolled up over all of its labels. ``totalled`` is a bitmask of the rolled-up dimensions,
    with the first dimension as the most significant bit.

    A cube with a distinct count would shuffle every campaign once per combination. Instead, each campaign's few
    monthly totals are co-located first, so its combinations are generated and aggregated within one partition.
    """
    measures = ("impressions", "gross_blended", "revenue_blended")
    campaign_keys = ("month", "flight_id")
    mart = RevenueMart(spark, source, rules)
    totals = mart.totals(
        [*campaign_keys, *dimensions],
        measures,
        F.col("date").isNotNull(),
        together=campaign_keys,
    )
    masked_dimensions = {
        name: F.when(F.getbit("totalled", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        totals.withColumn(
            "totalled", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
        )
        .withColumns(masked_dimensions)
        .groupBy(*campaign_keys, *dimensions, "totalled")
        .agg(*sums(*measures))
        .groupBy("month", *dimensions, "totalled")
        .agg(
            *sums("impressions"),
            F.count("flight_id").alias("campaigns"),
            *sums("gross_blended", "revenue_blended"),
        )
    )


def revenue_month_to_date(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute month-to-date revenue per format for every calendar day, alongside the value one month earlier."""
    daily = materialize(
        RevenueMart(spark, source, rules).totals(
            ["format", "date"], ["revenue_blended"], F.col("date").isNotNull()
        )
    )
    date_spine = (
        daily.agg(
            F.collect_set("format").alias("formats"),
            F.sequence(F.min("date"), F.max("date")).alias("days"),
        )
        .select(F.explode("formats").alias("format"), "days")
        .select("format", F.explode("days").alias("date"))
    )
    mtd_window = Window.partitionBy("format", month_of("date")).orderBy("date")
    mtd_totals = (
        join_lookup(date_spine, daily, ["format", "date"])
        .select("format", "date", or_zero("revenue_blended").alias("revenue"))
        .withColumn("month_to_date", F.sum("revenue").over(mtd_window))
    )
    previous_mtd = mtd_totals.selectExpr(
        "format", "date AS month_before", "month_to_date AS previous_month_to_date"
    )
    current_mtd = mtd_totals.withColumn("month_before", F.add_months("date", -1))
    return current_mtd.join(previous_mtd, ["format", "month_before"], "left").drop(
        "month_before"
    )


def dashboard_filter_values(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the values of each dashboard filter, with their row count, impressions and date range."""
    inputs = open_inputs(spark, source)
    labelled = billing.with_dashboard_labels(
        with_format(inputs.delivery, inputs.formats), inputs.models, rules
    )
    return (
        labelled.select(metrics.dimension_labels(), "date", "impressions")
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("row_count"),
            *sums("impressions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def unfilled_request_value(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly gross revenue per thousand requests, and value unfilled requests at the effective CPM."""
    inputs = open_inputs(spark, source)
    group_keys = ["month", "format", "model"]
    has_date = F.col("date").isNotNull()
    traffic = (
        traffic_mart(spark, inputs, rules=rules)
        .filter(has_date)
        .withColumn("month", month_of("date"))
        .groupBy(*group_keys)
        .agg(*sums_or_zero("requests", "impressions"))
        .withColumn(
            "unfilled", F.greatest(F.col("requests") - F.col("impressions"), F.lit(0))
        )
    )
    revenue = (
        RevenueMart(spark, inputs, rules)
        .totals(group_keys, ["gross_blended", "impressions"], has_date)
        .select(
            *group_keys,
            "gross_blended",
            per_thousand("gross_blended", "impressions").alias("cpm"),
        )
    )
    return traffic.join(revenue, group_keys, "left").withColumns(
        {
            "gross_per_1000_requests": per_thousand("gross_blended", "requests"),
            "unfilled_value": F.col("unfilled") * F.col("cpm") / 1000,
        }
    )


def _revenue(
    spark: SparkSession,
    source: Source | None,
    mart: str | None,
    rules: Rules,
    by: Sequence[str],
    first_day: date | None,
    last_day: date | None,
    filters: Filters | None,
) -> DataFrame:
    """Read filtered revenue rows from the stored mart, or compute them from the raw tables.

    Both paths give the same totals when grouped by date and ``by``.
    """
    if mart:
        return metrics.filter_revenue(
            read_table(spark, mart, REVENUE_SCHEMA), first_day, last_day, filters
        )
    predicate = metrics.selection(first_day, last_day, filters)
    return RevenueMart(spark, source, rules).summable("date", *by, where=predicate)
