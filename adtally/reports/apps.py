"""Performance, revenue and retention reports for host apps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.functions.labels import fill_missing_labels
from adtally.functions.measures import or_zero, sums
from adtally.marts.revenue import RevenueMart
from adtally.operators.joins import join_lookup, union_all
from adtally.operators.ranking import top_per_group, with_positions
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def top_apps_by_revenue(
    spark: SparkSession, source: Source, *, size: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top apps by platform revenue per month and format group, with their share of the group total."""
    group_keys = ["month", "format_group"]
    is_valid = F.col("date").isNotNull() & F.col("app_id").isNotNull()
    app_revenue = materialize(
        RevenueMart(spark, source, rules)
        .totals([*group_keys, "app_id"], ["revenue_blended"], is_valid)
        .dropna()
    )
    top_apps = top_per_group(
        app_revenue, group_keys, [F.round("revenue_blended", 2).desc(), "app_id"], size
    )
    totals = app_revenue.groupBy(*group_keys).agg(
        F.sum("revenue_blended").alias("total")
    )
    return join_lookup(top_apps, totals, group_keys).select(
        *group_keys,
        "place",
        "app_id",
        "revenue_blended",
        F.try_divide("revenue_blended", "total").alias("share")
    )


def app_revenue_concentration(
    spark: SparkSession,
    source: Source,
    *,
    core_share: float = 0.8,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all apps with positive gross revenue and compute their cumulative share.

    ``core`` flags the smallest set of apps that accounts for ``core_share`` of the total.
    """
    rounded_gross = F.round("gross", 2)
    app_revenue = (
        RevenueMart(spark, source, rules)
        .totals(["app_id"], ["gross_blended"], F.col("app_id").isNotNull())
        .toDF("app_id", "gross")
        .filter(rounded_gross > 0)
    )
    gross = F.col("gross")
    cumulative = F.col("running_gross")
    total = F.col("total_gross")
    return with_positions(
        app_revenue, [], [rounded_gross.desc(), "app_id"], summing=["gross"]
    ).select(
        "app_id",
        F.col("position").alias("place"),
        "gross",
        (gross / total).alias("share"),
        (cumulative / total).alias("cumulative_share"),
        ((cumulative - gross) / total < core_share).alias("core"),
    )


def app_rolling_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each app's fill rate and CTR over a rolling seven calendar days, plus prior-week impressions."""
    inputs = open_inputs(spark, source)
    daily = (
        union_all([inputs.requests, inputs.delivery])
        .filter(F.col("date").isNotNull())
        .withColumns(fill_missing_labels("app_id"))
        .groupBy("app_id", "date")
        .agg(*sums("requests", "impressions", "clicks"))
    )
    app_window = Window.partitionBy("app_id").orderBy(F.unix_date("date"))

    def rolling_7d_sum(column: str, days_ago: int = 0) -> Column:
        return or_zero(
            F.sum(column).over(app_window.rangeBetween(-days_ago - 6, -days_ago))
        )

    return daily.select(
        "app_id",
        "date",
        rolling_7d_sum("requests").alias("requests_7d"),
        rolling_7d_sum("impressions").alias("impressions_7d"),
        rolling_7d_sum("clicks").alias("clicks_7d"),
        rolling_7d_sum("impressions", days_ago=7).alias("impressions_prior_7d"),
    ).withColumns(
        {
            "fill_rate_7d": F.try_divide("impressions_7d", "requests_7d"),
            "ctr_7d": F.try_divide("clicks_7d", "impressions_7d"),
        }
    )


def app_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly app retention, with cohorts defined by the month of each app's first ad request."""
    activity = materialize(
        open_inputs(spark, source)
        .requests.filter("app_id IS NOT NULL AND date IS NOT NULL AND requests > 0")
        .groupBy("app_id", month_of("date").alias("month"))
        .agg(*sums("requests"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("app_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_apps"), *sums("requests"))
    )
    cohort_age = F.months_between(
        activity.agg(F.max("month")).scalar(), "cohort_month"
    ).cast("int")
    cohort_spine = (
        activity.filter("month = cohort_month")
        .select(
            "cohort_month",
            F.col("active_apps").alias("cohort_apps"),
            cohort_age.alias("age"),
        )
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), "age")))
        .withColumn("month", F.add_months("cohort_month", F.col("month_offset")))
    )
    return join_lookup(cohort_spine, activity, ["cohort_month", "month"]).select(
        "cohort_month",
        "month_offset",
        "cohort_apps",
        or_zero("active_apps").alias("active_apps"),
        or_zero("requests").alias("requests"),
        (or_zero("active_apps") / F.col("cohort_apps")).alias("retention"),
    )
