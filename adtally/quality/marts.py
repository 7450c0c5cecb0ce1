"""Reconciliation of the marts against their sources, and validation of the request split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.functions.measures import or_zero, sum_where, sums, sums_or_zero
from adtally.marts.traffic import traffic_mart
from adtally.operators.dimensions import PLACEMENT, with_split_flags
from adtally.operators.joins import join_lookup, union_all
from adtally.operators.traffic import split_audience
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import LOOKUP_KEYS, TERMS


def mart_totals_audit(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the daily totals of both marts against the sources to reveal over- or undercounting.

    The revenue mart fans out each delivery row once per combination of matching lookup rows, so its counts are
    derived in the same pass as the source counts, without running the pricing step.
    """
    inputs = open_inputs(spark, source)

    def count_duplicates(
        lookup: DataFrame, key_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        return (
            lookup.groupBy(*key_cols)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )

    def fanout(count_col: str) -> Column:
        return F.coalesce(count_col, F.lit(1))

    with_fanout = join_lookup(
        inputs.delivery, count_duplicates(inputs.models, ["eid2"], "models"), ["eid2"]
    )
    with_fanout = join_lookup(
        with_fanout, count_duplicates(inputs.formats, PLACEMENT, "formats"), PLACEMENT
    )
    campaign_days = with_fanout.groupBy(
        "date", "flight_id", month_of("date").alias("month_")
    ).agg(
        F.count("*").alias("source_rows"),
        F.sum("impressions").alias("source_impressions"),
        F.sum(fanout("models") * fanout("formats")).alias("revenue_rows"),
        F.sum(fanout("models") * fanout("formats") * F.col("impressions")).alias(
            "revenue_impressions"
        ),
    )
    joined = join_lookup(
        campaign_days,
        count_duplicates(inputs.terms, LOOKUP_KEYS[TERMS], "terms"),
        LOOKUP_KEYS[TERMS],
    )
    counts = {
        name: F.col(name) * fanout("terms")
        for name in ("revenue_rows", "revenue_impressions")
    }
    return _reconcile_totals(
        inputs.requests,
        traffic_mart(spark, inputs, rules=rules),
        joined.withColumns(counts),
    )


def compare_with_sources(
    inputs: Inputs, traffic: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Reconcile the daily totals of the given marts, such as the stored ones, against the sources."""
    return _reconcile_totals(
        inputs.requests,
        traffic,
        inputs.delivery.selectExpr(
            "date", "impressions AS source_impressions", "1 AS source_rows"
        ),
        revenue.selectExpr(
            "date", "impressions AS revenue_impressions", "1 AS revenue_rows"
        ),
    )


def _reconcile_totals(
    requests: DataFrame, traffic: DataFrame, *delivery_counts: DataFrame
) -> DataFrame:
    count_dfs = [
        requests.selectExpr("date", "requests AS source_requests"),
        traffic.selectExpr(
            "date", "requests AS traffic_requests", "impressions AS traffic_impressions"
        ),
        *delivery_counts,
    ]
    by_date = union_all(count_dfs).groupBy("date")
    totals = by_date.agg(
        *sums_or_zero("source_requests", "traffic_requests"),
        *sums_or_zero(
            "source_impressions", "traffic_impressions", "revenue_impressions"
        ),
        *sums_or_zero("source_rows", "revenue_rows"),
    )
    is_balanced = (
        (F.col("traffic_requests") == F.col("source_requests"))
        & (F.col("traffic_impressions") == F.col("source_impressions"))
        & (F.col("revenue_impressions") == F.col("source_impressions"))
        & (F.col("revenue_rows") == F.col("source_rows"))
    )
    return totals.withColumn("balanced", is_balanced)


def audience_split_check(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each day's audience data for the request split, and compare the DAU share with the delivery share."""
    inputs = open_inputs(spark, source)
    daily_delivery = (
        with_split_flags(inputs.delivery, inputs.models, rules)
        .groupBy("date")
        .agg(
            sum_where(F.col("is_logged"), "impressions").alias("x_impressions"),
            sum_where(F.col("is_hidden"), "impressions").alias("x02_impressions"),
        )
    )
    is_logged = F.col("model") == rules.logged_model
    daily_audience = (
        split_audience(inputs.audience, rules)
        .filter(F.col("active_users").isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(is_logged).alias("logged_rows"),
            F.count_if(~is_logged).alias("hidden_rows"),
            sum_where(is_logged, "active_users").alias("logged_users"),
            *sums("active_users"),
        )
    )
    status = (
        F.when(or_zero(F.least("logged_rows", "hidden_rows")) == 0, "missing")
        .when(F.greatest("logged_rows", "hidden_rows") > 1, "repeated")
        .when(F.col("active_users") <= 0, "no_users")
        .otherwise("ok")
    )
    return join_lookup(
        daily_delivery.filter(F.col("date").isNotNull()), daily_audience, ["date"]
    ).select(
        "date",
        status.alias("status"),
        F.when(status == "ok", F.try_divide("logged_users", "active_users")).alias(
            "dau_share"
        ),
        "x_impressions",
        "x02_impressions",
        F.try_divide(
            "x_impressions", F.col("x_impressions") + F.col("x02_impressions")
        ).alias("delivery_share"),
    )
