"""Unit price analysis: outlier detection, price-volume decomposition and valuation of unbilled delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.finance.reconciliation import invoice_reconciliation
from adtally.functions.dates import date_literal
from adtally.functions.measures import sums
from adtally.marts.revenue import RevenueMart, monthly_format_rates
from adtally.operators.billing import CAMPAIGN_KEY
from adtally.operators.joins import join_lookup, materialise_unless_small
from adtally.operators.ranking import with_positions
from adtally.operators.rates import RATE_KEY
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source

# Relative tolerance below which price differences are treated as floating-point noise.
_PRICE_TOLERANCE = 1e-9


def campaign_price_outliers(
    spark: SparkSession,
    source: Source,
    *,
    factor: float = 4,
    min_peers: int = 5,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag outliers by comparing each campaign's unit price to the exact median for its billing format and month.

    A price more than ``factor`` times above or below the median is likely a data entry error that would skew
    the forecast.
    """
    key = ["billing_format", "month"]
    prices_df = (
        invoice_reconciliation(spark, source, rules=rules)
        .filter("status = 'allocated' AND campaign_units > 0 AND campaign_gross > 0")
        .select(
            *CAMPAIGN_KEY,
            (F.col("campaign_gross").cast("double") / F.col("campaign_units")).alias(
                "unit_price"
            ),
        )
    )
    ranked_df = with_positions(prices_df, key, ["unit_price", "flight_id"])
    is_median_row = F.abs(2 * F.col("position") - F.col("group_rows") - 1) <= 1
    medians_df = materialise_unless_small(
        ranked_df.filter(is_median_row)
        .groupBy(*key)
        .agg(F.avg("unit_price").alias("median_price"))
    )
    ratio = F.col("unit_price") / F.col("median_price")
    outlier_status = (
        F.when(F.col("group_rows") < min_peers, "few_peers")
        .when(ratio > factor, "high")
        .when(ratio < 1 / factor, "low")
        .otherwise("usual")
    )
    return join_lookup(ranked_df, medians_df, key).select(
        *CAMPAIGN_KEY,
        "unit_price",
        F.col("group_rows").alias("peers"),
        "median_price",
        ratio.alias("price_ratio"),
        outlier_status.alias("verdict"),
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each month-on-month change in invoiced gross into volume and price effects."""
    window = Window.partitionBy("billing_format", "measure").orderBy("month")
    previous_row = F.lag(
        F.struct("month", "month_gross", "month_paying_units", "unit_price")
    ).over(window)
    consecutive_months_df = (
        monthly_format_rates(spark, source, rules=rules)
        .filter(F.col("unit_price").isNotNull())
        .withColumn("before", previous_row)
        .filter(F.col("before.month") == F.add_months("month", -1))
    )
    units = F.col("month_paying_units")
    previous_units = F.col("before.month_paying_units")
    previous_price = F.col("before.unit_price")
    price_delta = F.col("unit_price") - previous_price
    return consecutive_months_df.select(
        *("billing_format", "measure", "month"),
        F.col("before.month_gross").alias("previous_gross"),
        ((units - previous_units) * previous_price).alias("volume_effect"),
        F.when(
            F.abs(price_delta) > _PRICE_TOLERANCE * F.abs(previous_price),
            price_delta * units,
        )
        .otherwise(0.0)
        .alias("price_effect"),
        F.col("month_gross").alias("gross"),
    )


def unbilled_delivery_value(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the value of uninvoiced paid delivery in settled months, using the latest price as of each month."""
    mart = RevenueMart(spark, source, rules)
    is_settled = F.col("date") <= date_literal(mart.cutoffs.settlement)
    unbilled_df = (
        mart.actuals.filter(
            is_settled & F.col("campaign_gross").isNull() & (F.col("is_paid") == 1)
        )
        .groupBy(*CAMPAIGN_KEY, "measure")
        .agg(*sums("billable_units"))
    )
    window = Window.partitionBy("billing_format", "measure").orderBy("month")
    latest_price = F.max(
        F.when(F.col("unit_price").isNotNull(), F.struct("month", "unit_price"))
    ).over(window)
    prices_df = mart.monthly_rates.select(
        *RATE_KEY,
        latest_price["month"].alias("price_month"),
        latest_price["unit_price"].alias("unit_price"),
    )
    with_prices_df = join_lookup(unbilled_df, prices_df, RATE_KEY, match_nulls=True)
    return with_prices_df.withColumn(
        "estimated_gross", F.col("billable_units") * F.col("unit_price")
    )
