"""Developer payout statements, revenue share scenarios and allocation in whole cents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.labels import label_or_placeholder, platform_share
from adtally.functions.measures import (
    MONEY_TOTAL,
    or_zero,
    sum_where,
    sums,
    sums_or_zero,
)
from adtally.marts.revenue import RevenueMart
from adtally.operators import allocation, billing
from adtally.operators.billing import CAMPAIGN_KEY
from adtally.operators.joins import join_lookup, join_skewed, materialise_unless_small
from adtally.operators.ranking import with_positions
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.tables import write_table
from adtally.sources.workspace import materialize, new_target_location


def developer_statements(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each app's monthly payout statement with settled, pending and cumulative settled amounts.

    ``target`` is partitioned by month. A rerun overwrites each partition and clears any that no longer have rows.
    """
    key = ("month", "app_id", "space_id")
    is_payable = F.col("date").isNotNull() & (platform_share(rules) < 1)
    statements_df = (
        RevenueMart(spark, source, rules)
        .summable(*key, where=is_payable)
        .groupBy(*key)
        .agg(
            *sums_or_zero("impressions"),
            or_zero(F.sum("developer_actual")).alias("settled"),
            sum_where(F.col("developer_actual").isNull(), "developer_forecast").alias(
                "pending"
            ),
        )
        .withColumn(
            "settled_to_date",
            F.sum("settled").over(
                Window.partitionBy("app_id", "space_id").orderBy("month")
            ),
        )
    )
    return write_table(
        statements_df,
        target or new_target_location(spark, "developer-statements"),
        partition_by=["month"],
    )


def platform_share_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    share_percents: Sequence[int] = (10, 20, 30, 50),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly platform and app earnings on ``rules.shared_formats`` under alternative platform shares.

    The share only affects how net revenue is split, so net revenue is aggregated once and split per scenario.
    """
    totals_df = RevenueMart(spark, source, rules).totals(
        ["month", "app_name"],
        ["revenue_blended", "developer_blended"],
        F.col("format").isin(*rules.shared_formats),
    )
    net_revenue = F.col("revenue_blended") + F.col("developer_blended")
    platform_fraction = F.col("share_percent") / 100
    return totals_df.select(
        F.explode(F.lit(list(share_percents))).alias("share_percent"), "*"
    ).withColumns(
        {
            "revenue_blended": net_revenue * platform_fraction,
            "developer_blended": net_revenue * (1 - platform_fraction),
        }
    )


def allocation_in_cents(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each campaign's invoiced gross to its apps in whole cents, preserving the exact total.

    Uses the largest remainder method: each share is rounded down, and leftover cents go to the largest remainders.
    """
    inputs = open_inputs(spark, source)
    delivery_df = billing.with_billing_labels(inputs.delivery, inputs.formats, rules)
    app_units_df = materialize(
        allocation.sum_campaign_units(
            delivery_df.withColumn("app_name", label_or_placeholder("app_id")),
            inputs.terms,
            rules,
            by=["app_name"],
        ).select(*CAMPAIGN_KEY, "app_name", F.col("campaign_units").alias("units"))
    )
    has_units = F.col("units") > 0
    totals_df = app_units_df.groupBy(*CAMPAIGN_KEY).agg(
        *sums("units"), sum_where(has_units, "units").alias("earning_units")
    )
    campaigns_df = materialise_unless_small(
        join_lookup(
            totals_df.filter("units <> 0"),
            billing.sum_invoices(inputs.payments),
            CAMPAIGN_KEY,
            "inner",
        )
        .filter(F.col("campaign_gross").isNotNull())
        .select(*CAMPAIGN_KEY, "earning_units", "campaign_gross")
    )
    shares_df = _with_whole_cents(
        join_skewed(app_units_df.filter(has_units), campaigns_df, CAMPAIGN_KEY, "inner")
    )
    ranked_df = with_positions(
        shares_df, CAMPAIGN_KEY, [F.desc("remainder"), "app_name"], summing=["whole"]
    )
    cents = F.col("whole") + (
        F.col("position") <= F.col("cents") - F.col("total_whole")
    ).cast("int")
    gross = F.when(F.col("campaign_gross") < 0, -cents).otherwise(cents) / 100
    return ranked_df.select(
        *CAMPAIGN_KEY, "app_name", "units", gross.cast(MONEY_TOTAL).alias("gross")
    )


def _with_whole_cents(app_units_df: DataFrame) -> DataFrame:
    """Add the exact integer quotient (``whole``) and ``remainder`` of ``cents * units / earning_units``.

    The evenly divisible part of ``cents`` is divided first to keep the product within 38 digits of precision.
    """
    units = F.col("units").cast("decimal(19,0)")
    total_units = F.col("earning_units").cast("decimal(19,0)")
    cents = (F.abs("campaign_gross") * 100).cast("decimal(28,0)")
    base_cents = ((cents - cents % total_units) / total_units).cast(
        "decimal(28,0)"
    ) * units
    residual = (cents % total_units) * units
    quotient = base_cents + ((residual - residual % total_units) / total_units).cast(
        "decimal(19,0)"
    )
    return app_units_df.withColumns(
        {
            "cents": cents,
            "whole": quotient.cast("decimal(28,0)"),
            "remainder": (residual % total_units).cast("long"),
        }
    )
