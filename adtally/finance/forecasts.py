"""Corrected revenue forecast and evaluation of the standard forecast."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, month_of
from adtally.functions.measures import sums
from adtally.marts.revenue import RevenueMart
from adtally.operators import allocation, billing, rates
from adtally.operators.joins import join_lookup, materialise_unless_small, union_all
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def revenue_forecast_corrected(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each campaign's open months using the latest rates for its billing format and measure.

    Unlike the mart's forecast, this never prices impressions as completed views, mixes measures in the seller
    share or pays a seller for self-promotion, so the seller, platform and developer amounts always sum to the gross.
    """
    rules = replace(rules, seller_share_by_measure=True, gate_seller_forecast=True)
    mart = RevenueMart(spark, source, rules)
    cutoff = date_literal(mart.cutoffs.settlement)
    latest_rates_df = (
        mart.monthly_rates.filter("unit_price <> 0")
        .groupBy("billing_format", "measure")
        .agg(
            F.max("month").alias("rate_month"),
            F.max_by("unit_price", "month").alias("last_unit_price"),
            F.max_by("seller_share", "month").alias("last_seller_share"),
        )
    )
    unsettled_df = mart.actuals.filter(F.col("date") > cutoff)
    with_rates_df = join_lookup(
        unsettled_df, latest_rates_df, ["billing_format", "measure"], match_nulls=True
    )
    return (
        rates.with_forecast(with_rates_df, cutoff, rules)
        .withColumnsRenamed(
            {"last_unit_price": "unit_price", "last_seller_share": "seller_share"}
        )
        .groupBy(
            "month",
            "flight_id",
            "billing_format",
            "measure",
            "rate_month",
            "unit_price",
            "seller_share",
        )
        .agg(
            *sums(
                "gross_forecast",
                "seller_forecast",
                "revenue_forecast",
                "developer_forecast",
            )
        )
    )


def forecast_rule_impact(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare blended amounts per month and format before and after applying the two seller corrections.

    The corrections are ``seller_share_by_measure`` and ``gate_seller_forecast``. Both forecasts share one
    ledger, so delivery is read only once.
    """
    mart = RevenueMart(spark, source, rules)
    corrected_rules = replace(
        rules, seller_share_by_measure=True, gate_seller_forecast=True
    )
    prefixes = ("revenue", "developer", "seller")

    def build_forecast(variant_rules: Rules, suffix: str) -> DataFrame:
        latest_rates_df = materialise_unless_small(
            rates.last_rates(rates.realised_rates(mart.actuals, variant_rules))
        )
        with_rates_df = join_lookup(mart.actuals, latest_rates_df, ["format"])
        blended_df = rates.with_blend(
            rates.with_forecast(
                with_rates_df, date_literal(mart.cutoffs.forecast), variant_rules
            )
        )
        return blended_df.selectExpr(
            "month",
            "format",
            *(f"{prefix}_blended AS {prefix}_{suffix}" for prefix in prefixes),
        )

    totals_df = (
        union_all(
            [
                build_forecast(rules, "blended"),
                build_forecast(corrected_rules, "corrected"),
            ]
        )
        .groupBy("month", "format")
        .agg(
            *sums(
                *(
                    f"{prefix}_{suffix}"
                    for prefix in prefixes
                    for suffix in ("blended", "corrected")
                )
            )
        )
    )
    return totals_df.withColumn(
        "revenue_ratio", F.try_divide("revenue_corrected", "revenue_blended")
    )


def forecast_backtest(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the forecast for each invoiced month using the latest price known before that month.

    Absolute error is computed per campaign and then summed, so over- and under-forecasts do not cancel out.
    """
    mart = RevenueMart(spark, source, rules)
    key = ["month", "format"]
    prior_window = (
        Window.partitionBy("format")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_prices_df = mart.format_rates.groupBy(*key).agg(
        F.max(rates.latest_known("unit_price"))
        .over(prior_window)["value"]
        .alias("prior_price")
    )
    campaigns_df = (
        mart.actuals.filter("gross_actual IS NOT NULL AND is_paid = 1")
        .groupBy(*key, "flight_id")
        .agg(*sums("billable_units", "gross_actual"))
    )
    forecast = F.col("prior_price") * F.col("billable_units")
    backtest_df = (
        join_lookup(campaigns_df, prior_prices_df, key)
        .groupBy(*key, "prior_price")
        .agg(
            *sums("billable_units"),
            F.sum("gross_actual").alias("actual_gross"),
            F.sum(F.abs(forecast - F.col("gross_actual"))).alias("absolute_error"),
        )
    )
    return backtest_df.select(
        *(*key, "billable_units", "actual_gross", "prior_price"),
        forecast.alias("forecast_gross"),
        F.try_divide(forecast, "actual_gross").alias("forecast_ratio"),
        "absolute_error",
    )


def revenue_vintages(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly revenue per format as of the end of each month in which a finance report was loaded.

    Each vintage has its own allocation, cutoffs and rates. Delivery is read only once: it is pre-aggregated
    by load month, and the aggregates are replicated to every vintage from that month onwards.
    """
    inputs = open_inputs(spark, source)
    vintage_key = ["vintage"]
    payments_df = inputs.payments.withColumn("arrived", month_of("load_date"))
    vintages = F.array(
        *(
            date_literal(month)
            for (month,) in payments_df.select("arrived").distinct().collect()
        )
    )

    def explode_vintages(df: DataFrame) -> DataFrame:
        return df.withColumn("vintage", F.explode(vintages.cast("array<date>"))).filter(
            "vintage >= arrived"
        )

    cutoffs_df = materialize(
        billing.find_cutoffs(explode_vintages(payments_df), vintage_key)
    )
    cutoffs_passed = billing.cutoffs_passed(
        cutoff for row in cutoffs_df.drop(*vintage_key).collect() for cutoff in row
    )
    delivery_df = billing.with_billing_labels(inputs.delivery, inputs.formats, rules)
    summary_df = allocation.summarise_delivery(
        delivery_df.withColumn("arrived", month_of("load_date")),
        inputs.models,
        cutoffs_passed,
        by=["arrived"],
    )
    invoices_df = billing.sum_invoices(explode_vintages(payments_df), vintage_key)
    ledger_df = allocation.build_ledger(
        explode_vintages(summary_df),
        inputs.terms,
        materialize(invoices_df),
        rules,
        vintage_key,
    )
    with_cutoffs_df = allocation.with_floating_totals(
        materialize(join_lookup(ledger_df, cutoffs_df, vintage_key))
    )
    actuals_df = allocation.with_actuals(
        with_cutoffs_df, F.col("settlement_cutoff"), rules
    )
    latest_rates_df = materialise_unless_small(
        rates.last_rates(
            rates.realised_rates(actuals_df, rules, vintage_key), vintage_key
        )
    )
    forecast_df = rates.with_forecast(
        join_lookup(actuals_df, latest_rates_df, [*vintage_key, "format"]),
        F.col("forecast_cutoff"),
        rules,
    )
    return (
        rates.with_blend(forecast_df)
        .groupBy("vintage", "month", "format")
        .agg(*sums("row_count", "gross_actual", "gross_blended", "revenue_blended"))
    )
