"""Billable units, invoice totals and cutoff dates."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, month_of
from adtally.functions.labels import (
    channel,
    label_or_placeholder,
    paid_flag,
    platform_share,
)
from adtally.functions.measures import MONEY_TOTAL
from adtally.operators.dimensions import with_format, with_model
from adtally.operators.joins import (
    fits_broadcast,
    join_busiest_in_place,
    join_lookup,
    materialise_unless_small,
)
from adtally.rules import Rules

# Invoices are issued per campaign, billing format and month; billing terms per campaign and month.
CAMPAIGN_KEY = ("flight_id", "billing_format", "month")
TERMS_KEY = ("flight_id", "month")
INVOICED = ("campaign_gross", "campaign_net", "campaign_seller")


class Cutoffs(NamedTuple):
    """Cutoff dates: delivery up to ``settlement`` counts as invoiced; delivery after ``forecast`` gets a forecast."""

    settlement: date | None
    forecast: date | None


def find_cutoffs(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the settlement and forecast cutoffs.

    The settlement cutoff is the end of the latest invoiced month. The forecast cutoff is the month end of the
    invoice with the latest campaign end date, where a null end date counts as the latest.
    """
    sort_key = F.struct(F.col("end_date").isNull(), "end_date", "month_end")
    return payments.groupBy(*by).agg(
        F.max("month_end").alias("settlement_cutoff"),
        F.max(sort_key).getField("month_end").alias("forecast_cutoff"),
    )


def cutoffs_passed(cutoffs: Iterable[date | None]) -> Column:
    """Count the distinct cutoffs before ``date``. Days in a month with the same count are priced the same."""
    cutoff_dates = sorted({cutoff for cutoff in cutoffs if cutoff is not None})
    return sum(
        ((F.col("date") > date_literal(cutoff)).cast("int") for cutoff in cutoff_dates),
        F.lit(0),
    )


def with_billing_labels(
    delivery: DataFrame, formats: DataFrame, rules: Rules
) -> DataFrame:
    """Add the format columns, ``month`` and ``is_paid``, which determine the prices that apply to a row."""
    return with_format(delivery, formats).withColumns(
        {"month": month_of("date"), "is_paid": paid_flag(rules)}
    )


def with_dashboard_labels(
    delivery: DataFrame, models: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``model``, ``surface_group``, ``channel`` and ``app_name``."""
    return with_model(delivery, models).withColumns(
        {"channel": channel(rules), "app_name": label_or_placeholder("app_id")}
    )


def billed_count(
    rules: Rules, impressions: str = "impressions", views: str = "complete_views"
) -> Column:
    """Return completed views if ``measure`` is the completed-view measure, otherwise (even if null) impressions."""
    return F.when(
        F.col("measure") == rules.completed_view_measure, F.col(views)
    ).otherwise(F.col(impressions))


def distinct_terms(terms: DataFrame) -> DataFrame:
    """Deduplicate terms by campaign, ``month`` and ``measure``, keeping the original row count in ``term_rows``."""
    return terms.groupBy("flight_id", F.col("month_").alias("month"), "measure").agg(
        F.count("*").alias("term_rows")
    )


def repeat_by_term_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``term_rows`` times (once if null) to reproduce the fan-out of a join with the raw terms."""
    copies = F.explode_outer(
        F.array_repeat(F.lit(True), F.col("term_rows").cast("int"))
    )
    return df.withColumn("_term", copies).drop("_term", "term_rows")


def with_billable_units(
    delivery: DataFrame, terms: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``measure``, ``billable_units`` and ``platform_share`` to delivery with billing labels.

    If the terms are too large to broadcast, delivery rows are first counted per key, so that only the rows of
    low-volume campaigns are shuffled.
    """
    deduped = materialise_unless_small(distinct_terms(terms))
    if fits_broadcast(deduped):
        joined = join_lookup(delivery, deduped, TERMS_KEY)
    else:
        counts = delivery.groupBy(*TERMS_KEY).agg(F.count("*").alias("row_count"))
        # Keys containing a null match no terms, but stay in the lookup so that their rows can also avoid the shuffle.
        joined = join_busiest_in_place(
            delivery,
            join_lookup(counts, deduped, TERMS_KEY),
            TERMS_KEY,
            match_nulls=True,
        )
    return repeat_by_term_rows(joined).withColumns(
        {"billable_units": billed_count(rules), "platform_share": platform_share(rules)}
    )


def has_campaign_key() -> Column:
    """Return a predicate that is true when all campaign key columns are non-null."""
    return (
        F.col("flight_id").isNotNull()
        & F.col("billing_format").isNotNull()
        & F.col("month").isNotNull()
    )


def with_campaign_key(payments: DataFrame) -> DataFrame:
    """Add the campaign key to invoice lines without normalising the entered values; ``flight_id`` is a string."""
    return payments.withColumns(
        {
            "flight_id": F.col("id_im"),
            "billing_format": F.col("number1"),
            "month": month_of("period1"),
        }
    )


def invoice_sums() -> list[Column]:
    """Return exact aggregates of invoice lines. Lines with a null gross or net are excluded from the seller total."""
    return [
        F.count("*").alias("invoice_lines"),
        F.sum("amount").alias("campaign_gross"),
        F.sum("gross_revenue").alias("campaign_net"),
        F.sum(F.col("amount") - F.col("gross_revenue"))
        .cast(MONEY_TOTAL)
        .alias("campaign_seller"),
    ]


def sum_invoices(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the invoiced gross, net and seller amounts per campaign key."""
    return with_campaign_key(payments).groupBy(*by, *CAMPAIGN_KEY).agg(*invoice_sums())
