"""Checks for invoice lines, billing terms and bookings that put revenue at risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, month_of
from adtally.functions.labels import paid_flag
from adtally.functions.measures import sums
from adtally.operators.billing import TERMS_KEY
from adtally.operators.joins import join_lookup
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def suspect_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice lines that finance should review, each with its first failed check in ``problem``.

    A wrong date on one line can shift the cutoffs for every campaign. A ``future_month`` ends after the line's
    load date and closes months that have not been invoiced. An ``outlasting_booking`` ends after every booking
    in the latest month and moves the forecast cutoff before the settlement cutoff.
    """
    invoice_lines = open_inputs(spark, source).payments
    is_future = F.col("month_end") > F.col("load_date")
    booking_sort_key = F.struct("month_end", F.isnull("end_date"), "end_date")
    latest_booking = (
        invoice_lines.filter(~is_future).agg(F.max(booking_sort_key)).scalar()
    )
    gross = F.col("amount")
    net = F.col("gross_revenue")
    problem = (
        F.when(
            F.col("id_im").isNull()
            | F.col("number1").isNull()
            | F.col("period1").isNull(),
            "incomplete_key",
        )
        .when(gross.isNull() | net.isNull(), "missing_money")
        .when(F.signum(gross) * F.signum(net) < 0, "opposite_signs")
        .when(F.abs(net) > F.abs(gross), "net_above_gross")
        .when(~F.col("month_end").eqNullSafe(F.last_day("period1")), "wrong_month_end")
        .when(is_future, "future_month")
        .when(F.col("end_date").isNull(), "no_end_date")
        .when(F.col("end_date") > latest_booking["end_date"], "outlasting_booking")
    )
    return invoice_lines.withColumn("problem", problem).filter(
        F.col("problem").isNotNull()
    )


def billing_terms_gaps(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return paid campaign months with an ambiguous billing unit, with their impressions and completed views.

    Terms are ``conflicting`` if they specify different units or the marts bill the month in both, as happens when
    a second row has a null or misspelt measure. They are ``ignored`` if they specify completed views but a
    mid-month date or inexact spelling makes the marts bill impressions, and ``missing`` if they specify no unit.
    """
    inputs = open_inputs(spark, source)
    monthly_delivery = (
        inputs.delivery.filter(
            (paid_flag(rules) == 1)
            & F.col("flight_id").isNotNull()
            & F.col("date").isNotNull()
        )
        .groupBy("flight_id", month_of("date").alias("month"))
        .agg(*sums("impressions", "complete_views"))
    )
    is_views_normalised = (
        F.lower(F.trim("measure")) == rules.completed_view_measure.lower()
    )
    is_month_start = F.dayofmonth("month_") == 1
    is_views_exact = F.col("measure").eqNullSafe(rules.completed_view_measure)
    monthly_terms = inputs.terms.groupBy(
        "flight_id", month_of("month_").alias("month")
    ).agg(
        F.bool_or(is_views_normalised).alias("some_mean_views"),
        F.bool_and(is_views_normalised).alias("all_mean_views"),
        F.bool_or(is_month_start & is_views_exact).alias("bills_views"),
        F.bool_or(is_month_start & ~is_views_exact).alias("bills_impressions"),
    )
    status = (
        F.when(F.col("some_mean_views").isNull(), "missing")
        .when(F.col("bills_views") & F.col("bills_impressions"), "conflicting")
        .when(F.col("some_mean_views") & ~F.col("all_mean_views"), "conflicting")
        .when(F.col("all_mean_views") & ~F.col("bills_views"), "ignored")
    )
    return (
        join_lookup(monthly_delivery, monthly_terms, TERMS_KEY)
        .select(*TERMS_KEY, status.alias("status"), "impressions", "complete_views")
        .filter(F.col("status").isNotNull())
    )


def campaign_booking_status(
    spark: SparkSession, source: Source, *, max_idle_days: int = 7
) -> DataFrame:
    """Compare each invoiced campaign's delivery with the latest booking end date on its invoices.

    ``idle_days`` counts the booked days elapsed since its last impression. A campaign above ``max_idle_days`` has
    ``stalled`` or ``ended_early``, and one delivered after its booking ended ``overran``. A campaign is
    ``never_delivered`` if its id, as entered, has no impressions, and ``open_ended`` if no invoice has an end date.
    """
    inputs = open_inputs(spark, source)
    bookings = inputs.payments.groupBy(F.col("id_im").alias("flight_id")).agg(
        F.max("end_date").alias("booked_until")
    )
    campaign_delivery = materialize(
        inputs.delivery.filter("date IS NOT NULL AND impressions > 0")
        .groupBy("flight_id")
        .agg(F.max("date").alias("last_date"), *sums("impressions"))
        .withColumn("flight_id", F.col("flight_id").cast("string"))
    )
    as_of_date = date_literal(campaign_delivery.agg(F.max("last_date")).first()[0])
    idle_days = F.datediff(
        F.greatest(F.least("booked_until", as_of_date), "last_date"), "last_date"
    )
    is_idle = idle_days > max_idle_days
    is_booked = F.col("booked_until") > as_of_date
    status = (
        F.when(F.col("last_date").isNull(), "never_delivered")
        .when(F.col("booked_until").isNull(), "open_ended")
        .when(F.col("last_date") > F.col("booked_until"), "overran")
        .when(is_booked & is_idle, "stalled")
        .when(is_booked, "running")
        .when(is_idle, "ended_early")
        .otherwise("completed")
    )
    return join_lookup(
        bookings.dropna(subset="flight_id"), campaign_delivery, ["flight_id"]
    ).select(
        "flight_id",
        "booked_until",
        "last_date",
        "impressions",
        idle_days.alias("idle_days"),
        status.alias("status"),
    )
