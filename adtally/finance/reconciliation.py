"""Reconcile invoices with delivery and suggest matches for unmatched invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.functions.measures import or_zero, sums
from adtally.functions.text import (
    first_number,
    normalise_billing_format,
    normalise_name,
)
from adtally.marts.revenue import campaign_delivery, campaign_invoices
from adtally.operators.billing import (
    CAMPAIGN_KEY,
    INVOICED,
    has_campaign_key,
    with_campaign_key,
)
from adtally.operators.dimensions import with_format
from adtally.operators.joins import join_skewed, union_all
from adtally.operators.similarity import closest_pairs
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def invoice_reconciliation(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile delivery and invoice totals for every campaign key present in either source.

    Only amounts with status ``allocated`` reach the revenue mart; other statuses give the reason for exclusion.
    """
    inputs = open_inputs(spark, source)
    totals_df = (
        union_all(
            [
                campaign_delivery(spark, inputs, rules=rules),
                campaign_invoices(spark, inputs),
            ]
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *(
                or_zero(F.max(name)).alias(name)
                for name in ("delivery_rows", "invoice_lines")
            ),
            *(F.max(name).alias(name) for name in ("campaign_units", *INVOICED)),
        )
    )
    return totals_df.withColumn(
        "status", reconciliation_status(F.col("invoice_lines") > 0)
    )


def reconciliation_status(is_invoiced: Column | bool = True) -> Column:
    """Derive a status from the campaign key and delivery totals: ``allocated``, or the reason allocation fails."""
    return (
        F.when(~has_campaign_key(), "incomplete_key")
        .when(F.col("delivery_rows") == 0, "no_delivery")
        .when(~F.lit(is_invoiced), "not_invoiced")
        .when(or_zero("campaign_units") == 0, "no_units")
        .otherwise("allocated")
    )


def invoice_key_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return unmatched invoice lines, flagging those that match delivery after normalising their id and format."""
    inputs = open_inputs(spark, source)
    delivery_keys_df = materialize(
        with_format(inputs.delivery, inputs.formats)
        .select("flight_id", "billing_format", month_of("date").alias("month"))
        .filter(has_campaign_key())
        .distinct()
        .withColumn("flight_id", F.col("flight_id").cast("string"))
    )
    repaired_df = join_skewed(
        with_campaign_key(inputs.payments), delivery_keys_df, CAMPAIGN_KEY, "left_anti"
    ).withColumns(
        {
            "flight_id": first_number("id_im"),
            "billing_format": normalise_billing_format("number1"),
        }
    )
    normalised_keys_df = delivery_keys_df.withColumns(
        {
            "billing_format": normalise_billing_format("billing_format"),
            "found": F.lit(True),
        }
    ).distinct()
    return join_skewed(repaired_df, normalised_keys_df, CAMPAIGN_KEY).select(
        *("period1", "id_im", "number1", "amount"),
        F.col("flight_id").alias("repaired_id"),
        F.col("billing_format").alias("repaired_format"),
        F.col("found").isNotNull().alias("recovered"),
    )


def invoice_name_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match invoice lines with an unknown id to the campaign with the closest name in the same month.

    Matching ignores case and punctuation and allows an edit distance of up to two.
    """
    inputs = open_inputs(spark, source)
    campaigns_df = materialize(
        inputs.delivery.filter(F.col("flight_id").isNotNull())
        .select("flight_id", month_of("date").alias("month"), "campaign")
        .distinct()
    )
    known_ids_df = campaigns_df.select(
        F.col("flight_id").cast("string").alias("id_im")
    ).distinct()
    unmatched_df = materialize(
        join_skewed(inputs.payments, known_ids_df, ["id_im"], "left_anti")
        .groupBy(month_of("period1").alias("month"), "rk_name")
        .agg(F.count("*").alias("invoice_lines"), *sums("amount"))
        .withColumn("probe", normalise_name("rk_name"))
    )
    probes_df = (
        unmatched_df.filter("month IS NOT NULL AND probe <> ''")
        .select("month", "probe")
        .distinct()
    )
    candidates_df = materialize(
        campaigns_df.withColumn("candidate", normalise_name("campaign"))
        .filter("month IS NOT NULL AND candidate <> ''")
        .groupBy("month", "candidate")
        .agg(F.min("flight_id").alias("flight_id"))
    )
    best_matches_df = (
        closest_pairs(probes_df, candidates_df, within=["month"])
        .groupBy("month", "probe")
        .agg(F.min(F.struct("distance", "flight_id")).alias("best"))
    )
    return unmatched_df.join(best_matches_df, ["month", "probe"], "left").select(
        "month", "rk_name", "invoice_lines", "amount", "best.flight_id", "best.distance"
    )
