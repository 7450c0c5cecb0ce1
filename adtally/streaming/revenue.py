"""Streaming jobs for invoiced and accrued revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import date_literal, month_of, parse_date
from adtally.functions.labels import channel, platform_share
from adtally.functions.measures import sums
from adtally.marts.revenue import RevenueMart
from adtally.operators import billing, rates
from adtally.operators.allocation import with_distinct_terms
from adtally.operators.billing import billed_count
from adtally.operators.dimensions import PLACEMENT, with_model
from adtally.operators.joins import join_lookup
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import FORMATS, MODELS, TERMS
from adtally.sources.versioned import VersionedTable
from adtally.streaming.sinks import Fold, result_folder, start_stream, summed, upsert


def keep_invoice_totals(
    payments: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact gross, net and seller totals per campaign, billing format and month, using keys as entered."""
    table = VersionedTable(payments.sparkSession, result_folder(target), F.col("month"))
    agg_exprs = summed("invoice_lines", *billing.INVOICED) | {
        "last_load_date": "max(last_load_date)"
    }
    agg_spec = Fold(("id_im", "number1", "month"), agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.withColumn("month", month_of("period1")).groupBy(
            *agg_spec.key
        )
        upsert(
            table,
            grouped.agg(
                *billing.invoice_sums(), F.max("load_date").alias("last_load_date")
            ),
            batch_id,
            agg_spec,
        )

    return start_stream(
        payments.drop("rk_name", "month_end", "end_date"),
        target,
        process_batch,
        interval,
    )


def freeze_rates(
    spark: SparkSession, source: Source, target: str, *, rules: Rules = DEFAULT_RULES
) -> VersionedTable:
    """Snapshot the latest rates and the forecast cutoff under ``target``, unless a snapshot already exists."""
    snapshot = VersionedTable(spark, f"{target}/rates", F.lit(0))
    if not snapshot.exists():
        mart = RevenueMart(spark, source, rules)
        snapshot.overwrite(mart.last_rates, forecast_cutoff=mart.cutoffs.forecast)
    return snapshot


def keep_revenue_accrual(
    delivery: DataFrame,
    source: Source,
    target: str,
    *,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain forecast revenue for open months by day, format and channel.

    The rates and cutoff are snapshotted from ``source`` on the first run, so that a restart cannot mix
    different rates within one total. Use a new target after each finance report.
    """
    spark = delivery.sparkSession
    snapshot = freeze_rates(spark, source, target, rules=rules)
    cutoff = date_literal(parse_date(snapshot.notes()["forecast_cutoff"]))
    last_rates = snapshot.read()
    group_keys = ("date", "format", "channel")
    agg_spec = Fold(group_keys, summed("billable_units", *rates.FORECASTS))
    table = VersionedTable(spark, result_folder(target), month_of("date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = open_inputs(spark, source, [MODELS, FORMATS, TERMS])
        open_terms = inputs.terms.filter(F.col("month_") >= month_of(cutoff))
        labelled_df = billing.with_billing_labels(batch_df, inputs.formats, rules)
        # Pre-aggregate so that large campaigns do not skew the join with the billing terms.
        campaign_totals = (
            with_model(labelled_df, inputs.models)
            .withColumn("channel", channel(rules))
            .groupBy(*group_keys, *billing.TERMS_KEY, "is_paid")
            .agg(*sums("impressions", "complete_views"))
        )
        billable_df = with_distinct_terms(campaign_totals, open_terms).withColumns(
            {
                "billable_units": F.col("term_rows") * billed_count(rules),
                "platform_share": platform_share(rules),
            }
        )
        forecast_df = rates.with_forecast(
            join_lookup(billable_df, last_rates, ["format"]), cutoff, rules
        )
        upsert(
            table,
            forecast_df.groupBy(*group_keys).agg(*sums(*agg_spec.totals)),
            batch_id,
            agg_spec,
        )

    input_cols = (
        "date",
        *PLACEMENT,
        "eid2",
        "flight_id",
        "income_source",
        "impressions",
        "complete_views",
    )
    return start_stream(
        delivery.filter(F.col("date") > cutoff).select(*input_cols),
        target,
        process_batch,
        interval,
    )
