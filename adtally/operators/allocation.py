"""Allocation of each campaign's invoices to its delivery, in proportion to billable units.

All amounts are linear in the units, so the same formulas apply to raw and aggregated delivery rows. This
allows a *ledger*: delivery pre-aggregated to a few rows per campaign and month, joined to the invoices.
Campaign totals and rates are computed from the ledger, so only aggregates are shuffled. Map-side
aggregation reduces even a skewed campaign with a third of all rows to a few rows per task.

The ``by`` arguments specify additional grouping columns, for example to keep one ledger per vintage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.labels import platform_share
from adtally.functions.measures import sums
from adtally.operators.billing import (
    CAMPAIGN_KEY,
    INVOICED,
    TERMS_KEY,
    billed_count,
    distinct_terms,
    has_campaign_key,
    repeat_by_term_rows,
)
from adtally.operators.joins import (
    fits_broadcast,
    join_busiest_in_place,
    join_lookup,
    join_skewed,
)
from adtally.rules import Rules

# Delivery rows have the same prices if they match on these columns and fall on the same side of every cutoff.
PRICE_KEY = (*CAMPAIGN_KEY, "format", "is_paid")
ACTUALS = ("gross_actual", "revenue_actual", "developer_actual", "seller_actual")

# Keep correlated columns adjacent so that they compress together in the shuffle.
_SHUFFLE_ORDER = (
    *(
        "pad_id",
        "block_id",
        "adv_format",
        "format",
        "format_group",
        "bp_format",
        "billing_format",
    ),
    *(
        "income_source",
        "is_paid",
        "month",
        "date",
        "campaign",
        "flight_id",
        "eid2",
        "app_id",
        "space_id",
    ),
)


def summarise_delivery(
    delivery: DataFrame,
    models: DataFrame,
    cutoffs_passed: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate delivery with billing labels by price key; ``date`` becomes the latest date in each group.

    A duplicate device code in the lookup fans out rows in the mart but does not affect campaign units, so every
    count is summed both as delivered and, under ``mart_*``, with that fan-out applied.
    """
    device_counts = models.groupBy("eid2").agg(F.count("*").alias("listings"))
    fanout = F.coalesce("listings", F.lit(1))
    return (
        join_lookup(delivery, device_counts, ["eid2"])
        .groupBy(*by, *PRICE_KEY, cutoffs_passed.alias("cutoffs_passed"))
        .agg(
            F.max("date").alias("date"),
            F.count("*").alias("source_rows"),
            *sums("impressions", "complete_views"),
            F.sum(fanout).alias("mart_rows"),
            F.sum(fanout * F.col("impressions")).alias("mart_impressions"),
            F.sum(fanout * F.col("complete_views")).alias("mart_complete_views"),
        )
    )


def with_distinct_terms(
    summary: DataFrame, terms: DataFrame, *, skewed: bool = False
) -> DataFrame:
    """Join aggregated delivery to deduplicated terms, giving one row per ``measure`` with its ``term_rows`` count.

    Set ``skewed`` if a campaign can still have a very large number of rows, for example when aggregated by app.
    """
    join_fn = join_skewed if skewed else join_lookup
    return join_fn(summary, distinct_terms(terms), TERMS_KEY).withColumn(
        "term_rows", F.coalesce("term_rows", F.lit(1))
    )


def sum_billed_delivery(
    delivery: DataFrame,
    terms: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
    *,
    skewed: bool = False,
) -> DataFrame:
    """Sum ``delivery_rows`` and ``campaign_units`` per campaign key and ``measure``; cast ``flight_id`` to string."""
    summary = delivery.groupBy(*CAMPAIGN_KEY, *by).agg(
        F.count("*").alias("source_rows"), *sums("impressions", "complete_views")
    )
    return with_distinct_terms(summary, terms, skewed=skewed).withColumns(
        {
            "flight_id": F.col("flight_id").cast("string"),
            "delivery_rows": F.col("term_rows") * F.col("source_rows"),
            "campaign_units": F.col("term_rows") * billed_count(rules),
        }
    )


def sum_campaign_units(
    delivery: DataFrame, terms: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``delivery_rows`` and ``campaign_units`` per campaign key and ``by``, without computing prices."""
    billed_delivery = sum_billed_delivery(delivery, terms, rules, by, skewed=bool(by))
    return billed_delivery.groupBy(*CAMPAIGN_KEY, *by).agg(
        *sums("delivery_rows", "campaign_units")
    )


def build_ledger(
    summary: DataFrame,
    terms: DataFrame,
    invoices: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add billing terms, campaign units and invoice totals to ``summarise_delivery`` rows.

    ``row_count`` and ``billable_units`` are totals over the mart rows that a ledger row represents.
    ``flight_id`` is cast to string to match the invoices. A key containing a null matches no campaign.
    ``delivered_rows`` is populated on one row per key and measure, and is null on the others.
    """
    keys = [*by, *CAMPAIGN_KEY]
    term_rows = F.col("term_rows")
    campaign_units = F.sum(term_rows * billed_count(rules)).over(
        Window.partitionBy(*keys)
    )
    measure_window = Window.partitionBy(*keys, "measure").orderBy("date")
    unbounded_window = measure_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delivered_rows = F.when(
        F.row_number().over(measure_window) == 1,
        F.sum("source_rows").over(unbounded_window),
    )
    billed_delivery = (
        with_distinct_terms(summary, terms)
        .withColumn("flight_id", F.col("flight_id").cast("string"))
        .select(
            *by,
            *PRICE_KEY,
            "date",
            "measure",
            "term_rows",
            "source_rows",
            (term_rows * F.col("mart_rows")).alias("row_count"),
            (
                term_rows
                * billed_count(rules, "mart_impressions", "mart_complete_views")
            ).alias("billable_units"),
            F.when(has_campaign_key(), campaign_units).alias("campaign_units"),
        )
        .withColumn("delivered_rows", delivered_rows)
    )
    return join_lookup(billed_delivery, invoices.select(*keys, *INVOICED), keys)


def campaign_totals(ledger: DataFrame) -> DataFrame:
    """Reduce the ledger to the totals needed to price delivery, with one row per campaign key and measure."""
    return with_floating_totals(
        ledger.filter(F.isnotnull("delivered_rows"))
        .withColumns(
            {
                "flight_id": F.col("flight_id").cast("long"),
                "row_count": F.col("delivered_rows"),
            }
        )
        .select(
            *CAMPAIGN_KEY,
            "measure",
            "term_rows",
            "campaign_units",
            *INVOICED,
            "row_count",
        )
    )


def with_campaign_totals(
    delivery: DataFrame, campaigns: DataFrame, rules: Rules, *, summed: bool = False
) -> DataFrame:
    """Add ``measure``, ``billable_units`` and the ``campaign_totals`` columns to delivery with billing labels.

    The totals combine terms, units and invoices, so the delivery is joined once instead of three times.
    Set ``summed`` for aggregated delivery, which must not be computed twice.
    """
    totals = campaigns.drop("row_count")
    if summed or fits_broadcast(totals):
        joined = join_skewed(
            delivery, totals, CAMPAIGN_KEY, match_nulls=True, key_counts=campaigns
        )
    else:
        leading_cols = [name for name in _SHUFFLE_ORDER if name in delivery.columns]
        reordered = delivery.select(*dict.fromkeys([*leading_cols, *delivery.columns]))
        joined = join_busiest_in_place(
            reordered, campaigns, CAMPAIGN_KEY, match_nulls=True
        )
    billing_cols = {
        "flight_id": F.col("flight_id").cast("string"),
        "billable_units": billed_count(rules),
    }
    return repeat_by_term_rows(joined).withColumns(billing_cols)


def with_floating_totals(campaigns: DataFrame) -> DataFrame:
    """Add the invoice totals as doubles, so that the cast runs per campaign instead of per delivery row."""
    return campaigns.withColumns(
        {f"{total}_value": F.col(total).cast("double") for total in INVOICED}
    )


def with_actuals(df: DataFrame, settlement_cutoff: Column, rules: Rules) -> DataFrame:
    """Add each row's allocated invoice amounts, split between platform, developer and seller.

    ``paying_units`` are units that are invoiced or not yet settled. Uninvoiced units in a settled month
    count as 0, so that they do not dilute the realised price.
    """
    units = F.col("billable_units")
    weight = F.try_divide(units, "campaign_units")
    gross = F.col("campaign_gross_value") * weight
    net = F.col("campaign_net_value") * weight
    platform_fraction = platform_share(rules)
    is_unsettled = F.col("date") > settlement_cutoff
    return df.withColumns(
        {
            "platform_share": platform_fraction,
            "gross_actual": gross,
            "seller_actual": F.col("campaign_seller_value") * weight,
            "revenue_actual": net * platform_fraction,
            "developer_actual": net * (1 - platform_fraction),
            "paying_units": F.when(gross.isNotNull() | is_unsettled, units).when(
                ~is_unsettled, 0
            ),
        }
    )
