"""Month-end close: clean the raw sources, build the revenue mart and reconcile all invoiced amounts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.finance.reconciliation import reconciliation_status
from adtally.functions.dates import month_of
from adtally.functions.measures import MONEY_TOTAL, or_zero, sums_or_zero
from adtally.functions.text import first_number, normalise_billing_format
from adtally.marts.revenue import REVENUE_INPUTS, campaign_delivery, revenue_mart
from adtally.operators.billing import CAMPAIGN_KEY, has_campaign_key, with_campaign_key
from adtally.operators.joins import join_skewed, union_all
from adtally.operators.ranking import top_per_group
from adtally.operators.screening import Screen
from adtally.plans.intake import ACCEPTED, intake_status
from adtally.plans.latest_delivery import latest_versions
from adtally.rules import DEFAULT_RULES, Rules
from adtally.session import run_concurrently
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import (
    DELIVERY,
    FORMATS,
    LOOKUP_KEYS,
    MODELS,
    PAYMENTS,
    SCHEMAS,
    TERMS,
)
from adtally.sources.tables import table_in, write_table
from adtally.sources.workspace import materialize, new_target_location

_INVOICE_TOTALS = ("invoiced", "repeated", "allocated", "recovered", "unallocated")
_MART_TOTALS = (
    "gross_actual",
    "gross_blended",
    "revenue_blended",
    "developer_blended",
    "seller_blended",
)


def month_end_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the sources, build the revenue mart and return a monthly invoice reconciliation.

    The ``invoiced`` amount equals ``repeated`` (duplicate lines) + ``allocated`` + ``unallocated`` exactly.
    ``recovered`` is the part of ``allocated`` that matched delivery only after key repair. The result also
    includes the mart's totals.

    Overwrites these tables in ``target``: ``revenue_mart``; ``repaired_invoices``, with the original keys;
    ``unallocated_invoices``, with their status; and ``quarantine_<table>`` for each source, with every
    rejected row and its rejection reason.
    """
    raw_inputs = open_inputs(spark, source, REVENUE_INPUTS)
    target = target or new_target_location(spark, "close")
    clean_inputs, quarantine_dfs = clean_sources(raw_inputs)
    lines_df = materialize(
        reconcile_lines(
            clean_inputs.payments, campaign_delivery(spark, clean_inputs, rules=rules)
        )
    )
    mart_df = revenue_mart(
        spark, clean_inputs.replace({PAYMENTS: lines_df}), rules=rules
    )

    outputs = {f"quarantine_{table}": df for table, df in quarantine_dfs.items()}
    outputs |= {
        "repaired_invoices": lines_df.filter("repaired"),
        "unallocated_invoices": lines_df.filter(~_is_allocated()),
    }
    stored_mart_df, *_ = run_concurrently(
        spark,
        partial(
            write_table,
            mart_df,
            table_in(target, "revenue_mart"),
            partition_by=["month"],
        ),
        *(
            partial(write_table, df, table_in(target, name))
            for name, df in outputs.items()
        ),
    )
    return _monthly_summary(
        raw_inputs.payments, quarantine_dfs[PAYMENTS], lines_df, stored_mart_df
    )


def clean_sources(inputs: Inputs) -> tuple[Inputs, dict[str, DataFrame]]:
    """Return the cleaned revenue inputs and each table's rejected rows with their ``reason``.

    Delivery keeps the latest version of each id if it passes intake validation. Lookups keep the first row per
    key in ascending order. Invoice lines that differ only in load date are deduplicated to the earliest.
    """
    invoice_key = [name for name in SCHEMAS[PAYMENTS].names if name != "load_date"]
    tasks = {
        DELIVERY: partial(_clean_delivery, inputs.delivery),
        PAYMENTS: partial(
            _deduplicate_by_key,
            inputs.payments,
            invoice_key,
            ["load_date"],
            "repeated_line",
        ),
        **{
            table: partial(_clean_lookup, inputs.table(table), LOOKUP_KEYS[table])
            for table in (MODELS, FORMATS, TERMS)
        },
    }
    valid_dfs, rejected_dfs = zip(*run_concurrently(inputs.spark, *tasks.values()))
    return inputs.replace(dict(zip(tasks, valid_dfs))), dict(zip(tasks, rejected_dfs))


def reconcile_lines(payments_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Match invoice lines to campaign delivery, adding a reconciliation ``status`` and a ``repaired`` flag.

    A line that matches only after key normalisation takes the id and billing format of the matching delivery,
    using the minimum format if several match. ``typed_id`` and ``typed_format`` preserve the original values.
    """
    delivery_df = materialize(
        campaigns_df.filter(has_campaign_key()).select(
            *CAMPAIGN_KEY, F.struct("*").alias("exact")
        )
    )
    normalised_key = (
        F.col("flight_id").alias("tidy_id"),
        normalise_billing_format("billing_format").alias("tidy_format"),
        "month",
    )
    normalised_df = delivery_df.groupBy(*normalised_key).agg(
        F.min("exact").alias("loose")
    )
    invoices_df = with_campaign_key(payments_df).withColumns(
        {
            "tidy_id": first_number("id_im"),
            "tidy_format": normalise_billing_format("number1"),
        }
    )
    joined_df = join_skewed(
        join_skewed(invoices_df, delivery_df, CAMPAIGN_KEY),
        normalised_df,
        ["tidy_id", "tidy_format", "month"],
    )
    best_match = F.coalesce("exact", "loose")
    return joined_df.withColumns(
        {
            "flight_id": F.coalesce(best_match["flight_id"], "id_im"),
            "billing_format": F.coalesce(best_match["billing_format"], "number1"),
            "delivery_rows": or_zero(best_match["delivery_rows"]),
            "campaign_units": best_match["campaign_units"],
        }
    ).select(
        F.col("flight_id").alias("id_im"),
        F.col("billing_format").alias("number1"),
        F.col("id_im").alias("typed_id"),
        F.col("number1").alias("typed_format"),
        *payments_df.drop("id_im", "number1").columns,
        (F.isnull("exact") & F.isnotnull("loose")).alias("repaired"),
        reconciliation_status().alias("status"),
    )


def _clean_delivery(delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivery into accepted and rejected rows, materialising and ranking only potential duplicates."""
    unique_df, duplicate_candidates_df = Screen.of_repeats(delivery, ["id"]).split(
        delivery
    )
    versions_df = materialize(duplicate_candidates_df)
    latest_df = materialize(latest_versions(versions_df))
    current_df = unique_df.unionByName(latest_df).withColumn("reason", intake_status())
    superseded_df = versions_df.exceptAll(latest_df).withColumn(
        "reason", F.lit("superseded")
    )
    is_accepted = F.col("reason") == ACCEPTED
    return current_df.filter(is_accepted).drop("reason"), superseded_df.unionByName(
        current_df.filter(~is_accepted)
    )


def _clean_lookup(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a lookup table by key. Rows with a null key column never match in a join, so all are kept."""
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    deduplicated_df, duplicates_df = _deduplicate_by_key(
        rows.filter(has_key),
        key,
        list(map(F.asc_nulls_last, rows.columns)),
        "repeated_key",
    )
    return deduplicated_df.unionByName(rows.filter(~has_key)), duplicates_df


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], reason: str
) -> tuple[DataFrame, DataFrame]:
    deduplicated_df = materialize(top_per_group(rows, key, order, 1).drop("place"))
    return deduplicated_df, rows.exceptAll(deduplicated_df).withColumn(
        "reason", F.lit(reason)
    )


def _is_allocated() -> Column:
    return F.col("status") == "allocated"


def _monthly_summary(
    invoices_df: DataFrame,
    duplicates_df: DataFrame,
    lines_df: DataFrame,
    mart_df: DataFrame,
) -> DataFrame:
    month = month_of("period1").alias("month")
    amount = F.col("amount")
    measure_dfs = [
        invoices_df.select(month, amount.alias("invoiced")),
        duplicates_df.select(month, amount.alias("repeated")),
        lines_df.select(
            month,
            F.when(_is_allocated(), amount).alias("allocated"),
            F.when(_is_allocated() & F.col("repaired"), amount).alias("recovered"),
            F.when(~_is_allocated(), amount).alias("unallocated"),
        ),
        mart_df.select(
            "month", F.lit(1).alias("row_count"), "impressions", *_MART_TOTALS
        ),
    ]
    invoice_aggs = (
        or_zero(F.sum(name)).cast(MONEY_TOTAL).alias(name) for name in _INVOICE_TOTALS
    )
    return (
        union_all(measure_dfs)
        .groupBy("month")
        .agg(*invoice_aggs, *sums_or_zero("row_count", "impressions", *_MART_TOTALS))
    )
