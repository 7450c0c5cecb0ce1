"""Incremental updates of the revenue mart that rebuild only the month partitions that may have changed.

Invoices, campaign totals and realised rates are all scoped to one month. The only cross-month dependencies are
the cutoffs and the last known rates, which affect only months that are still forecast. The realised rates are
therefore stored with the mart, and closed months are neither read nor rewritten.
"""

import calendar
import uuid
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import (
    in_month,
    loaded_between,
    month_of,
    on_days,
    parse_date,
)
from adtally.marts.revenue import REVENUE_INPUTS, RevenueMart
from adtally.operators.billing import Cutoffs, find_cutoffs
from adtally.plans.revisions import lookup_checksums, find_revised_days
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import DELIVERY, PAYMENTS
from adtally.sources.versioned import VersionedTable
from adtally.sources.workspace import new_target_location

Month = date | None


def update_revenue_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    through: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[Month]:
    """Process rows loaded since the last update, optionally up to ``through``, and return the replaced months.

    A month is replaced if it has new delivery or invoices, has revised billing terms, or is forecast before or
    after the update. A mapping or rule change replaces all months. The commit is atomic, so an interrupted run
    leaves the previous version intact. A load date must be complete when it is read.
    """
    inputs = open_inputs(spark, source, REVENUE_INPUTS)
    table = VersionedTable(spark, target, F.col("month"), clustered=False)
    previous_metadata = table.notes()
    checksums = lookup_checksums(inputs, rules, inputs.terms, "month_")
    watermark = parse_date(previous_metadata.get("loaded_through"))
    if watermark and through and through < watermark:
        raise ValueError(f"{target} already holds the rows loaded through {watermark}")
    new_loads = _month_load_dates(inputs).filter(loaded_between(watermark, through))
    latest_load_by_month = dict(
        new_loads.groupBy("month").agg(F.max("load_date")).collect()
    )
    revised = find_revised_days(previous_metadata.get("lookups", {}), checksums)
    if not latest_load_by_month and revised == []:
        return []

    watermark = max(
        filter(None, [watermark, *latest_load_by_month.values()]), default=through
    )
    inputs = inputs.restrict([DELIVERY, PAYMENTS], loaded_between(None, watermark))
    cutoffs = Cutoffs(*find_cutoffs(inputs.payments).first())
    forecast_after = min(
        parse_date(previous_metadata.get("forecast_cutoff")) or date.min,
        cutoffs.forecast or date.min,
    )
    stale = (
        m
        for m in table.partitions()
        if revised is None
        or m in revised
        or (m and _last_day_of_month(m) > forecast_after)
    )
    months = sorted({*latest_load_by_month, *stale}, key=str)

    metadata = {
        "loaded_through": watermark,
        "forecast_cutoff": cutoffs.forecast,
        "months": months,
        "lookups": checksums,
    }
    _replace_months(table, target, inputs, rules, metadata)
    return months


def revenue_mart_daily_update(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    new_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update and return the revenue mart; ``refreshed`` flags the months the latest update replaced.

    An empty target is first backfilled up to ``new_days`` before the latest load date.
    """
    inputs = open_inputs(spark, source, REVENUE_INPUTS)
    target = target or new_target_location(spark, "revenue-mart")
    table = VersionedTable(spark, target)
    if not table.exists() and (
        latest_load_date := _month_load_dates(inputs).agg(F.max("load_date")).first()[0]
    ):
        update_revenue_mart(
            spark,
            inputs,
            target,
            through=latest_load_date - timedelta(new_days),
            rules=rules,
        )
    update_revenue_mart(spark, inputs, target, rules=rules)
    is_replaced = on_days(
        "month", [parse_date(month) for month in table.notes()["months"]]
    )
    return table.read().withColumn("refreshed", F.coalesce(is_replaced, F.lit(False)))


def _replace_months(
    table: VersionedTable,
    target: str,
    inputs: Inputs,
    rules: Rules,
    metadata: dict[str, Any],
) -> None:
    """Recompute the months listed in ``metadata`` and commit them together with the rates for all months."""
    spark = inputs.spark
    months = metadata["months"]
    retained_rates = None
    if previous_rates_path := table.notes().get("rates"):
        is_replaced = F.coalesce(on_days("month", months), F.lit(False))
        retained_rates = spark.read.parquet(f"{target}/{previous_rates_path}").filter(
            ~is_replaced
        )
    date_filter = reduce(
        or_, (in_month("date", month) for month in months), F.lit(False)
    )
    mart = RevenueMart(
        spark, inputs.restrict([DELIVERY], date_filter), rules, retained_rates
    )
    rates_path = f"rates/{uuid.uuid4().hex}"
    mart.all_rates.write.parquet(f"{target}/{rates_path}")
    table.add(mart.rows().drop("billing_format"), months, rates=rates_path, **metadata)


def _month_load_dates(inputs: Inputs) -> DataFrame:
    delivery_loads = inputs.delivery.select(
        month_of("date").alias("month"), "load_date"
    )
    return delivery_loads.union(
        inputs.payments.select(month_of("period1"), "load_date")
    )


def _last_day_of_month(month: date) -> date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])
