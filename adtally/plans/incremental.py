"""Incremental traffic mart updates that rebuild only the date partitions affected by new rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import loaded_between, on_days, parse_date
from adtally.marts.schemas import TRAFFIC_SCHEMA
from adtally.marts.traffic import TRAFFIC_INPUTS, traffic_mart
from adtally.operators.joins import union_all
from adtally.operators.traffic import split_audience
from adtally.plans.revisions import lookup_checksums, find_revised_days
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.files import Journal
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import FACTS
from adtally.sources.tables import cluster_for_writing, read_table, replace_partitions
from adtally.sources.workspace import new_target_location


def update_traffic_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    through: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[date | None]:
    """Process rows loaded since the last update, up to ``through`` if given, and return the overwritten dates.

    Each affected day is rebuilt from all of its source rows, however late the new data arrives. Days with revised
    audience data are also rebuilt, and a mapping or rule change triggers a full rebuild. The watermark is committed
    last, so an interrupted update is safe to rerun. A load date must be complete when it is read.
    """
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS)
    journal = _journal(spark, target)
    state = journal.last()
    checksums = lookup_checksums(
        inputs, rules, split_audience(inputs.audience, rules), "date"
    )
    watermark = parse_date(state.get("loaded_through"))
    if watermark and through and through < watermark:
        raise ValueError(f"{target} already holds the rows loaded through {watermark}")
    revised_days = find_revised_days(state.get("lookups", {}), checksums)
    is_pending = (
        F.lit(True)
        if revised_days is None
        else loaded_between(watermark, None) | on_days("date", revised_days)
    )
    pending = _fact_load_dates(inputs).filter(
        is_pending & loaded_between(None, through)
    )
    latest_load_by_day = dict(pending.groupBy("date").agg(F.max("load_date")).collect())
    if latest_load_by_day:
        watermark = max(watermark or date.min, *latest_load_by_day.values())
        rebuild_filter = on_days("date", latest_load_by_day) & loaded_between(
            None, watermark
        )
        rebuilt = traffic_mart(
            spark, inputs.restrict(FACTS, rebuild_filter), rules=rules
        )
        replace_partitions(cluster_for_writing(rebuilt, "date"), target, "date")
    if latest_load_by_day or not state:
        journal.add(
            {
                "loaded_through": watermark,
                "days": list(latest_load_by_day),
                "lookups": checksums,
            }
        )
    return list(latest_load_by_day)


def traffic_mart_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    new_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update and return a stored traffic mart; ``refreshed`` flags the days overwritten by the latest update.

    An empty target is first bootstrapped with the history up to ``new_days`` before the latest load date.
    """
    inputs = open_inputs(spark, source)
    target = target or new_target_location(spark, "traffic-mart")
    journal = _journal(spark, target)
    if not journal and (
        latest_load_date := _fact_load_dates(inputs).agg(F.max("load_date")).first()[0]
    ):
        update_traffic_mart(
            spark,
            inputs,
            target,
            through=latest_load_date - timedelta(new_days),
            rules=rules,
        )
    update_traffic_mart(spark, inputs, target, rules=rules)
    is_refreshed = on_days("date", [parse_date(day) for day in journal.last()["days"]])
    return read_table(spark, target, TRAFFIC_SCHEMA).withColumn(
        "refreshed", F.coalesce(is_refreshed, F.lit(False))
    )


def _journal(spark: SparkSession, target: str) -> Journal:
    return Journal(spark, f"{target}/_updates")


def _fact_load_dates(inputs: Inputs) -> DataFrame:
    return union_all(inputs.table(table).select("date", "load_date") for table in FACTS)
