"""Upserts into a delivery table that holds only the latest version of each row id."""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import loaded_between, parse_date
from adtally.operators.joins import (
    fits_broadcast,
    join_lookup,
    materialise_unless_small,
    union_all,
)
from adtally.operators.ranking import top_per_group
from adtally.operators.screening import Screen
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import DELIVERY, SCHEMAS
from adtally.sources.tables import cluster_for_writing
from adtally.sources.versioned import VersionedTable
from adtally.sources.workspace import materialize, new_target_location

# Prefer the latest load date, then the most impressions. The other columns are only deterministic tie-breakers.
_VERSION_ORDER = tuple(
    dict.fromkeys(["load_date", "impressions", *SCHEMAS[DELIVERY].names])
)


def latest_versions(delivery: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest row. Rows with a null id cannot be matched, so all of them are kept."""
    has_id = F.col("id").isNotNull()
    rows_with_id = delivery.filter(has_id)
    unique_rows, candidate_duplicates = Screen.of_repeats(rows_with_id, ["id"]).split(
        rows_with_id
    )
    latest = top_per_group(
        candidate_duplicates, ["id"], [F.desc(name) for name in _VERSION_ORDER], 1
    )
    return union_all([latest.drop("place"), unique_rows, delivery.filter(~has_id)])


def merge_delivery(
    batch: DataFrame, target: str, batch_name: str, **notes: Any
) -> DataFrame:
    """Upsert ``batch`` by id into the table at ``target`` and return the table.

    Only date partitions containing one of the batch's ids are rewritten; the others are scanned for just two
    columns. A batch whose name is already recorded is skipped, since its null-id rows would be duplicated.
    Any ``notes`` are committed as table metadata together with the batch.
    """
    table = VersionedTable(batch.sparkSession, target, F.col("date"), clustered=False)
    merged_batches = table.notes().get("batches", [])
    if batch_name not in merged_batches:
        matched = table.read(schema=batch.schema).select("id", "date")
        if table.exists():
            incoming_ids = materialise_unless_small(
                batch.select("id").dropna().distinct()
            )
            matched = materialize(
                join_lookup(matched, incoming_ids, ["id"], "left_semi")
            )
        days = table.partitions_of(matched)
        metadata = {**table.notes(), **notes, "batches": [*merged_batches, batch_name]}
        table.add(
            merge_latest_versions(
                table.read(days, batch.schema), batch, matched.select("id")
            ),
            replacing=days,
            **metadata,
        )
    return table.read()


def merge_latest_versions(
    existing: DataFrame, batch: DataFrame, matched_ids: DataFrame
) -> DataFrame:
    """Merge ``existing`` and ``batch``, keeping the latest version of each id.

    ``matched_ids`` are the ids present in both, and are few even in a large batch. They are broadcast, directly or
    as a ``Screen`` prefilter, to avoid shuffling the other existing rows.
    """
    if fits_broadcast(matched_ids):
        unchanged, candidates = (
            join_lookup(existing, matched_ids, ["id"], how)
            for how in ("left_anti", "left_semi")
        )
    else:
        unchanged, candidates = Screen.of_keys(matched_ids, ["id"]).split(existing)
    return unchanged.unionByName(
        cluster_for_writing(latest_versions(candidates.unionByName(batch)), "date")
    )


def delivery_latest_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    recent_days: int = 30,
) -> DataFrame:
    """Upsert delivery rows loaded since the last run into a table that keeps only each row's latest version.

    An empty target is first backfilled up to ``recent_days`` before the latest load date.
    """
    delivery = open_inputs(spark, source).delivery
    target = target or new_target_location(spark, "latest-delivery")
    table = VersionedTable(spark, target)
    watermark = parse_date(table.notes().get("loaded_through"))
    latest = delivery.agg(F.max("load_date")).first()[0]
    if latest and not watermark:
        watermark = latest - timedelta(recent_days)
        merge_delivery(
            delivery.filter(loaded_between(None, watermark)),
            target,
            f"through {watermark}",
            loaded_through=watermark,
        )
    if latest and latest > watermark:
        merge_delivery(
            delivery.filter(loaded_between(watermark, latest)),
            target,
            f"through {latest}",
            loaded_through=latest,
        )
    return table.read(schema=delivery.schema)
