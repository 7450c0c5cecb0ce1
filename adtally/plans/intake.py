"""Ingestion of raw delivery data, with invalid rows quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import DELIVERY_COUNTS
from adtally.sources.tables import write_table
from adtally.sources.workspace import new_target_location

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def intake_status() -> Column:
    """Return the first validation failure for a delivery row, or ``accepted`` if it passes every check."""
    return (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("pad_id").isNull() | F.col("block_id").isNull(), "no_placement")
        .when(F.col("flight_id").isNull(), "no_campaign")
        .when(F.col("impressions").isNull(), "no_impressions")
        .when(F.least(*DELIVERY_COUNTS) < 0, "negative_count")
        .when(F.col("clicks") > F.col("impressions"), "excess_clicks")
        .otherwise(ACCEPTED)
    )


def delivery_intake(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each full delivery row and its status to the ``outcome=accepted`` or ``outcome=quarantine`` partition.

    Both are subpartitioned by month. A single write produces both, so the source is scanned once and every row
    lands in exactly one of them. A rerun overwrites them. Returns the status of every stored row.
    """
    status = intake_status()
    with_status = open_inputs(spark, source).delivery.withColumns(
        {
            "status": status,
            "outcome": F.when(status == ACCEPTED, ACCEPTED).otherwise(QUARANTINE),
            "month": month_of("date"),
        }
    )
    stored = write_table(
        with_status,
        target or new_target_location(spark, "delivery"),
        partition_by=["outcome", "month"],
    )
    return stored.select(
        "id", "date", "load_date", "flight_id", "impressions", "clicks", "status"
    )
