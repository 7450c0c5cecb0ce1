"""Checks for duplicate and missing keys in the lookup tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.functions.measures import or_zero, sums
from adtally.operators.dimensions import PLACEMENT
from adtally.operators.joins import join_lookup, union_all
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import (
    AUDIENCE,
    DELIVERY,
    FORMATS,
    LOOKUP_KEYS,
    MODELS,
    REQUESTS,
)
from adtally.sources.workspace import materialize

logger = logging.getLogger(__name__)


def _lookup_key_string(table: str) -> Column:
    return F.concat_ws(
        "|", *(F.col(name).cast("string") for name in LOOKUP_KEYS[table])
    )


def find_duplicate_keys(inputs: Inputs, table: str) -> DataFrame:
    """Return a lookup's duplicate keys, ignoring any that contain a null. ``variants`` counts their distinct rows."""
    key_cols = list(LOOKUP_KEYS[table])
    lookup = inputs.table(table).dropna(subset=key_cols)
    return (
        lookup.groupBy(*lookup.columns)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter("row_count > 1")
        .withColumns(
            {"table_name": F.lit(table), "key_text": _lookup_key_string(table)}
        )
    )


def warn_on_duplicate_keys(inputs: Inputs, tables: Sequence[str]) -> None:
    """Log one warning per lookup with duplicate keys, which cause join fan-out in the marts."""
    duplicates = union_all(
        find_duplicate_keys(inputs, table) for table in tables if table in LOOKUP_KEYS
    )
    for table, key_count, example in (
        duplicates.groupBy("table_name").agg(F.count("*"), F.min("key_text")).collect()
    ):
        logger.warning(
            "%s repeats %d key(s), such as %r, which multiplies rows; lookup_key_conflicts lists them all",
            table,
            key_count,
            example,
        )


def lookup_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every duplicate key in the lookups, billing terms and audience, with its affected delivery row count."""
    inputs = open_inputs(spark, source)
    delivery = inputs.delivery.withColumn("month_", month_of("date"))

    def find_conflicts(table: str) -> DataFrame:
        duplicates = find_duplicate_keys(inputs, table)
        key_cols = LOOKUP_KEYS[table]
        if table == AUDIENCE:
            return duplicates
        affected = join_lookup(
            duplicates, delivery.groupBy(*key_cols).count(), key_cols
        )
        return affected.withColumn("delivery_rows", or_zero("count"))

    return union_all(map(find_conflicts, LOOKUP_KEYS)).select(
        "table_name", "key_text", "row_count", "variants", "delivery_rows"
    )


def unmapped_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the device codes and placements missing from the lookups, with the volume of unmapped traffic."""
    inputs = open_inputs(spark, source)
    facts = union_all(
        inputs.table(table).withColumns(
            {"table_name": F.lit(table), "volume": F.col(volume_col)}
        )
        for table, volume_col in ((REQUESTS, "requests"), (DELIVERY, "impressions"))
    )
    by_device = ["table_name", "eid2"]
    by_placement = ["table_name", *PLACEMENT]
    keys = facts.groupingSets(
        [by_device, by_placement], "table_name", "eid2", *PLACEMENT
    ).agg(
        F.when(F.grouping("eid2") == 0, "device").otherwise("placement").alias("kind"),
        F.count("*").alias("row_count"),
        *sums("volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # Each grouping set has nulls in the other set's join key, so the other lookup's anti join never drops its rows.
    for lookup in (MODELS, FORMATS):
        keys = join_lookup(keys, inputs.table(lookup), LOOKUP_KEYS[lookup], "left_anti")
    return keys.select(
        "table_name",
        "kind",
        "eid2",
        *PLACEMENT,
        "row_count",
        "volume",
        "first_date",
        "last_date",
    )


def placement_mapping_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """For each unmapped placement, suggest the most frequent format among mapped rows with the same raw name."""
    inputs = open_inputs(spark, source)
    name_counts = materialize(
        inputs.requests.dropna(subset=PLACEMENT)
        .groupBy(*PLACEMENT, "adv_format")
        .count()
        .withColumn("raw_name", F.nullif(F.lower(F.trim("adv_format")), F.lit("")))
        .groupBy(*PLACEMENT, "raw_name")
        .agg(F.sum("count").alias("votes"))
    )
    unmapped = (
        join_lookup(name_counts, inputs.formats, PLACEMENT, "left_anti")
        .groupBy(*PLACEMENT)
        .agg(_most_frequent_label("raw_name").alias("raw_name"))
    )
    mapped = inputs.formats.select(*PLACEMENT, "adv_format1").dropna().distinct()
    suggestions = (
        join_lookup(name_counts, mapped, PLACEMENT, "inner")
        .groupBy("raw_name", "adv_format1")
        .agg(*sums("votes"))
        .groupBy("raw_name")
        .agg(
            _most_frequent_label("adv_format1").alias("suggested_format"),
            F.max("votes").alias("votes"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    return unmapped.join(suggestions, "raw_name", "left").select(
        *PLACEMENT, "raw_name", "suggested_format", "votes", "confidence"
    )


def _most_frequent_label(label_col: str) -> Column:
    """Return the non-null label with the most ``votes``, breaking ties by ascending label."""
    return F.min_by(
        label_col,
        F.when(F.col(label_col).isNotNull(), F.struct(-F.col("votes"), label_col)),
    )
