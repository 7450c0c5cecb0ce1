"""Dimension lookups that add device and placement labels.

Rows with a null or unmatched key are kept and given a placeholder label. Duplicate keys in a lookup
fan out the matching rows; ``adtally.quality.lookups`` reports such keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.labels import fill_missing_labels
from adtally.operators.joins import join_lookup
from adtally.rules import Rules

PLACEMENT = ("pad_id", "block_id")

_FORMAT_NAMES = {
    "adv_format1": "format",
    "block_inventar": "format_group",
    "adv_format_com": "billing_format",
}


def with_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model`` and ``surface_group`` by joining on the raw device code."""
    return join_lookup(df, models, ["eid2"]).withColumns(fill_missing_labels("model"))


def with_format(df: DataFrame, formats: DataFrame) -> DataFrame:
    """Add ``format``, ``format_group``, ``bp_format`` and ``billing_format`` by joining on the placement.

    The billing format is an invoice join key rather than a label, so it stays null when unknown.
    """
    joined = join_lookup(df, formats.withColumnsRenamed(_FORMAT_NAMES), PLACEMENT)
    return joined.withColumns(
        fill_missing_labels("format", "format_group", "bp_format")
    )


def with_single_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model`` without fan-out, using the first model in sort order for duplicate device codes."""
    return with_model(df, models.groupBy("eid2").agg(F.min("model").alias("model")))


def with_single_format(df: DataFrame, formats: DataFrame) -> DataFrame:
    """Add ``format`` without fan-out, using the first format in sort order for duplicate placements."""
    deduped_formats = formats.groupBy(*PLACEMENT).agg(
        F.min("adv_format1").alias("format")
    )
    return join_lookup(df, deduped_formats, PLACEMENT).withColumns(
        fill_missing_labels("format")
    )


def with_split_flags(df: DataFrame, models: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_logged`` and ``is_hidden`` flags for the two device models that share a log, without fan-out."""
    device_flags = (
        models.filter(F.col("model").isin(*rules.split_models))
        .groupBy("eid2")
        .agg(
            F.bool_or(F.col("model") == rules.logged_model).alias("is_logged"),
            F.bool_or(F.col("model") == rules.hidden_model).alias("is_hidden"),
        )
    )
    return join_lookup(df, device_flags, ["eid2"])
