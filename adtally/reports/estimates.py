"""Reach, CPM quantiles and heavy hitters, computed from bounded-size sketches that merge across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import GRAINS, month_of, periods
from adtally.functions.measures import per_thousand, sums
from adtally.marts.revenue import RevenueMart
from adtally.operators.dimensions import PLACEMENT, with_format
from adtally.operators.joins import join_lookup, materialise_unless_small
from adtally.operators.metrics import PERIOD
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.tables import write_table
from adtally.sources.workspace import new_target_location

# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 kB, and far less for small counts.
_REGISTER_BITS = 13
_SLOT_BUCKETS = 2**14


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, since Spark's hash functions skip nulls."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))


def _distinct_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(_null_safe_hash(*columns), _REGISTER_BITS)


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count, merging the sketch with itself so the result does not depend on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct apps and (app, placement, device) slots that each campaign was shown in."""
    app_keys = ("app_id", "space_id")
    sketches = (
        open_inputs(spark, source)
        .delivery.filter(
            "flight_id IS NOT NULL AND app_id IS NOT NULL AND impressions > 0"
        )
        .groupBy("flight_id")
        .agg(
            *sums("impressions"),
            _distinct_sketch(*app_keys).alias("apps"),
            _distinct_sketch(*app_keys, *PLACEMENT, "eid2").alias("slots"),
        )
    )
    return sketches.withColumns(
        {name: _distinct_estimate(F.col(name)) for name in ("apps", "slots")}
    )


def sketch_daily_apps(requests: DataFrame, formats: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch, ``apps``, of the apps that requested each format on each day."""
    active = with_format(
        requests.filter("date IS NOT NULL AND app_id IS NOT NULL AND requests > 0"),
        formats,
    )
    return active.groupBy("date", "format").agg(
        _distinct_sketch("app_id").alias("apps")
    )


def estimate_active_apps(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Merge daily sketches to estimate the number of distinct active apps per period and format."""
    grouped = sketches.select(periods("date", grains), "format", "apps").groupBy(
        *PERIOD, "format"
    )
    return grouped.agg(_distinct_estimate(F.hll_union_agg("apps")).alias("active_apps"))


def approx_active_apps(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active apps per format, writing the daily sketches to ``target``."""
    inputs = open_inputs(spark, source)
    sketches = sketch_daily_apps(inputs.requests, inputs.formats)
    return estimate_active_apps(
        write_table(
            sketches, target or new_target_location(spark, "daily-app-sketches")
        )
    )


def approx_cpm_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (10, 50, 90, 99),
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles of row-level invoiced CPM per format and month, to guide floor prices.

    The rank error is at most 0.1%.
    """
    invoiced = (
        RevenueMart(spark, source, rules)
        .rows(F.col("impressions") > 0)
        .filter("gross_actual IS NOT NULL")
    )
    probabilities = [percent / 100 for percent in percents]
    quantiles = invoiced.groupBy("month", "format").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            per_thousand("gross_actual", "impressions"), probabilities, 1000
        ).alias("cpms"),
    )
    exploded_quantiles = F.inline(F.arrays_zip(F.lit(list(percents)), "cpms")).alias(
        "percent", "cpm"
    )
    return quantiles.select("*", exploded_quantiles).select(
        "month", "format", "percent", "row_count", "cpm"
    )


def approx_heavy_slots(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: (app, placement) slots with at least ``min_share`` of a month's requests.

    The first pass sums requests into a fixed number of hash buckets per month. Any bucket containing a heavy hitter
    meets the threshold, and at most ``1 / min_share`` buckets can, so the second pass aggregates only the slots in
    those buckets. The buckets are only a prefilter: there are no false negatives, and the reported sums are exact.
    """
    slot_keys = ("app_id", *PLACEMENT)
    requests = (
        open_inputs(spark, source)
        .requests.filter("date IS NOT NULL AND requests > 0")
        .withColumns(
            {
                "month": month_of("date"),
                "bucket": F.pmod(_null_safe_hash(*slot_keys), F.lit(_SLOT_BUCKETS)),
            }
        )
    )
    is_heavy_hitter = F.col("requests") / F.col("month_requests") >= min_share
    heavy_buckets = materialise_unless_small(
        requests.groupBy("month", "bucket")
        .agg(*sums("requests"))
        .withColumn(
            "month_requests", F.sum("requests").over(Window.partitionBy("month"))
        )
        .filter(is_heavy_hitter)
        .drop("requests")
    )
    return (
        join_lookup(requests, heavy_buckets, ["month", "bucket"], "inner")
        .groupBy("month", *slot_keys)
        .agg(*sums("requests"), F.max("month_requests").alias("month_requests"))
        .filter(is_heavy_hitter)
    )
