"""Nowcast of recent daily delivery totals, adjusted for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal
from adtally.functions.measures import sums
from adtally.operators.dimensions import with_single_format
from adtally.operators.joins import join_lookup
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def delivery_nowcast(
    spark: SparkSession, source: Source, *, settle_days: int = 60
) -> DataFrame:
    """Estimate final impressions per recent day and format, so that late-arriving data does not look like a drop.

    Days at least ``settle_days`` old are treated as complete and used to estimate ``completeness``, the fraction
    of a day's impressions loaded by each age. Impressions of more recent days are divided by that fraction.
    """
    inputs = open_inputs(spark, source)
    daily_loads = materialize(
        with_single_format(
            inputs.delivery.filter(F.col("date").isNotNull()), inputs.formats
        )
        .groupBy("date", "format", "load_date")
        .agg(*sums("impressions"))
    )
    latest_load_date = date_literal(daily_loads.agg(F.max("load_date")).first()[0])
    age = F.greatest(F.datediff(latest_load_date, "date"), F.lit(0))
    load_lag = F.greatest(F.datediff("load_date", "date"), F.lit(0))
    settled = daily_loads.filter(age >= settle_days)
    # Cumulative sum: impressions loaded at a given lag count towards every age >= that lag.
    arrival_curve = materialize(
        settled.filter(load_lag < settle_days)
        .groupBy(load_lag.alias("lag"))
        .agg(*sums("impressions"))
        .withColumn("age", F.explode(F.sequence("lag", F.lit(settle_days - 1))))
        .groupBy("age")
        .agg(F.sum("impressions").alias("arrived"))
    )
    recent = (
        daily_loads.filter(age < settle_days)
        .groupBy("date", "format", age.alias("age"))
        .agg(*sums("impressions"))
    )
    return (
        join_lookup(recent, arrival_curve, ["age"])
        .withColumn(
            "completeness",
            F.try_divide("arrived", settled.agg(F.sum("impressions")).scalar()),
        )
        .withColumn("expected_impressions", F.try_divide("impressions", "completeness"))
        .drop("age", "arrived")
    )
