"""Checks for invalid, duplicate and late-arriving rows in the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from adtally.functions.dates import month_of
from adtally.functions.measures import MONEY_TOTAL, or_zero
from adtally.operators.joins import union_all
from adtally.operators.screening import Screen
from adtally.rules import AUDIENCE_METRICS
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import (
    DELIVERY,
    DELIVERY_COUNTS,
    PAYMENTS,
    REQUESTS,
    SCHEMAS,
)
from adtally.sources.tables import write_table
from adtally.sources.workspace import new_target_location

_COUNTS = ("requests", "active_users", *DELIVERY_COUNTS)


def source_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate all seven source schemas, then write the null and invalid value counts for each column.

    A missing or mistyped column raises ``SchemaError``. Invalid values are only counted.
    """
    inputs = open_inputs(spark, source, SCHEMAS)
    report = union_all(
        _profile_columns(table, inputs.table(table)) for table in SCHEMAS
    )
    return write_table(
        report, target or new_target_location(spark, "source-validation")
    )


def _profile_columns(table: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            F.count_if(_is_invalid(field)).alias("invalid_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(table).alias("table_name"), F.inline("columns")
    )


def _is_invalid(field: StructField) -> Column:
    value = F.col(field.name)
    if field.name in _COUNTS:
        return value < 0
    if field.name == "month_":
        return value != month_of(value)
    if field.name == "month_end":
        return value != F.last_day(value)
    if field.name == "metric":
        return ~value.isin(*AUDIENCE_METRICS.values())
    if isinstance(field.dataType, StringType):
        return (value == "") | value.startswith(" ") | value.endswith(" ")
    return F.lit(False)


def repeated_rows_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much duplicate rows inflate each month's requests, impressions and gross amount."""
    inputs = open_inputs(spark, source)

    def summarise_duplicates(table: str, date_col: str, value_col: str) -> DataFrame:
        df = inputs.table(table).drop("load_date")
        duplicate_count = F.col("count") - 1
        duplicate_value = F.when(
            duplicate_count > 0,
            F.col(value_col).cast("decimal(21,2)") * duplicate_count,
        )
        unique_rows, candidate_duplicates = Screen.of_repeats(df, df.columns).split(df)
        return (
            candidate_duplicates.groupBy(*df.columns)
            .count()
            .unionByName(unique_rows.withColumn("count", F.lit(1)))
            .groupBy(
                F.lit(table).alias("table_name"), month_of(date_col).alias("month")
            )
            .agg(
                F.sum("count").alias("row_count"),
                F.count_if(duplicate_count > 0).alias("repeated_sets"),
                F.sum(duplicate_count).alias("surplus_rows"),
                or_zero(F.sum(duplicate_value))
                .cast(MONEY_TOTAL)
                .alias("surplus_value"),
            )
        )

    return union_all(
        [
            summarise_duplicates(REQUESTS, "date", "requests"),
            summarise_duplicates(DELIVERY, "date", "impressions"),
            summarise_duplicates(PAYMENTS, "period1", "amount"),
        ]
    )


def arrival_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact percentiles of arrival lag in days, which indicate the lookback window a refresh needs.

    Lags are whole days, so the percentiles are computed from a histogram without sorting the source rows.
    """
    inputs = open_inputs(spark, source)
    lags = union_all(
        inputs.table(table)
        .filter(F.col(date_col).isNotNull())
        .withColumns(
            {
                "table_name": F.lit(table),
                "month": month_of(date_col),
                "lag": F.datediff("load_date", date_col),
            }
        )
        for table, date_col in (
            (REQUESTS, "date"),
            (DELIVERY, "date"),
            (PAYMENTS, "month_end"),
        )
    )
    window = Window.partitionBy("table_name", "month")
    histogram = (
        lags.groupBy("table_name", "month", "lag")
        .count()
        .withColumns(
            {
                "arrived": F.sum("count").over(window.orderBy("lag")),
                "total": F.sum("count").over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * F.col("arrived") >= percent * F.col("total")
        return F.min(F.when(meets_threshold, F.col("lag"))).alias(f"lag_p{percent}")

    return histogram.groupBy("table_name", "month").agg(
        F.sum("count").alias("row_count"),
        *map(percentile, (50, 95, 99)),
        F.max("lag").alias("lag_max"),
    )
