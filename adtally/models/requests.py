"""Ad request forecasting for inventory planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal
from adtally.functions.measures import or_zero, sums
from adtally.operators.dimensions import with_format
from adtally.operators.joins import join_lookup
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def request_volume_forecast(
    spark: SparkSession, source: Source, *, horizon_days: int = 14, level_days: int = 28
) -> DataFrame:
    """Forecast each format's daily requests over the last ``horizon_days`` from the preceding history.

    Formats share an audience, so weekly seasonality and trend are fitted on the full history pooled across formats.
    Each format's forecast is that curve scaled by the format's share of it over the preceding ``level_days``.
    """
    inputs = open_inputs(spark, source)
    requests = with_format(
        inputs.requests.filter(F.col("date").isNotNull()), inputs.formats
    )
    daily_requests = materialize(
        requests.groupBy("format", "date").agg(*sums("requests"))
    )
    min_date, max_date = map(
        date_literal, daily_requests.agg(F.min("date"), F.max("date")).first()
    )
    forecast_start = F.date_sub(max_date, horizon_days - 1)
    # ``day`` is the offset from the first forecast day, so it is negative for history.
    min_offset = F.least(F.datediff(min_date, forecast_start), F.lit(0))
    date_spine = (
        daily_requests.select("format")
        .distinct()
        .withColumn("day", F.explode(F.sequence(min_offset, F.lit(horizon_days - 1))))
        .withColumn("date", F.date_add(forecast_start, F.col("day")))
    )
    series = materialize(
        join_lookup(date_spine, daily_requests, ["format", "date"]).withColumns(
            {"requests": or_zero("requests"), "weekday": F.weekday("date")}
        )
    )

    def sum_lookback(column: str) -> Column:
        return F.sum(F.when(F.col("day").between(-level_days, -1), F.col(column))).over(
            Window.partitionBy("format")
        )

    # ``greatest`` skips nulls, so a format without history is forecast as 0.
    predicted = F.greatest(
        F.try_divide(sum_lookback("requests"), sum_lookback("curve")) * F.col("curve"),
        F.lit(0.0),
    )
    return (
        _with_common_curve(series, level_days)
        .withColumn("predicted_requests", predicted)
        .filter("day >= 0")
        .select("format", "date", "requests", "predicted_requests")
    )


def _with_common_curve(series: DataFrame, min_trend_days: int) -> DataFrame:
    """Add ``curve``: the weekday mean of total requests, multiplied by a linear trend."""
    history = (
        series.filter("day < 0")
        .groupBy("day", "weekday")
        .agg(*sums("requests"))
        .withColumns(
            {
                "usual": F.avg("requests").over(Window.partitionBy("weekday")),
                "usual_day": F.avg("day").over(Window.partitionBy("weekday")),
            }
        )
    )
    # Normalise within each weekday so that weekly seasonality does not bias the slope.
    slope = F.regr_slope(
        F.try_divide("requests", "usual"), F.col("day") - F.col("usual_day")
    )
    growth_rate = or_zero(
        history.agg(F.when(F.count("*") >= min_trend_days, slope)).scalar()
    )
    overall_mean = history.agg(F.avg("requests")).scalar()
    weekday_means = history.select("weekday", "usual", "usual_day").distinct()
    curve = F.coalesce(
        F.col("usual") * (1 + growth_rate * (F.col("day") - F.col("usual_day"))),
        overall_mean,
    )
    return join_lookup(series, weekday_means, ["weekday"]).withColumn(
        "curve", F.greatest(curve, F.lit(0.0))
    )
