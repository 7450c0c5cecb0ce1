"""Dashboard metrics computed from a stored or in-memory traffic or revenue mart.

Every rate is a ratio of sums, never an average of row-level ratios.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import GRAINS, date_literal, month_of, periods
from adtally.functions.labels import label_or_placeholder
from adtally.functions.measures import per_thousand, sums
from adtally.operators.joins import join_lookup
from adtally.rules import AUDIENCE_METRICS, NO_DATA
from adtally.session import get_shuffle_partitions

PERIOD = ("grain", "period_start")

# Revenue mart columns that the dashboard can filter and group by.
DIMENSIONS = ("format", "format_group", "model", "flight_id", "app_name", "channel")

# Maps each dimension to the labels to include.
Filters = Mapping[str, Sequence[str]]


def sum_by_period(
    mart: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Sum measures by ``grain``, ``period_start`` and ``by``. Weeks and months are rolled up from daily totals."""
    daily = mart.groupBy(*dict.fromkeys(("date", *by))).agg(*sums(*measures))
    return (
        daily.select(periods("date", grains), *by, *measures)
        .groupBy(*PERIOD, *by)
        .agg(*sums(*measures))
    )


def click_rates(
    traffic: DataFrame, by: Sequence[str] = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the click-through rate (clicks per impression)."""
    totals = sum_by_period(traffic, ["impressions", "clicks"], by, grains)
    return totals.withColumn("ctr", F.try_divide("clicks", "impressions"))


def fill_rates(
    traffic: DataFrame, by: Sequence[str] = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute impressions per request. The rate may exceed 1, since delivery can be logged without its requests."""
    totals = sum_by_period(traffic, ["requests", "impressions"], by, grains)
    return totals.withColumn("fill_rate", F.try_divide("impressions", "requests"))


def cpms(
    revenue: DataFrame, by: Sequence[str] = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute blended gross per thousand impressions, including unpaid ones, regardless of the billing unit."""
    totals = sum_by_period(revenue, ["impressions", "gross_blended"], by, grains)
    return totals.withColumn("cpm", per_thousand("gross_blended", "impressions"))


def with_frequency(totals: DataFrame, audience: DataFrame) -> DataFrame:
    """Add ``active_users`` and ``frequency`` (impressions per user) to totals by period and ``model``.

    Active users are not additive across days, so each period uses the latest value of its grain's audience metric.
    """
    metric_by_grain = F.create_map(
        *(F.lit(name) for pair in AUDIENCE_METRICS.items() for name in pair)
    )
    users = (
        audience.filter(F.col("active_users").isNotNull())
        .select("*", periods("server_received_date"))
        .filter(F.col("metric") == metric_by_grain[F.col("grain")])
        .groupBy(*PERIOD, "model")
        .agg(
            F.max(F.struct("server_received_date", "active_users"))[
                "active_users"
            ].alias("active_users")
        )
    )
    with_users = join_lookup(totals, users, [*PERIOD, "model"])
    return with_users.withColumn(
        "frequency", F.try_divide("impressions", "active_users")
    )


def dimension_labels(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Unpivot the dimensions into (``dimension``, ``label``) rows so that one scan can aggregate by each of them."""
    pairs = [
        expr
        for name in dimensions
        for expr in (F.lit(name), label_or_placeholder(F.col(name).cast("string")))
    ]
    return F.stack(F.lit(len(dimensions)), *pairs).alias("dimension", "label")


def sum_by_dimension(
    revenue: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = DIMENSIONS,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Sum measures by period, ``dimension`` and ``label``, separately for each dimension.

    Apps and campaigns have high cardinality, so each gets its own grouping set. The remaining dimensions have
    few combinations and share one. Per-dimension totals are derived from those sets, then repartitioned once
    by label so that the weekly and monthly rollups need no further shuffle.
    """
    high_cardinality = [
        name for name in dimensions if name in ("flight_id", "app_name")
    ]
    groups = [
        [name for name in dimensions if name not in high_cardinality],
        *([name] for name in high_cardinality),
    ]
    set_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in high_cardinality),
        F.lit(None).cast("string"),
    )
    daily = revenue.groupingSets(
        [["date", *group] for group in groups], "date", *dimensions
    )
    unpivoted = daily.agg(set_name.alias("alone"), *sums(*measures)).select(
        "*", dimension_labels(dimensions)
    )
    dimension = F.col("dimension")
    dimension_totals = unpivoted.filter(
        F.when(dimension.isin(high_cardinality), dimension).eqNullSafe(F.col("alone"))
    )
    by_label = dimension_totals.repartition(
        get_shuffle_partitions(revenue.sparkSession), "dimension", "label"
    )
    return sum_by_period(by_label, measures, ["dimension", "label"], grains)


def selection(
    first_day: date | None, last_day: date | None, filters: Filters | None
) -> Column:
    """Build a predicate for rows within the inclusive date range that match every dimension filter."""
    predicate = F.lit(True)
    if first_day:
        predicate &= F.col("date") >= date_literal(first_day)
    if last_day:
        predicate &= F.col("date") <= date_literal(last_day)
    for dimension, labels in (filters or {}).items():
        if dimension not in DIMENSIONS:
            raise ValueError(
                f"cannot filter on {dimension!r}; choose among {DIMENSIONS}"
            )
        matches_label = F.col(dimension).isin(list(labels))
        predicate &= (
            matches_label | F.col(dimension).isNull()
            if NO_DATA in labels
            else matches_label
        )
    return predicate


def filter_traffic(
    traffic: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Filter the traffic mart with ``selection``, exposing ``app_id`` as ``app_name`` to match the revenue mart."""
    if "flight_id" in (filters or {}):
        raise ValueError(
            "cannot filter on 'flight_id': the traffic mart has no campaigns"
        )
    with_app_name = (
        traffic.withColumn("app_name", F.col("app_id"))
        if "app_id" in traffic.columns
        else traffic
    )
    return with_app_name.filter(selection(first_day, last_day, filters))


def filter_revenue(
    revenue: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Filter the revenue mart with ``selection``.

    The date range is also applied to ``month`` to enable partition pruning on a stored mart.
    """
    if first_day:
        revenue = revenue.filter(F.col("month") >= month_of(date_literal(first_day)))
    if last_day:
        revenue = revenue.filter(F.col("month") <= date_literal(last_day))
    return revenue.filter(selection(first_day, last_day, filters))
