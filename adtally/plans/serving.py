"""Serving layer for dashboard requests against the stored marts. Requests are read-only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import period_start
from adtally.functions.labels import label_or_placeholder
from adtally.functions.measures import per_thousand, sums
from adtally.marts.revenue import MONEY
from adtally.marts.schemas import REVENUE_SCHEMA, TRAFFIC_SCHEMA
from adtally.marts.traffic import TRAFFIC_COUNTS
from adtally.operators.joins import union_all
from adtally.operators.metrics import (
    DIMENSIONS,
    filter_revenue,
    filter_traffic,
    with_frequency,
)
from adtally.plans.dashboard import load_marts
from adtally.rules import DEFAULT_RULES, NO_DATA, PARTNER_CHANNEL, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.tables import read_table, table_in
from adtally.sources.workspace import new_target_location

TRAFFIC_METRICS = (*TRAFFIC_COUNTS, "ctr", "fill_rate", "frequency")
MONEY_METRICS = (*MONEY, "cpm")
HEADLINE_METRICS = (*TRAFFIC_METRICS, "gross_blended", "revenue_blended", "cpm")


@dataclass(frozen=True)
class Request:
    """Query parameters for one dashboard chart.

    Attributes:
        metrics: Any of ``TRAFFIC_METRICS`` and ``MONEY_METRICS``.
        grain: Day, week or month. Partial periods include only the days within the date range.
        by: The dimensions to group by. The campaign, ``flight_id``, is available only for monetary metrics.
        first_day, last_day: The inclusive date range. Rows with a null date are always excluded.
        filters: The labels to keep, per dimension. Filters only select rows and never affect pricing or splits.
    """

    metrics: Sequence[str] = HEADLINE_METRICS
    grain: str = "day"
    by: Sequence[str] = ()
    first_day: date | None = None
    last_day: date | None = None
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.metrics or not set(self.metrics) <= {
            *TRAFFIC_METRICS,
            *MONEY_METRICS,
        }:
            raise ValueError(
                f"choose metrics among {(*TRAFFIC_METRICS, *MONEY_METRICS)}, not {self.metrics}"
            )
        if not set(self.by) <= set(DIMENSIONS):
            raise ValueError(f"group by some of {DIMENSIONS}, not {self.by}")
        if "flight_id" in (*self.by, *self.filters) and self.asks_for(TRAFFIC_METRICS):
            raise ValueError(
                "ad requests belong to no campaign, so only money and cpm can be shown by flight_id"
            )

    def asks_for(self, metrics: Sequence[str]) -> bool:
        """Return whether the request includes any of ``metrics``."""
        return not set(metrics).isdisjoint(self.metrics)


class StoredMarts:
    """Query interface for the stored traffic and revenue marts, each opened lazily on first use.

    Only the audience table is read from ``source``, and only to compute frequency.
    """

    def __init__(
        self,
        spark: SparkSession,
        traffic: str,
        revenue: str,
        source: Source | None = None,
    ) -> None:
        self._inputs = open_inputs(spark, source)
        self._traffic_location = traffic
        self._revenue_location = revenue

    @cached_property
    def last_day(self) -> date | None:
        """The latest date in the traffic mart."""
        return self._traffic.agg(F.max("date")).first()[0]

    def answer(self, request: Request) -> DataFrame:
        """Return the metrics per ``period_start`` and group. Partitions outside the date range are pruned.

        If any traffic metric is requested, only groups present in the traffic mart are returned. Frequency is
        null unless grouping by model, since audience data exists only per model.
        """
        keys = ["period_start", *request.by]
        aggregates = []
        if request.asks_for(TRAFFIC_METRICS):
            aggregates.append(self._traffic_metrics(request))
        if request.asks_for(MONEY_METRICS):
            aggregates.append(self._money_metrics(request))
        result = (
            aggregates[0].join(aggregates[1], keys, "left")
            if len(aggregates) > 1
            else aggregates[0]
        )
        return result.select(*keys, *request.metrics)

    @cached_property
    def _traffic(self) -> DataFrame:
        return read_table(self._inputs.spark, self._traffic_location, TRAFFIC_SCHEMA)

    @cached_property
    def _revenue(self) -> DataFrame:
        return read_table(self._inputs.spark, self._revenue_location, REVENUE_SCHEMA)

    def _traffic_metrics(self, request: Request) -> DataFrame:
        filtered = filter_traffic(
            self._traffic, request.first_day, request.last_day, request.filters
        )
        rates = {
            "ctr": F.try_divide("clicks", "impressions"),
            "fill_rate": F.try_divide("impressions", "requests"),
        }
        totals = _aggregate_by_period(filtered, request, TRAFFIC_COUNTS).withColumns(
            rates
        )
        if "model" in request.by and "frequency" in request.metrics:
            return with_frequency(
                totals.withColumn("grain", F.lit(request.grain)), self._inputs.audience
            )
        return totals.withColumn("frequency", F.lit(None).cast("double"))

    def _money_metrics(self, request: Request) -> DataFrame:
        filtered = filter_revenue(
            self._revenue, request.first_day, request.last_day, request.filters
        )
        totals = _aggregate_by_period(filtered, request, ["impressions", *MONEY])
        return totals.withColumn(
            "cpm", per_thousand("gross_blended", "impressions")
        ).drop("impressions")


def dashboard_request(
    spark: SparkSession,
    source: Source | None = None,
    *,
    traffic_mart: str,
    revenue_mart: str,
    metrics: Sequence[str] = HEADLINE_METRICS,
    grain: str = "day",
    by: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Query the stored marts for the given metrics, date range, filters, grain and grouping.

    ``source`` is needed only for the audience data used to compute frequency by model.
    """
    request = Request(metrics, grain, by, first_day, last_day, filters or {})
    return StoredMarts(spark, traffic_mart, revenue_mart, source).answer(request)


def dashboard_serving(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load both marts into ``target`` once, then query them for the dashboard's four front-page charts."""
    inputs = open_inputs(spark, source)
    target = target or new_target_location(spark, "dashboard")
    load_marts(spark, inputs, target, rules=rules)
    marts = StoredMarts(
        spark,
        table_in(target, "traffic_mart"),
        table_in(target, "revenue_mart"),
        inputs,
    )
    return union_all(
        marts.answer(request).select(
            F.lit(name).alias("request"),
            "period_start",
            F.col(request.by[0]).alias("label"),
            *request.metrics,
        )
        for name, request in build_front_page_requests(marts.last_day, rules).items()
    )


def build_front_page_requests(
    last_day: date | None, rules: Rules = DEFAULT_RULES
) -> dict[str, Request]:
    """Return the front-page requests keyed by chart name, all ending on ``last_day``."""

    def build_request(
        lookback_days: int | None, grain: str, by: str, **filters: Sequence[str]
    ) -> Request:
        first_day = (
            last_day - timedelta(lookback_days - 1)
            if last_day and lookback_days
            else None
        )
        return Request(HEADLINE_METRICS, grain, [by], first_day, last_day, filters)

    return {
        "rewarded": build_request(7, "day", "model", format=["Rewarded Video"]),
        "partner": build_request(
            90,
            "week",
            "format",
            channel=[PARTNER_CHANNEL],
            format_group=["Video", "Display"],
        ),
        "apps": build_request(30, "week", "app_name", model=[rules.logged_model]),
        "own_screens": build_request(None, "month", "model", app_name=[NO_DATA]),
    }


def _aggregate_by_period(
    mart: DataFrame, request: Request, measures: Sequence[str]
) -> DataFrame:
    period = period_start("date", request.grain).alias("period_start")
    labels = (label_or_placeholder(name).alias(name) for name in request.by)
    return (
        mart.filter(F.col("date").isNotNull())
        .groupBy(period, *labels)
        .agg(*sums(*measures))
    )
