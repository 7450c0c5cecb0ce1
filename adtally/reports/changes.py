"""Attribution of week-over-week revenue changes to the segments that drive them."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, week_of
from adtally.functions.labels import fill_missing_labels
from adtally.functions.measures import sums
from adtally.marts.revenue import RevenueMart
from adtally.operators.joins import join_lookup, materialise_unless_small, union_all
from adtally.operators.ranking import top_per_group
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source
from adtally.sources.workspace import materialize

SEGMENT = ("format", "model", "channel", "app_name", "flight_id")

# A cell is one combination of the SEGMENT dimensions. Its ``weight`` is its absolute revenue summed over both weeks.
_MEASURES = ("previous_revenue", "revenue", "weight")
_HALF_CENT = 0.005

# Gains within this factor of the best gain could still tie with it in single precision.
_TIE_TOLERANCE_FACTOR = 0.999


def revenue_change_drivers(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 3,
    depth: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the format, model, channel, app and campaign segments that drive each week's revenue change."""
    mart = RevenueMart(spark, source, rules)
    return explain_weekly_changes(
        mart.summable("date", *SEGMENT), segments, depth, mart.inputs.delivery
    )


def explain_weekly_changes(
    revenue: DataFrame,
    segments: int = 3,
    depth: int = 3,
    date_source: DataFrame | None = None,
) -> DataFrame:
    """Greedily select up to ``segments`` segments per week from revenue mart rows.

    A segment constrains up to ``depth`` dimensions and leaves the others null. Each iteration considers segments
    of any size that moved in the direction of the unexplained change, and selects the one whose growth best
    separates it from the rest, scored by variance reduction as in a regression tree. Its rows are then excluded,
    so a week's segments never overlap and their ``change`` can be summed and compared with ``week_change``.

    If the data starts or ends mid-week, only the ``days_compared`` weekdays present in both weeks are included.
    ``date_source`` is an optional DataFrame that has the same dates as ``revenue`` but is cheaper to scan.
    """
    date_range = (
        (revenue if date_source is None else date_source)
        .agg(F.min("date"), F.max("date"))
        .first()
    )
    first_day, last_day = map(date_literal, date_range)
    remaining = _aggregate_week_over_week(revenue, first_day, last_day)
    selected = []
    for rank in range(1, segments + 1):
        marginals = materialize(_compute_marginal_totals(remaining))
        week_totals = materialize(
            marginals.filter("format IS NOT NULL")
            .groupBy("week_start")
            .agg(
                F.sum(_revenue_change()).alias("open_change"),
                F.sum("weight").alias("open_weight"),
            )
        )
        merged = _merge_minor_labels(
            remaining,
            marginals,
            materialize(_compute_weight_thresholds(marginals, week_totals)),
        )
        best_segments = materialize(_select_best_segments(merged, week_totals, depth))
        selected.append(best_segments.withColumn("place", F.lit(rank)))
        remaining = _exclude_covered_cells(remaining, best_segments)
    week_change = F.first("open_change").over(
        Window.partitionBy("week_start").orderBy("place")
    )
    date_bounds = F.least(F.date_add("week_start", 6), last_day), F.greatest(
        "week_start", F.date_add(first_day, 7)
    )
    return union_all(selected).select(
        *("week_start", "place", *SEGMENT, "previous_revenue", "revenue"),
        _revenue_change().alias("change"),
        week_change.alias("week_change"),
        F.try_divide(_revenue_change(), week_change).alias("share_of_change"),
        (F.datediff(*date_bounds) + 1).alias("days_compared"),
    )


def _revenue_change() -> Column:
    return F.col("revenue") - F.col("previous_revenue")


def _change_direction() -> Column:
    return F.when(F.col("open_change") < -_HALF_CENT, -1).otherwise(1)


def _aggregate_week_over_week(
    revenue: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Aggregate revenue into current-week and previous-week rows for each cell.

    A day counts toward its own week if the date seven days earlier is in range, and toward the next week's
    baseline if the date seven days later is in range.
    """
    amount = F.col("revenue_blended")
    weekly = materialize(
        revenue.filter("date IS NOT NULL AND revenue_blended <> 0")
        .withColumns(fill_missing_labels(*SEGMENT))
        .groupBy(week_of("date").alias("week"), *SEGMENT)
        .agg(
            F.sum(F.when(F.date_sub("date", 7) >= first_day, amount)).alias(
                "as_current"
            ),
            F.sum(F.when(F.date_add("date", 7) <= last_day, amount)).alias(
                "as_previous"
            ),
        )
    )
    week, zero = F.col("week"), F.lit(0.0)
    unpivoted = F.stack(
        F.lit(2), week, zero, "as_current", F.date_add(week, 7), "as_previous", zero
    )
    cells = weekly.select(
        *SEGMENT, unpivoted.alias("week_start", "previous_revenue", "revenue")
    )
    return cells.withColumn("weight", F.abs(_revenue_change())).filter(
        "weight IS NOT NULL"
    )


def _compute_marginal_totals(cells: DataFrame) -> DataFrame:
    """Compute weekly totals by app, by campaign, and by the remaining dimensions combined.

    Dimensions outside a grouping set are null. Week totals and single-label totals can all be derived from the
    result, so they share one scan of the cells.
    """
    groups = [["format", "model", "channel"], ["app_name"], ["flight_id"]]
    return cells.groupingSets(
        [["week_start", *by] for by in groups], "week_start", *SEGMENT
    ).agg(*sums(*_MEASURES))


def _compute_weight_thresholds(
    marginals: DataFrame, week_totals: DataFrame
) -> DataFrame:
    """Compute each week's change ``direction`` and its pruning threshold, ``min_weight``.

    ``min_weight`` is the weight that must move in that direction to match the best single-label gain. If a weight w
    moves that way, the gain is bounded by that of a segment containing all of w and nothing else:
    (1 - drift)^2 w / (1 - w / open_weight), where drift is the week's change per unit of weight.
    """
    target_gain = F.col("gain") * _TIE_TOLERANCE_FACTOR
    single_label_gains = _select_best_segments(marginals, week_totals, depth=1).select(
        "week_start", "gain"
    )
    drift = F.try_divide(_change_direction() * F.col("open_change"), "open_weight")
    min_weight = F.try_divide(
        target_gain, (1 - drift) ** 2 + F.try_divide(target_gain, "open_weight")
    )
    return join_lookup(week_totals, single_label_gains, ["week_start"]).select(
        "week_start",
        _change_direction().alias("direction"),
        F.coalesce(min_weight, F.lit(0.0)).alias("min_weight"),
    )


def _merge_minor_labels(
    cells: DataFrame, marginals: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Roll up apps and campaigns that are too small to define the best segment under a null label."""
    merged = cells
    directional_weight = (F.col("weight") + F.col("direction") * _revenue_change()) / 2
    for dimension in ("app_name", "flight_id"):
        join_keys = ["week_start", dimension]
        labels = join_lookup(
            marginals.dropna(subset=dimension), thresholds, ["week_start"], "inner"
        )
        major_labels = materialise_unless_small(
            labels.filter(directional_weight >= F.col("min_weight")).select(
                *join_keys, F.col(dimension).alias("major")
            )
        )
        merged = (
            join_lookup(merged, major_labels, join_keys)
            .withColumn(dimension, F.col("major"))
            .drop("major")
        )
    return merged.groupBy("week_start", *SEGMENT).agg(*sums(*_MEASURES))


def _select_best_segments(
    cells: DataFrame, week_totals: DataFrame, depth: int
) -> DataFrame:
    """Select each week's highest-gain segment from the remaining cells. Rolled-up null labels cannot define one."""
    # Each model belongs to one channel, so grouping by both is equivalent to grouping by model alone.
    grouping_sets = [
        ["week_start", *dimensions]
        for size in range(1, depth + 1)
        for dimensions in combinations(SEGMENT, size)
        if not {"model", "channel"} <= set(dimensions)
    ]
    candidates = (
        cells.groupingSets(grouping_sets, "week_start", *SEGMENT)
        .agg(
            (len(SEGMENT) - F.bit_count(F.grouping_id())).alias("fixed"),
            *sums(*_MEASURES),
        )
        .filter(F.col("fixed") == F.size(F.array_compact(F.array(*SEGMENT))))
    )
    weight_share = F.try_divide("weight", "open_weight")
    direction = _change_direction()
    excess_change = (
        _revenue_change() - weight_share * F.col("open_change")
    ) * direction
    gain = F.try_divide(
        excess_change * excess_change, F.col("weight") * (1 - weight_share)
    )
    is_eligible = F.least(excess_change, _revenue_change() * direction) > _HALF_CENT
    eligible = (
        join_lookup(candidates, week_totals, ["week_start"])
        .filter(is_eligible)
        .withColumn("gain", gain)
    )
    # Cast to single precision so segments covering the same cells tie, then prefer the fewest dimensions.
    order_by = [F.col("gain").cast("float").desc(), "fixed", *SEGMENT]
    return top_per_group(eligible, ["week_start"], order_by, 1).select(
        "week_start", *SEGMENT, "previous_revenue", "revenue", "open_change", "gain"
    )


def _exclude_covered_cells(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Remove the cells covered by each week's selected segment. Weeks with no segment are dropped entirely."""
    selected = segments.select("week_start", F.struct(*SEGMENT).alias("chosen"))
    is_uncovered = " OR ".join(
        f"(chosen.{name} IS NOT NULL AND NOT chosen.{name} <=> {name})"
        for name in SEGMENT
    )
    return (
        join_lookup(cells, selected, ["week_start"], "inner")
        .filter(is_uncovered)
        .drop("chosen")
    )
