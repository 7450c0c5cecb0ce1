"""Daily request and delivery aggregates, and allocation of requests between two device models that share a log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.labels import fill_missing_labels
from adtally.functions.measures import sums, round_count
from adtally.operators.dimensions import with_model
from adtally.operators.joins import join_lookup, union_all
from adtally.rules import Rules

# Join key for requests and delivery. Each side is also aggregated by surface group.
TRAFFIC_KEY = ("date", "pad_id", "block_id", "app_id", "space_id", "model")
DAILY_KEY = (*TRAFFIC_KEY, "surface_group")


def sum_requests(
    requests: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum requests by day, placement, app and device model."""
    return daily_totals(requests, models, ["requests"], by)


def sum_delivery(
    delivery: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum impressions and clicks by day, placement, app and device model, across all campaigns."""
    return daily_totals(delivery, models, ["impressions", "clicks"], by)


def daily_totals(
    facts: DataFrame, models: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the device model to raw fact rows and aggregate them by the daily key."""
    return sum_by_daily_key(with_model(facts, models), measures, by)


def sum_by_daily_key(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows that already have ``model``. Missing labels are filled first so that they match in the join."""
    filled = df.withColumns(fill_missing_labels("app_id", "space_id", "surface_group"))
    return filled.groupBy(*DAILY_KEY, *by).agg(*sums(*measures))


def split_audience(audience: DataFrame, rules: Rules) -> DataFrame:
    """Select ``date``, ``model`` and ``active_users`` from the audience rows used to split requests."""
    is_split_input = (F.col("metric") == rules.split_metric) & F.col("model").isin(
        *rules.split_models
    )
    return audience.filter(is_split_input).select(
        F.col("server_received_date").alias("date"), "model", "active_users"
    )


def audience_shares(audience: DataFrame, rules: Rules) -> DataFrame:
    """Return the two models' audience rows with the daily ``total_users`` and each row's ``share`` of that total."""
    return (
        split_audience(audience, rules)
        .withColumn(
            "total_users", F.sum("active_users").over(Window.partitionBy("date"))
        )
        .withColumn("share", F.try_divide("active_users", "total_users"))
    )


def logged_model_share(users: DataFrame, rules: Rules) -> DataFrame:
    """Compute the logged model's ``share`` per date from ``split_audience`` rows, summing any duplicates."""
    logged_users = F.sum(
        F.when(F.col("model") == rules.logged_model, F.col("active_users"))
    )
    return users.groupBy("date").agg(
        F.try_divide(logged_users, F.sum("active_users")).alias("share")
    )


def split_shared_requests(
    daily: DataFrame,
    shares: DataFrame,
    rules: Rules,
    *,
    whole: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each row of the logged model into one row for each of the two models it represents.

    On days without a valid share, all requests go to the logged model. Rows are exploded inline, so the
    requests are scanned once. If ``whole`` is set, each allocation is rounded to an integer independently.
    """
    logged_share = F.coalesce("share", F.lit(1.0))

    def build_row(model: Column, group: Column, requests: Column) -> Column:
        return F.struct(
            model.alias("model"),
            group.alias("surface_group"),
            requests.alias("requests"),
        )

    def allocate(fraction: Column) -> Column:
        requests = F.col("requests") * fraction
        return round_count(requests) if whole else requests

    model = F.col("model")
    group = F.col("surface_group")
    splits = F.array(
        build_row(model, group, allocate(logged_share)),
        build_row(
            F.lit(rules.hidden_model),
            F.lit(rules.hidden_model_group),
            allocate(1 - logged_share),
        ),
    )
    rows = F.when(model == rules.logged_model, splits).otherwise(
        F.array(build_row(model, group, F.col("requests")))
    )
    allocated = join_lookup(
        daily, shares.select("date", "model", "share"), ["date", "model"]
    ).select("date", "pad_id", "block_id", "app_id", "space_id", *by, F.inline(rows))
    return (
        _merge_hidden_model(allocated, rules, by)
        if rules.merge_split_rows
        else allocated
    )


def _merge_hidden_model(
    allocated: DataFrame, rules: Rules, by: Sequence[str]
) -> DataFrame:
    group = F.when(F.col("model") == rules.hidden_model, rules.hidden_model_group)
    regrouped = allocated.withColumn(
        "surface_group", F.coalesce(group, "surface_group")
    )
    return regrouped.groupBy(*DAILY_KEY, *by).agg(*sums("requests"))


def pair_requests_with_delivery(
    requests: DataFrame, delivery: DataFrame, *, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join the daily request and delivery totals.

    Counts from a missing side stay null, and rows with a null in the join key never match. Both sides are
    pre-aggregated, so skew in the raw rows does not affect the join. Pass ``by`` to avoid a shuffle when both
    sides are co-partitioned by date and those columns, which must be functionally dependent on the key.
    """
    if by:
        return _pair_by_grouping(requests, delivery, by)
    return (
        requests.join(
            delivery.withColumnRenamed("surface_group", "delivery_group"),
            list(TRAFFIC_KEY),
            "full",
        )
        .withColumn("surface_group", F.coalesce("surface_group", "delivery_group"))
        .drop("delivery_group")
    )


def _pair_by_grouping(
    requests: DataFrame, delivery: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Emulate the full outer join with a union and group-by to avoid reshuffling both sides on the full key."""
    request_df = requests.select(
        *TRAFFIC_KEY, *by, F.struct("surface_group", "requests").alias("asked")
    )
    delivery_df = delivery.select(
        *TRAFFIC_KEY,
        *by,
        F.struct("surface_group", "impressions", "clicks").alias("shown"),
    )
    null_key_side = F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in TRAFFIC_KEY)),
        F.isnull("asked"),
    )
    group = F.coalesce("asked.surface_group", "shown.surface_group").alias(
        "surface_group"
    )
    return (
        union_all([request_df, delivery_df])
        .groupBy(*TRAFFIC_KEY, *by, null_key_side.alias("lone_side"))
        .agg(*(F.collect_list(side).alias(side) for side in ("asked", "shown")))
        .withColumn("asked", F.explode_outer("asked"))
        .withColumn("shown", F.explode_outer("shown"))
        .select(
            *TRAFFIC_KEY, group, "asked.requests", "shown.impressions", "shown.clicks"
        )
    )
