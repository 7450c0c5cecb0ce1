"""The traffic mart: daily requests, impressions and clicks by placement, device model and app."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.labels import channel, fill_missing_labels, label_or_placeholder
from adtally.functions.measures import sum_where, round_count
from adtally.marts.schemas import TRAFFIC_SCHEMA
from adtally.operators import traffic
from adtally.operators.dimensions import with_format, with_model, with_single_model
from adtally.operators.joins import join_lookup, union_all
from adtally.rules import DEFAULT_RULES, NO_DATA, Rules
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.schemas import AUDIENCE, DELIVERY, FACTS, FORMATS, MODELS, REQUESTS
from adtally.sources.tables import cluster_for_writing

TRAFFIC_INPUTS = (REQUESTS, DELIVERY, MODELS, FORMATS, AUDIENCE)
TRAFFIC_COUNTS = ("requests", "impressions", "clicks")

# Days are split into partitions of about ROWS_PER_TASK source rows, provided no day exceeds MAX_DAY_ROWS.
ROWS_PER_TASK = 250_000
MAX_DAY_ROWS = 5_000_000


def daily_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Sum requests, as logged, by day, placement, app and device model."""
    inputs = open_inputs(spark, source)
    return traffic.sum_requests(inputs.requests, inputs.models)


def daily_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Sum impressions and clicks by day, placement, app and device model."""
    inputs = open_inputs(spark, source)
    return traffic.sum_delivery(inputs.delivery, inputs.models)


def audience_share(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each model's daily share of the combined audience, for the two models that share a request log."""
    return traffic.audience_shares(open_inputs(spark, source).audience, rules)


def split_requests(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily requests with the shared log split by audience share, without rounding."""
    inputs = open_inputs(spark, source)
    shares = traffic.audience_shares(inputs.audience, rules)
    return traffic.split_shared_requests(daily_requests(spark, inputs), shares, rules)


def traffic_mart(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily requests, impressions and clicks by placement, model and app, without writing the mart."""
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS)
    return assemble_traffic_mart(
        daily_requests(spark, inputs), daily_delivery(spark, inputs), inputs, rules
    )


def traffic_mart_by_day(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``traffic_mart`` with each day in a few partitions, ready for a date-partitioned write.

    Aggregation, join and write share one shuffle by date and app hash bucket, so task memory does not grow with
    daily volume. If a day is so large that one app could overload a task, each step uses its own shuffle.
    """
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS)
    daily_counts = union_all(map(inputs.table, FACTS)).groupBy("date").count()
    peak_day_rows, total_rows = (
        count or 0 for count in daily_counts.agg(F.max("count"), F.sum("count")).first()
    )
    if peak_day_rows > MAX_DAY_ROWS:
        return cluster_for_writing(traffic_mart(spark, inputs, rules=rules), "date")
    num_partitions = max(
        total_rows // ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    app_bucket = F.pmod(
        F.xxhash64(label_or_placeholder("app_id")),
        F.lit(peak_day_rows // ROWS_PER_TASK + 1),
    )

    def repartition_facts(facts: DataFrame) -> DataFrame:
        return facts.withColumn("slice", app_bucket).repartition(
            num_partitions, "date", "slice"
        )

    requests = traffic.sum_requests(
        repartition_facts(inputs.requests), inputs.models, ["slice"]
    )
    delivery = traffic.sum_delivery(
        repartition_facts(inputs.delivery), inputs.models, ["slice"]
    )
    return assemble_traffic_mart(requests, delivery, inputs, rules, by=["slice"])


def assemble_traffic_mart(
    requests: DataFrame,
    delivery: DataFrame,
    lookups: Inputs,
    rules: Rules,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build mart rows from complete daily totals. Each day is computed independently."""
    shares = traffic.audience_shares(lookups.audience, rules)
    allocated_requests = traffic.split_shared_requests(
        requests, shares, rules, whole=True, by=by
    )
    joined = traffic.pair_requests_with_delivery(allocated_requests, delivery, by=by)
    return (
        with_format(joined, lookups.formats)
        .withColumn("channel", channel(rules))
        .selectExpr(*TRAFFIC_SCHEMA.names)
    )


def delivered_traffic(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rows with the traffic mart's non-app labels, whose impressions and clicks sum to the mart's totals.

    The mart duplicates a key's delivery once per matching request row. The lookups show where this fan-out can
    occur: models with multiple surface groups, the hidden model, and days with duplicate audience rows. Only
    those cases are joined at app level. All other rows are aggregated across apps before their first shuffle.
    """
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS)
    # Devices missing from the lookup add the placeholder group to the placeholder model.
    default_group = F.when(
        F.col("model") == NO_DATA, F.array(F.lit(NO_DATA))
    ).otherwise(F.array())
    model_flags = (
        inputs.models.withColumns(fill_missing_labels("model", "surface_group"))
        .groupBy("model")
        .agg(
            (
                F.size(F.array_union(F.collect_set("surface_group"), default_group)) > 1
            ).alias("several_groups")
        )
    )
    audience_dups = (
        traffic.split_audience(inputs.audience, rules)
        .groupBy("date", "model")
        .count()
        .filter("count > 1")
    )

    def sum_counts(
        facts: DataFrame, count_cols: Sequence[str], by_app: Column
    ) -> DataFrame:
        app_cols = {
            name: F.when(F.col("several_groups") | by_app, F.col(name))
            for name in ("app_id", "space_id")
        }
        return traffic.sum_by_daily_key(
            join_lookup(facts, model_flags, ["model"]).withColumns(app_cols), count_cols
        )

    requests = with_model(
        inputs.requests.withColumn("requests", F.lit(0)), inputs.models
    )
    delivery = join_lookup(
        with_model(inputs.delivery, inputs.models), audience_dups, ["date", "model"]
    )
    return assemble_traffic_mart(
        sum_counts(requests, ["requests"], F.col("model").isin(*rules.split_models)),
        sum_counts(
            delivery,
            ["impressions", "clicks"],
            (F.col("model") == rules.hidden_model) | F.isnotnull("count"),
        ),
        inputs,
        rules,
    ).drop("app_id", "space_id", "surface_group", "requests")


def traffic_mart_conserving(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a traffic mart with one row per key, whose counts reconcile exactly with the sources.

    Each device maps to one model, null keys compare equal, and the hidden model receives the requests not
    allocated to the logged model. Both models are aggregated in one group, so the mart needs only one shuffle.
    """
    inputs = open_inputs(spark, source, [REQUESTS, DELIVERY, MODELS, AUDIENCE])
    requests = inputs.requests.withColumn("is_request", F.lit(True))
    facts = with_single_model(union_all([requests, inputs.delivery]), inputs.models)
    is_hidden = F.col("model") == rules.hidden_model
    log_model = F.when(is_hidden, rules.logged_model).otherwise(F.col("model"))
    totals = (
        facts.withColumns(
            {**fill_missing_labels("app_id", "space_id"), "log": log_model}
        )
        .groupBy("date", "pad_id", "block_id", "app_id", "space_id", "log")
        .agg(
            F.bool_or(~is_hidden).alias("has_own"),
            F.bool_or(
                is_hidden | (F.col("is_request") & (F.col("log") == rules.logged_model))
            ).alias("has_hidden"),
            *(
                sum_where(~is_hidden, count_col).alias(count_col)
                for count_col in TRAFFIC_COUNTS
            ),
            *(
                sum_where(is_hidden, count_col).alias(f"hidden_{count_col}")
                for count_col in TRAFFIC_COUNTS
            ),
        )
    )
    shares = traffic.logged_model_share(
        traffic.split_audience(inputs.audience, rules), rules
    )
    return (
        join_lookup(totals, shares, ["date"])
        .select(
            "date",
            "pad_id",
            "block_id",
            "app_id",
            "space_id",
            _split_shared_model_rows(rules),
        )
        .filter("occurs")
        .withColumn("channel", channel(rules))
        .select(
            "date",
            "pad_id",
            "block_id",
            "model",
            "app_id",
            "space_id",
            *TRAFFIC_COUNTS,
            "channel",
        )
    )


def _split_shared_model_rows(rules: Rules) -> Column:
    is_split = (F.col("log") == rules.logged_model) & F.col("share").isNotNull()
    reallocated = F.when(
        is_split, F.col("requests") - round_count(F.col("requests") * F.col("share"))
    ).otherwise(0)
    logged_row = F.struct(
        F.col("has_own").alias("occurs"),
        F.col("log").alias("model"),
        (F.col("requests") - reallocated).alias("requests"),
        "impressions",
        "clicks",
    )
    hidden_row = F.struct(
        F.col("has_hidden").alias("occurs"),
        F.lit(rules.hidden_model).alias("model"),
        (F.col("hidden_requests") + reallocated).alias("requests"),
        F.col("hidden_impressions").alias("impressions"),
        F.col("hidden_clicks").alias("clicks"),
    )
    return F.inline(F.array(logged_row, hidden_row))
