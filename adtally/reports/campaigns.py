"""Campaign lifetime metrics, and lineage across renames and relaunches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import per_thousand, sums
from adtally.marts.revenue import RevenueMart
from adtally.operators.components import connected_components
from adtally.operators.joins import join_lookup, join_skewed
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize


def campaign_scorecard(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per campaign with its latest name, dates, reach, clicks, revenue, CPM and cost per click."""
    inputs = open_inputs(spark, source)
    measures = ("impressions", "clicks", "gross_blended", "seller_blended")
    has_flight_id = F.col("flight_id").isNotNull()
    date_and_name = F.when(F.col("campaign").isNotNull(), F.struct("date", "campaign"))
    lifetime_totals = (
        RevenueMart(spark, inputs, rules)
        .totals(["flight_id", "date", "campaign"], measures, has_flight_id)
        .groupBy("flight_id")
        .agg(
            F.max(date_and_name)["campaign"].alias("campaign"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            *sums(*measures),
        )
    )
    reach = (
        inputs.delivery.filter(has_flight_id)
        .groupBy("flight_id")
        .agg(F.count_distinct("app_id").alias("apps"))
    )
    return lifetime_totals.join(
        reach.withColumn("flight_id", F.col("flight_id").cast("string")), "flight_id"
    ).select(
        *(
            "flight_id",
            "campaign",
            "first_date",
            "last_date",
            "active_days",
            "apps",
            *measures,
        ),
        F.try_divide("clicks", "impressions").alias("ctr"),
        per_thousand("gross_blended", "impressions").alias("cpm"),
        F.try_divide("gross_blended", "clicks").alias("cost_per_click"),
    )


def campaign_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Group campaign IDs into families: connected components linked directly or transitively by shared names."""
    normalized_name = F.nullif(F.trim("campaign"), F.lit(""))
    campaign_names = materialize(
        open_inputs(spark, source)
        .delivery.filter(F.col("flight_id").isNotNull())
        .withColumn("name", normalized_name)
        .groupBy("flight_id", "name")
        .agg(*sums("impressions"))
    )
    # Linking each campaign to the lowest ID with the same name gives the same components as linking every pair.
    min_ids = campaign_names.groupBy("name").agg(F.min("flight_id").alias("first_id"))
    components = connected_components(
        join_skewed(campaign_names, min_ids, ["name"], "inner"), "flight_id", "first_id"
    )
    campaigns = campaign_names.groupBy("flight_id").agg(*sums("impressions"))
    members = materialize(
        join_lookup(
            campaigns, components.withColumnRenamed("node", "flight_id"), ["flight_id"]
        ).select(
            "flight_id",
            F.coalesce("root", "flight_id").alias("family_id"),
            "impressions",
        )
    )
    family_totals = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        F.sum("impressions").alias("family_impressions"),
    )
    return join_skewed(members, family_totals, ["family_id"], "inner").select(
        "flight_id", "family_id", "family_size", "family_impressions"
    )
