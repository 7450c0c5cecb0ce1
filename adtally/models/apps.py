"""App segmentation by ad format mix, and format recommendations based on similar apps."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.measures import or_zero, sum_where, sums
from adtally.marts.revenue import RevenueMart
from adtally.operators.dimensions import with_single_format
from adtally.operators.joins import join_lookup, join_skewed
from adtally.operators.ranking import top_per_group
from adtally.rules import DEFAULT_RULES, NO_DATA, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.tables import write_table
from adtally.sources.workspace import materialize, new_target_location

_MAX_ATTEMPTS = 10


def display_formats(formats: DataFrame) -> list[str]:
    """Return the placement lookup's display formats plus the placeholder, in the sorted order used by profiles."""
    return sorted(
        {
            NO_DATA,
            *(
                name
                for (name,) in formats.select("adv_format1")
                .dropna()
                .distinct()
                .collect()
            ),
        }
    )


def format_profiles(
    df: DataFrame, volume_col: str, format_names: list[str]
) -> DataFrame:
    """Return each app's ``volume_col`` total and its ``profile``, the share of that total in each given format."""
    shares = [
        sum_where(F.col("format") == name, volume_col) / F.sum(volume_col)
        for name in format_names
    ]
    return df.groupBy("app_id").agg(
        *sums(volume_col), F.array(*shares).alias("profile")
    )


def with_segment(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add the k-means ``segment`` of each ``profile``, retrying with a new seed if a cluster is empty."""
    apps = materialize(profiles)
    num_clusters = apps.select("profile").distinct().limit(segments).count()
    if num_clusters < 2:
        return apps.withColumn("segment", F.lit(0))
    vectors = apps.withColumn("features", array_to_vector("profile"))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=50,
            tol=1e-3,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(vectors).select(
        *apps.columns, F.col("prediction").alias("segment")
    )


def app_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    segments: int = 5,
    seed: int = 0
) -> DataFrame:
    """Cluster apps by requested format mix, and write each segment's size and centroid to ``target``.

    ``distance`` is the Euclidean distance from an app's profile to its segment's centroid.
    """
    inputs = open_inputs(spark, source)
    format_names = display_formats(inputs.formats)
    requests = with_single_format(
        inputs.requests.filter("app_id IS NOT NULL AND requests > 0"), inputs.formats
    )
    apps = with_segment(
        format_profiles(requests, "requests", format_names), segments, seed
    )
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(format_names))))
    summary = apps.groupBy("segment").agg(
        F.count("*").alias("apps"),
        F.map_from_arrays(F.lit(format_names), centroid).alias("mean_profile"),
    )
    centroids = write_table(
        summary, target or new_target_location(spark, "app-segments")
    )
    squared_diffs = F.zip_with(
        "profile", F.map_values("mean_profile"), lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_lookup(apps, centroids, ["segment"]).select(
        "app_id", "requests", "segment", distance.alias("distance")
    )


def app_format_recommendations(
    spark: SparkSession, source: Source, *, size: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend up to ``size`` formats that each app does not show yet, ranked by expected payout.

    A format's rate is what peer apps earn from it per impression of their other formats. Each peer is weighted
    by the overlap between its mix of those formats and the target app's mix, and the resulting rate is applied
    to the target app's impressions. Formats with no developer payout rank next, by expected gross.
    """
    is_valid = (
        F.col("app_id").isNotNull()
        & (F.col("format") != NO_DATA)
        & (F.col("impressions") > 0)
    )
    measures = ("impressions", "gross_blended", "developer_blended")
    mix = F.map_from_entries(
        F.collect_list(F.struct("format", "impressions")).over(
            Window.partitionBy("app_id")
        )
    )
    usage = materialize(
        RevenueMart(spark, source, rules)
        .totals(["app_id", "format"], measures, is_valid)
        .withColumns(
            {
                "mix": mix,
                "app_impressions": F.sum("impressions").over(
                    Window.partitionBy("app_id")
                ),
            }
        )
    )

    def estimate(amount_col: str) -> Column:
        weight = F.col("impressions")
        return (
            F.max("app_impressions")
            * F.sum(weight * F.col(amount_col))
            / F.sum(weight * F.col("peer_impressions"))
        )

    candidates = (
        join_skewed(usage, materialize(_peer_earnings(usage)), ["format"], "inner")
        .filter(~F.map_contains_key("mix", F.col("offered")))
        .groupBy("app_id", F.col("offered").alias("format"))
        .agg(
            estimate("peer_payout").alias("expected_payout"),
            estimate("peer_gross").alias("expected_gross"),
        )
        .filter("expected_gross > 0")
    )
    top_n = top_per_group(
        candidates,
        ["app_id"],
        [F.desc("expected_payout"), F.desc("expected_gross"), "format"],
        size,
    )
    return top_n.select(
        "app_id", "place", "format", "expected_payout", "expected_gross"
    )


def _peer_earnings(usage: DataFrame) -> DataFrame:
    """Attribute apps' earnings from the ``offered`` format to each other ``format`` by its impression share.

    The overlap of two mixes is a sum over formats, so this small table avoids a pairwise comparison of apps.
    """
    share = F.col("beside") / (F.col("app_impressions") - F.col("impressions"))
    return (
        usage.withColumnRenamed("format", "offered")
        .select("*", F.explode("mix").alias("format", "beside"))
        .filter("format <> offered")
        .groupBy("format", "offered")
        .agg(
            F.sum("beside").cast("double").alias("peer_impressions"),
            or_zero(F.sum(share * F.col("developer_blended"))).alias("peer_payout"),
            or_zero(F.sum(share * F.col("gross_blended"))).alias("peer_gross"),
        )
    )
