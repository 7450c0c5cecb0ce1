"""Exact similarity join for strings within an edit distance of two, without an all-pairs comparison.

Each string is split into three segments per allowed edit. An edit affects one segment, so the other two thirds
appear unchanged in any matching string, shifted by insertions and deletions. Those segments form a bucket key,
and only strings in the same bucket are compared. When a bucket is large on both sides (e.g. due to a long common
prefix), the omitted segments are split recursively until the bucket is small or its strings are nearly identical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_lookup, union_all
from adtally.sources.workspace import materialize

MAX_EDITS = 2


def closest_pairs(
    probes: DataFrame, candidates: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return each probe's minimum-distance ``close_pairs``. Only unmatched probes are retried at the next distance."""
    key = [*within, "probe"]
    identity_pairs = candidates.withColumns(
        {"probe": F.col("candidate"), "distance": F.lit(0)}
    )
    matches = [join_lookup(identity_pairs, probes, key, "inner")]
    for edits in range(1, MAX_EDITS + 1):
        probes = materialize(
            join_lookup(probes, matches[-1].select(*key), key, "left_anti")
        )
        if probes.isEmpty():
            break
        matches.append(
            materialize(close_pairs(probes, candidates, within, edits=edits))
        )
    return union_all(matches)


def close_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    within: Sequence[str],
    bucket_size: int = 64,
    edits: int = MAX_EDITS,
) -> DataFrame:
    """Join each ``probe`` to every ``candidate`` with the same ``within`` values and a ``distance`` up to ``edits``.

    Distance is the Levenshtein distance in code points over the whole string; ``edits`` must be 1 or 2.
    Other columns from both sides are preserved. A bucket is subdivided if it would need more than
    ``bucket_size`` comparisons per string, which does not affect the result.
    """
    # Bucket rows carry a hash instead of the full string. The final distance check resolves hash collisions.
    probes = probes.withColumn("_probe", F.xxhash64(*within, "probe"))
    candidates = candidates.withColumn("_candidate", F.xxhash64(*within, "candidate"))
    bucket = F.xxhash64(F.lit(0), *within).alias("_bucket")
    # Each probe explodes into up to 195 rows, so even small inputs are worth repartitioning across all tasks.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = probes.select("_probe", bucket, F.col("probe").alias("_rest")).repartition(
        num_partitions, "_probe"
    )
    right = candidates.select("_candidate", bucket, F.col("candidate").alias("_rest"))
    pairs = []
    while True:
        left = materialize(_deletion_variants(left, edits, slack=edits).distinct())
        right = materialize(
            join_lookup(
                _deletion_variants(right, edits, slack=0),
                left.select("_bucket"),
                ["_bucket"],
                "left_semi",
            )
        )
        oversized = materialize(
            _find_oversized_buckets(
                left, right.filter(F.length("_rest") > edits), bucket_size
            )
        )
        joinable = join_lookup(right.drop("_rest"), oversized, ["_bucket"], "left_anti")
        pairs.append(
            join_lookup(left, joinable, ["_bucket"], "inner").select(
                "_probe", "_candidate"
            )
        )
        if oversized.isEmpty():
            break
        left, right = (
            join_lookup(side, oversized, ["_bucket"], "left_semi")
            for side in (left, right)
        )
    with_probes = join_lookup(union_all(pairs).distinct(), probes, ["_probe"], "inner")
    string_pairs = join_lookup(
        with_probes, candidates, ["_candidate", *within], "inner"
    ).drop("_probe", "_candidate")
    return string_pairs.withColumn(
        "distance", F.levenshtein("probe", "candidate", edits)
    ).filter("distance >= 0")


def _find_oversized_buckets(
    left: DataFrame, right: DataFrame, bucket_size: int
) -> DataFrame:
    probe_count = F.count("_probe")
    candidate_count = F.count("_candidate")
    is_oversized = (
        probe_count * candidate_count > bucket_size * (probe_count + candidate_count)
    ).alias("too_many")
    return (
        union_all([left, right])
        .groupBy("_bucket")
        .agg(is_oversized)
        .filter("too_many")
        .select("_bucket")
    )


def _deletion_variants(df: DataFrame, edits: int, slack: int) -> DataFrame:
    """Generate one row per way of deleting ``edits`` segments from ``_rest``.

    The deleted segments may have grown or shrunk by up to ``slack`` characters in total.
    """
    num_segments = 3 * edits
    i, j, i_growth, j_growth = (
        F.col(name) for name in ("_i", "_j", "_i_growth", "_j_growth")
    )
    # With a single edit, the second deleted segment is an empty one past the end of the string.
    j_indices = (
        F.sequence(i + 1, F.lit(num_segments - 1))
        if edits > 1
        else F.array(F.lit(num_segments))
    )
    remaining_slack = slack - F.abs(i_growth) if edits > 1 else F.lit(0)
    variants = (
        df.withColumn(
            "_i", F.explode(F.sequence(F.lit(0), F.lit(num_segments - edits)))
        )
        .withColumn("_j", F.explode(j_indices))
        .withColumn("_i_growth", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
        .withColumn(
            "_j_growth", F.explode(F.sequence(-remaining_slack, remaining_slack))
        )
    )
    length = F.length("_rest")
    unedited_length = length - i_growth - j_growth

    def segment_start(index: Column) -> Column:
        return (index * unedited_length / num_segments).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substring("_rest", start + 1, end - start)

    i_start = segment_start(i)
    i_end = segment_start(i + 1) + i_growth
    j_start = segment_start(j) + i_growth
    j_end = segment_start(j + 1) + i_growth + j_growth
    retained_parts = (
        substring(F.lit(0), i_start),
        substring(i_end, j_start),
        substring(j_end, length),
    )
    return (
        variants.filter(
            (unedited_length >= 0) & (i_end >= i_start) & (j_end >= j_start)
        )
        .withColumns(
            {
                "_bucket": F.xxhash64(
                    "_bucket", unedited_length, i, j, *retained_parts
                ),
                "_rest": F.concat(substring(i_start, i_end), substring(j_start, j_end)),
            }
        )
        .select(*df.columns)
    )
