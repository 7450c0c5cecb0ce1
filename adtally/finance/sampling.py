"""Audit sampling of invoiced delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import deterministic_sum
from adtally.marts.revenue import payment_allocation
from adtally.operators.joins import join_lookup
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source
from adtally.sources.workspace import materialize

_BUCKETS = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


def revenue_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    size: int = 1000,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample approximately ``size`` invoiced rows with probability proportional to their gross.

    The sum of ``weighted_gross`` estimates the population total.
    """
    allocation_df = payment_allocation(spark, source, rules=rules).select(
        "id", "date", "flight_id", "format", "gross_actual"
    )
    return sample_by_gross(allocation_df, size, seed)


def sample_by_gross(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample rows with a positive ``gross_actual``, adding ``probability`` and ``weighted_gross``.

    Sampling hashes each row's values, so it is deterministic regardless of row order, partitioning or retries.
    Duplicate rows share a hash and are sampled as a group: n duplicates yield n * probability rows on average,
    and at most n.

    To count duplicates without grouping every row, a first pass sums the gross into a fixed number of hash
    buckets. A bucket's total is an upper bound for any duplicate group in it, so nearly all rows can be
    filtered out before grouping.
    """
    population_df = df.filter("gross_actual > 0").withColumn(
        "bucket", F.pmod(F.xxhash64(*df.columns), _BUCKETS)
    )
    buckets_df = materialize(
        population_df.groupBy("bucket").agg(
            deterministic_sum("gross_actual").alias("gross")
        )
    )
    total_gross = float(buckets_df.agg(F.sum("gross")).first()[0] or 1)
    bounds_df = buckets_df.select(
        "bucket",
        (
            size * F.col("gross").cast("double") / total_gross + _ROUNDING_TOLERANCE
        ).alias("bound"),
    )

    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2**53
    candidates_df = join_lookup(population_df, bounds_df, ["bucket"], "inner").filter(
        uniform < F.col("bound")
    )
    expected_count = F.col("copies") * F.col("probability")
    sample_count = F.floor(expected_count).cast("int") + (
        uniform < expected_count % 1
    ).cast("int")
    return (
        candidates_df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "probability",
            F.least(F.lit(1.0), size * F.col("gross_actual") / total_gross),
        )
        .withColumn(
            "weighted_gross",
            F.explode(
                F.array_repeat(
                    F.col("gross_actual") / F.col("probability"), sample_count
                )
            ),
        )
        .drop("copies")
    )
