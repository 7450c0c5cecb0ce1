"""Join helpers that select a join strategy based on the size of the smaller side."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.sizes import (
    fits_when_decoded,
    is_auto_broadcastable,
    planned_bytes,
    row_bytes,
)
from adtally.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.adtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

# Maximum in-memory size of a broadcast table, as a multiple of the on-disk threshold.
DECODED_PER_FILE_BYTE = 4

ROWS_PER_SLICE_SETTING = "spark.adtally.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 1_000_000

# Salt only the most frequent keys to bound the size of the hot-key broadcast. Any other key holds less
# than 1/10,000 of the rows, and is joined unsalted or split by adaptive query execution (AQE).
MAX_SALTED_KEYS = 10_000


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold, in on-disk bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, both on disk and decoded in memory.

    Spark's size estimates ignore rows removed by filters and aggregations, so a table derived from large files
    does not fit until it has been materialized; see ``materialise_unless_small``.
    """
    threshold = broadcast_limit(df)
    return planned_bytes(df) <= threshold and fits_when_decoded(
        df, threshold * DECODED_PER_FILE_BYTE
    )


def materialise_unless_small(df: DataFrame) -> DataFrame:
    """Return ``df`` if it is small enough to broadcast, otherwise materialize it so its actual size can be checked."""
    return df if fits_broadcast(df) else materialize(df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on columns of the same name, keeping the left side's keys. Set ``match_nulls`` for a null-safe join."""
    if not match_nulls:
        return left.join(right, list(on), how)
    right_aliases = {key: unique_column_name(left, f"_other_{key}") for key in on}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits. Otherwise use a shuffle join, leaving skewed partitions to AQE."""
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif is_auto_broadcastable(lookup):
        lookup = lookup.hint("merge")
    return join_on(rows, lookup, on, how, match_nulls=match_nulls)


def join_skewed(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with potentially skewed keys to a ``side`` table that grows with the data.

    ``side`` is broadcast if it fits. Otherwise each hot key is salted into buckets of bounded size and its ``side``
    rows are replicated per bucket, so no task processes an entire hot key. ``how`` must be an inner or left join.

    Args:
        key_counts: Precomputed ``row_count`` per key, if available; avoids counting ``rows``.
    """
    if fits_broadcast(side):
        return join_on(rows, F.broadcast(side), on, how, match_nulls=match_nulls)
    return join_salted(
        rows, side, on, how, match_nulls=match_nulls, key_counts=key_counts
    )


def join_busiest_in_place(
    rows: DataFrame, side: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Left-join to a ``side`` too large to broadcast in full, when ``rows`` is cheaper to scan twice than to shuffle.

    The hottest keys are broadcast, up to the size limit, and only the rows of the remaining keys are shuffled.
    Rows are clustered by key within each partition to improve shuffle and file compression.
    ``side`` must have a ``row_count`` column: the key's count in ``rows``, constant per key. The column is dropped.
    """
    lookup = materialize(side)
    max_bytes = broadcast_limit(side) * DECODED_PER_FILE_BYTE
    # Log-scale buckets, eight per doubling, limit the histogram to a few hundred rows.
    bucket = F.floor(8 * F.log2(F.greatest("row_count", F.lit(1))))
    histogram = sorted(
        lookup.groupBy(bucket)
        .agg(F.sum(row_bytes(lookup.drop("row_count"))))
        .collect(),
        reverse=True,
    )
    num_hot_buckets = sum(
        total <= max_bytes for total in accumulate(size for _, size in histogram)
    )
    if not num_hot_buckets:
        return join_salted(
            rows,
            lookup.drop("row_count"),
            on,
            match_nulls=match_nulls,
            key_counts=lookup,
        )

    is_hot = bucket >= histogram[num_hot_buckets - 1][0]
    hot_lookup = lookup.filter(is_hot).drop("row_count")
    cold_lookup = lookup.filter(~is_hot).drop("row_count")
    hot_rows, cold_rows = (
        _cluster_by_key(
            join_on(
                rows,
                F.broadcast(hot_lookup.select(*on)),
                on,
                how,
                match_nulls=match_nulls,
            ),
            on,
        )
        for how in ("left_semi", "left_anti")
    )
    hot_joined = join_on(
        hot_rows, F.broadcast(hot_lookup), on, "inner", match_nulls=match_nulls
    )
    return hot_joined.unionByName(
        join_lookup(cold_rows, cold_lookup.hint("merge"), on, match_nulls=match_nulls)
    )


def join_salted(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run the salted shuffle join of ``join_skewed``, for a ``side`` that is always large relative to ``rows``."""
    counts = (
        rows.withColumn("row_count", F.lit(1)) if key_counts is None else key_counts
    )
    salt = unique_column_name(rows, "_salt")
    n_salts_col = unique_column_name(rows, "_slices")
    hot_keys = F.broadcast(
        _hot_keys(counts, on).withColumnRenamed("_slices", n_salts_col)
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    # Salting by input partition ID is deterministic across task retries and also spreads identical rows.
    left = join_on(rows, hot_keys, on, match_nulls=True).withColumn(
        salt, F.spark_partition_id() % n_salts
    )
    right = join_on(side, hot_keys, on, match_nulls=True).withColumn(
        salt, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_on(
        left.drop(n_salts_col),
        right.drop(n_salts_col),
        [*on, salt],
        how,
        match_nulls=match_nulls,
    ).drop(salt)


def _cluster_by_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Cluster ``rows`` by key within each partition. Sorting by the key hash is much faster than by the key columns."""
    barrier_col = unique_column_name(rows, "_once")
    # Spark's optimiser eliminates a sort that feeds a join unless there is a generator between them.
    return (
        rows.sortWithinPartitions(F.hash(*on))
        .withColumn(barrier_col, F.explode(F.array(F.lit(0))))
        .drop(barrier_col)
    )


def _hot_keys(counts: DataFrame, on: Sequence[str]) -> DataFrame:
    rows_per_slice = int(
        counts.sparkSession.conf.get(
            ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
        )
    )
    return (
        counts.groupBy(*on)
        .agg(F.ceil(F.sum("row_count") / rows_per_slice).cast("int").alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *on)
        .limit(MAX_SALTED_KEYS)
    )
