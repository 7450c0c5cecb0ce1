"""Ranks and running totals within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import or_zero
from adtally.operators.joins import join_lookup
from adtally.sources.workspace import materialize


def with_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    summing: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group as ``position`` and the group size as ``group_rows``.

    Each column in ``summing`` also gets an inclusive running sum ``running_<name>`` and a group total ``total_<name>``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, numbered
    within each partition and offset by the totals of the preceding partitions. Materializing the partitions
    fixes the sampled range boundaries, keeping them consistent across both steps and any retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    key = [*group_by, "_slice"]
    sum_specs = [("position", "group_rows", F.lit(1))]
    sum_specs += [(f"running_{name}", f"total_{name}", F.col(name)) for name in summing]

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partitioned.groupBy(*key).agg(
        *(
            or_zero(F.sum(F.sum(value)).over(preceding_window)).alias(running)
            for running, _, value in sum_specs
        ),
        *(
            F.sum(F.sum(value)).over(full_window).alias(total)
            for _, total, value in sum_specs
        ),
    )

    local_window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_lookup(partitioned, offsets, key, "inner", match_nulls=True)
        .withColumns(
            {
                running: F.col(running) + F.sum(value).over(local_window)
                for running, _, value in sum_specs
            }
        )
        .drop("_slice")
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked as ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
