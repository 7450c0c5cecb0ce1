"""Split groups of any size into tiles small enough for pairwise NumPy comparison within a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_skewed
from adtally.sources.workspace import materialize


def pack_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Bucket the distinct ``member`` values of each ``cell`` into materialized ``cell, tile, members`` rows.

    Members are hashed into tiles of about ``tile_size``, so a large cell is never collected into a single row.
    """
    counts = df.groupBy("cell").agg(F.count("*").alias("row_count"))
    oversized_cells = materialize(counts.filter(F.col("row_count") > tile_size))
    tile = F.pmod(
        F.xxhash64("member"),
        F.coalesce(F.ceil(F.col("row_count") / tile_size), F.lit(1)),
    )
    with_counts = join_skewed(df, oversized_cells, ["cell"], key_counts=oversized_cells)
    return materialize(
        with_counts.groupBy("cell", tile.alias("tile")).agg(
            F.collect_set("member").alias("members")
        )
    )


def pair_tiles(left: DataFrame, right: DataFrame, candidate_cells: Column) -> DataFrame:
    """Join each left tile to every right tile whose cell is in the ``candidate_cells`` array.

    Left columns are prefixed with ``left_``, and ``candidate_cells`` must use the prefixed names. Pairs are
    built from tile keys before members are joined, so a skewed cell's pairs are partitioned by tile instead
    of landing in one task.
    """
    left = left.select(*(F.col(name).alias(f"left_{name}") for name in left.columns))
    candidates = left.select(
        "left_cell", "left_tile", F.explode(candidate_cells).alias("cell")
    )
    pairs = candidates.join(right.select("cell", "tile"), "cell")
    return pairs.join(left, ["left_cell", "left_tile"]).join(right, ["cell", "tile"])
