"""Near-duplicate detection using SimHash, with exact tiled comparison.

Two fingerprints within Hamming distance r have popcounts that differ by at most r. The same bound holds for
the summed popcount differences over disjoint segments of the 64 bits. Distinct fingerprints are therefore
tiled by popcount, tile pairs whose popcounts differ by more than r are pruned, and all remaining pairs are
compared exhaustively using XOR and bit count.

A small corpus needs only the popcount of all 64 bits. A larger one uses more segments (thirteen for 30 billion
fingerprints), so that each fingerprint is still compared with only a few hundred tiles. The segment count does
not affect which fingerprints are linked.

Texts without words have fingerprint 0 and are linked like any other. Identical rows count as duplicates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adtally.llm.rows import limit_arrow_batch_size, apply_row_decisions, row_key
from adtally.llm.text import text_bytes
from adtally.llm.tiles import pack_tiles, pair_tiles
from adtally.operators.components import connected_components
from adtally.operators.joins import join_lookup, join_skewed
from adtally.sources.workspace import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16

# Stop adding segments once a tile would be replicated to this many neighbouring cells.
_MAX_NEIGHBOURS = 500


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and comparing documents.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        radius: Maximum Hamming distance at which two fingerprints are linked.
        tile_size: Approximate number of fingerprints per tile. Affects only speed and memory.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 1024


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``key, doc_id``, the ``fingerprint`` as a long, ``component_id`` (the
    smallest id in the component, or null if it has none) and a ``kept`` flag. Exactly one row per component
    is kept: the one with that id.
    """
    fingerprint = F.arrow_udf(
        lambda texts: _fingerprints(texts, config.shingle_words), "long"
    )(text_bytes())
    rank = F.struct(
        F.isnull("doc_id").alias("no_id"),
        row_key(docs).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(
        limit_arrow_batch_size(docs).select(
            fingerprint.alias("fingerprint"), rank.alias("rank")
        )
    )
    aggregates = F.min("rank").alias("best"), F.count("*").alias("row_count")
    distinct_fingerprints = materialize(rows.groupBy("fingerprint").agg(*aggregates))

    roots = connected_components(
        link_fingerprints(distinct_fingerprints, config), "one", "other"
    ).toDF("fingerprint", "root")
    with_roots = join_lookup(distinct_fingerprints, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(with_roots)
    component_stats = members.groupBy("root").agg(
        F.min("best").alias("best"), F.sum("row_count").alias("row_count")
    )
    duplicate_groups = materialize(component_stats.filter("row_count > 1"))
    joined = join_skewed(
        members.drop("best"),
        duplicate_groups.drop("row_count"),
        ["root"],
        "inner",
        key_counts=duplicate_groups,
    )
    representatives = materialize(joined.drop("root"))

    best_rank = F.coalesce("best", "rank")
    return join_skewed(
        rows, representatives, ["fingerprint"], key_counts=representatives
    ).select(
        "rank.key",
        "rank.key.doc_id",
        "fingerprint",
        best_rank["key"]["doc_id"].alias("component_id"),
        (best_rank["row"] == F.col("rank.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    selections = F.when(F.col("kept"), F.array("kept"))
    return apply_row_decisions(
        docs, find_near_duplicates(docs, config), selections
    ).select("document.*")


def link_fingerprints(
    distinct_fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``one, other`` that transitively connect all ``fingerprint`` pairs within the Hamming radius.

    Each task reduces its matching pairs to a spanning forest, so a dense cluster never emits all its pairs.
    """
    num_segments = _choose_segment_count(distinct_fingerprints.count(), config)
    cells = distinct_fingerprints.select(
        _population_counts(num_segments).alias("cell"),
        F.col("fingerprint").alias("member"),
    )
    tiles = pack_tiles(cells, config.tile_size)

    # Keep only one of each pair of opposite offsets, so that each pair of cells is compared once.
    offsets = [
        list(offset)
        for offset in _popcount_offsets(num_segments, config.radius)
        if offset >= (0,) * num_segments
    ]
    neighbour_cells = F.transform(
        F.from_json(F.lit(str(offsets)), "array<array<int>>"),
        lambda offset: F.zip_with(
            "left_cell", offset, lambda count, delta: count + delta
        ),
    )
    pairs = pair_tiles(tiles, tiles, neighbour_cells).filter(
        "left_cell <> cell OR left_tile <= tile"
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for left, right in zip(*batch.columns):
                edges.append(
                    _close_pairs(
                        left.values.to_numpy(), right.values.to_numpy(), config.radius
                    )
                )
            yield pa.record_batch(_spanning_forest(np.hstack(edges)), ["one", "other"])

    return (
        limit_arrow_batch_size(pairs)
        .select("left_members", "members")
        .mapInArrow(compare_tiles, "one long, other long")
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    result = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(batch)
        result[row] = np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]
    return pa.array(result)


def _close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_idx, right_idx = np.divmod(np.flatnonzero(distances <= radius), len(right))
    return np.stack([left[left_idx], right[right_idx]])


def _spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Link each fingerprint in ``pairs`` to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    src, dst = endpoints.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return [nodes[is_child], nodes[root[is_child]]]


def _segment_bounds(num_segments: int) -> list[tuple[int, int]]:
    return list(pairwise(64 * i // num_segments for i in range(num_segments + 1)))


def _population_counts(num_segments: int) -> Column:
    def extract_segment(low: int, high: int) -> Column:
        return F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - (high - low)
        )

    return F.array(
        *(
            F.bit_count(extract_segment(low, high))
            for low, high in _segment_bounds(num_segments)
        )
    )


def _popcount_offsets(num_segments: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every vector of per-segment popcount deltas reachable by flipping at most ``radius`` bits."""
    if not num_segments:
        yield ()
        return
    for delta in range(-radius, radius + 1):
        for rest in _popcount_offsets(num_segments - 1, radius - abs(delta)):
            yield delta, *rest


def _choose_segment_count(num_fingerprints: int, config: SimHashConfig) -> int:
    """Return the fewest segments for which a random fingerprint's cell fits one tile, up to the neighbour limit."""
    for num_segments in range(1, 64):
        widths = (high - low for low, high in _segment_bounds(num_segments))
        expected_cell_size = num_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            expected_cell_size <= config.tile_size
            or sum(1 for _ in _popcount_offsets(num_segments + 1, config.radius))
            > 2 * _MAX_NEIGHBOURS
        ):
            return num_segments
    return 64
