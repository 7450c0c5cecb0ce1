"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and then every vector is assigned to a leaf. Queries probe leaves in
best-bin-first order. The probe count is calibrated: brute force gives the true neighbours for a sample of the
queries, and the count is increased until it reaches the target recall. Queries and vectors are joined in tiles
to avoid skew, so a leaf with many vectors or many queries is spread over several tasks.

Vectors are rows of ``vec_id`` and ``embedding``. The following are excluded from both queries and candidates:
rows with a null id, and vectors that are null, all zero, contain a null or non-finite component, or differ from
the most common dimension. Duplicate rows count once. If a query id has several vectors, the lexicographically
smallest is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.kmeans_tree import KMeansTree
from adtally.llm.rows import bounded_sample, limit_arrow_batch_size
from adtally.llm.tiles import pack_tiles, pair_tiles
from adtally.operators.ranking import top_per_group
from adtally.sources.workspace import materialize

_TILE_SIZE = 1024
_PAIRS_PER_BATCH = 4096
_MIN_LEAF_POINTS = 8
_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid vectors packed into tiles by leaf, and the vector count of each leaf."""

    tree: KMeansTree
    tiles: DataFrame
    leaf_sizes: dict[int, int]

    @staticmethod
    def build(
        vectors: DataFrame, branching_factor: int = 16, sample_rows: int = 50_000
    ) -> VectorIndex:
        """Index all valid vectors. The tree is fitted on at most ``sample_rows`` rows and has about sqrt(n) leaves."""
        valid_vectors = _filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
        dim, row_count = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        valid_vectors = valid_vectors.filter(F.size("embedding") == dim)

        sample = bounded_sample(
            valid_vectors.select("embedding"), sample_rows, row_count
        ).toArrow()["embedding"]
        leaf_points = max(
            _MIN_LEAF_POINTS, math.ceil(len(sample) / math.sqrt(row_count or 1))
        )
        tree = KMeansTree.fit(
            _to_matrix(sample.combine_chunks()), branching_factor, leaf_points
        )

        leaf = F.arrow_udf(
            lambda batch: pa.array(tree.leaves_of(_to_matrix(batch))), "int"
        )("embedding")
        assignments = materialize(
            valid_vectors.select(
                leaf.alias("cell"), F.struct("vec_id", "embedding").alias("member")
            )
        )
        tiles = pack_tiles(assignments, _TILE_SIZE)
        return VectorIndex(
            tree,
            tiles,
            dict(tiles.groupBy("cell").agg(F.sum(F.size("members.vec_id"))).collect()),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_queries: int = 500,
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours (all, if fewer exist), excluding its own id.

        Returns ``query_id``, a 1-based ``rank`` with ties broken by the smaller id, ``vec_id`` and the exact
        distance as ``score``. ``leaf_visits`` is the calibrated probe count. ``measured_recall`` is its recall
        against brute force on at most ``sample_queries`` queries, and is at least ``recall``.
        """
        tree, leaf_sizes = self.tree, self.leaf_sizes
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == tree.centres.shape[1]
        )
        unique_queries = materialize(
            valid_queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )
        num_probes, measured_recall = self._calibrate(
            bounded_sample(unique_queries, sample_queries), k, recall
        )

        def route_queries(batch: pa.Array) -> pa.Array:
            probe_leaves = [
                list(
                    _select_probe_leaves(
                        tree.best_bins(query), leaf_sizes, num_probes, k
                    )
                )
                for query in _to_matrix(batch)
            ]
            return pa.array(probe_leaves, pa.list_(pa.int32()))

        def search_tile_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(*batch.columns)
                yield from _merge_top_k(
                    (
                        _search_tile(left.values, right.values, leaf.as_py(), k)
                        for left, right, leaf in pairs
                    ),
                    k,
                )

        routed_queries = materialize(
            unique_queries.withColumn(
                "leaves", F.arrow_udf(route_queries, "array<int>")("embedding")
            )
        )
        probes = routed_queries.select(
            F.explode("leaves").alias("cell"),
            F.struct("vec_id", "embedding").alias("member"),
        )
        tile_pairs = pair_tiles(
            pack_tiles(probes, _TILE_SIZE), self.tiles, F.array("left_cell")
        )
        return _top_k_per_query(
            tile_pairs.select("left_members", "members", "cell").mapInArrow(
                search_tile_pairs, _HITS_SCHEMA
            ),
            k,
        ).select(
            "query_id",
            F.col("place").alias("rank"),
            "vec_id",
            "score",
            F.lit(num_probes).alias("leaf_visits"),
            F.lit(measured_recall).alias("measured_recall"),
        )

    def _calibrate(self, sample: DataFrame, k: int, recall: float) -> tuple[int, float]:
        """Increase the probe count in 10% steps until the sample reaches ``recall``; return the count and its recall."""
        table = sample.toArrow()
        if not table.num_rows:
            return 1, 1.0
        queries = table.to_struct_array().combine_chunks()

        def brute_force_search(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = []
            for batch in batches:
                for members, leaf in zip(*batch.columns):
                    top_hits = _merge_top_k(
                        [
                            *top_hits,
                            _search_tile(queries, members.values, leaf.as_py(), k),
                        ],
                        k,
                    )
            yield from top_hits

        ground_truth = _top_k_per_query(
            self.tiles.select("members", "cell").mapInArrow(
                brute_force_search, _HITS_SCHEMA
            ),
            k,
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        required_probes = []
        for query_id, query in zip(
            queries.field("vec_id").to_pylist(), _to_matrix(queries.field("embedding"))
        ):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(query), 1)
            }
            required_probes += [
                leaf_ranks[leaf] for leaf in true_leaves.get(query_id, ())
            ]

        num_probes = 1
        required_probes = np.array(required_probes or [1])
        while (measured_recall := float(np.mean(required_probes <= num_probes))) < min(
            recall, 1.0
        ):
            num_probes = math.ceil(num_probes * 1.1)
        return num_probes, measured_recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        limit_arrow_batch_size(vectors)
        .select(F.col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
    )


def _select_probe_leaves(
    leaves: Iterable[int], leaf_sizes: dict[int, int], num_probes: int, k: int
) -> Iterator[int]:
    """Yield the first ``num_probes`` leaves, then more until they contain ``k`` vectors besides the query itself."""
    vector_count = 0
    for rank, leaf in enumerate(leaves, 1):
        yield leaf
        vector_count += leaf_sizes.get(leaf, 0)
        if rank >= num_probes and vector_count > k:
            return


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query_id"], ["score", "vec_id"], k)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _search_tile(
    queries: pa.StructArray, members: pa.StructArray, leaf: int, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbours within a tile.

    Candidates are selected with a matrix product, allowing for its rounding error. Their distances are then
    recomputed from element-wise differences, so that identical vectors tie exactly.
    """
    query_ids = queries.field("vec_id").to_numpy()
    member_ids = members.field("vec_id").to_numpy()
    query_matrix = _to_matrix(queries.field("embedding"))
    member_matrix = _to_matrix(members.field("embedding"))
    sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
        member_matrix
    ).sum(axis=1)
    not_self = query_ids[:, None] != member_ids
    approx_sq_dists = np.where(
        not_self, sq_norm_sums - 2 * (query_matrix @ member_matrix.T), np.inf
    )
    tolerance = 1e-11 * sq_norm_sums
    kth = min(k, len(member_ids)) - 1
    cutoff = np.partition(approx_sq_dists + tolerance, kth, axis=1)[:, kth, None]
    query_idx, member_idx = np.nonzero(
        not_self & (approx_sq_dists - tolerance <= cutoff)
    )

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        block = slice(start, start + _PAIRS_PER_BATCH)
        scores[block] = np.sqrt(
            np.square(
                query_matrix[query_idx[block]] - member_matrix[member_idx[block]]
            ).sum(axis=1)
        )
    leaves = np.full(len(query_idx), leaf, np.int32)
    hits = pa.record_batch(
        [query_ids[query_idx], member_ids[member_idx], scores, leaves],
        ["query_id", "vec_id", "score", "leaf"],
    )
    return _trim_to_top_k(hits, k)


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    """Merge hits into a single batch of the top ``k`` per query. Return an empty list if there are no batches."""
    batches = list(batches)
    return [_trim_to_top_k(pa.concat_batches(batches), k)] if batches else []


def _trim_to_top_k(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    sorted_hits = hits.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_ids = sorted_hits["query_id"].to_numpy()
    return sorted_hits.filter(
        pa.array(np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k)
    )
