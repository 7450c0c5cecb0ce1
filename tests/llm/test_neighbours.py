"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from adtally.llm.kmeans_tree import KMeansTree
from adtally.llm.neighbours import VectorIndex

SCHEMA = "vec_id long, embedding array<float>"


def test_best_bins_yields_each_leaf_once_and_usually_starts_at_assigned_leaf():
    points = np.random.default_rng(0).normal(size=(2000, 4))
    tree = KMeansTree.fit(points, branching=4, leaf_points=20)
    leaves = tree.leaves_of(points)
    assert sorted(tree.best_bins(points[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert (
        np.mean(
            [next(tree.best_bins(point)) == leaf for point, leaf in zip(points, leaves)]
        )
        > 0.8
    )


def test_calibrated_search_reaches_target_recall_with_few_leaf_visits(scaled_spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 12)) / 2
    )
    points = points.astype(np.float32).astype(np.float64)
    vectors = scaled_spark.createDataFrame(enumerate(points.tolist()), SCHEMA)
    index = VectorIndex.build(vectors, sample_rows=1000)
    hits = index.search(vectors.filter("vec_id % 10 = 0"), sample_queries=100).collect()

    actual = defaultdict(list)
    for hit in sorted(hits):
        assert hit.score == pytest.approx(
            math.dist(points[hit.query_id], points[hit.vec_id]), rel=1e-14
        )
        actual[hit.query_id].append(hit.vec_id)
    expected = {
        query: np.argsort(np.square(points - points[query]).sum(axis=1))[1:11]
        for query in range(0, 3000, 10)
    }
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual[query])
                for query, expected_ids in expected.items()
            ]
        )
        >= 0.93
    )
    assert {len(actual[query]) for query in expected} == {10}
    assert (
        hits[0].leaf_visits < sum(not children for children in index.tree.children) / 4
    )


def test_returns_k_neighbours_for_queries_in_small_leaves(spark):
    points = np.random.default_rng(2).normal(size=(200, 3))
    vectors = spark.createDataFrame(enumerate(points.tolist()), SCHEMA)
    hits = VectorIndex.build(vectors).search(vectors, k=25, recall=0.01)
    assert hits.count() == 200 * 25


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid = [
        (1, [1, 0]),
        (2, [1, 0]),
        (2, [1, 0]),
        (3, [1, 3]),
        (4, [1, -3]),
        (5, [5, 3]),
        (6, [1, 0]),
    ]
    invalid = [
        (7, None),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [math.nan, 1]),
        (11, [-math.inf, 1]),
        (12, []),
        (13, [1]),
    ]
    rows = [
        (n, v and [x if x is None else float(x) for x in v])
        for n, v in [*valid, *invalid, (None, [1, 0])]
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS cell", "0 AS member", "0 AS score"
    )
    hits = (
        VectorIndex.build(vectors)
        .search(vectors.filter("vec_id = 2 OR vec_id > 6"))
        .collect()
    )
    expected = [
        (2, 1, 1, 0.0),
        (2, 2, 6, 0.0),
        (2, 3, 3, 3.0),
        (2, 4, 4, 3.0),
        (2, 5, 5, 5.0),
    ]
    assert sorted(hit[:4] for hit in hits) == expected


def test_breaks_ties_by_id_among_many_identical_vectors(spark):
    vectors = spark.range(4000).selectExpr(
        "id AS vec_id", "array(0.1F, if(id < 3000, 0.7F, float(id))) AS embedding"
    )
    hits = (
        VectorIndex.build(vectors)
        .search(vectors.filter("vec_id IN (1, 2500)"), k=3)
        .collect()
    )
    assert [hit.vec_id for hit in sorted(hits)] == [0, 2, 3, 0, 1, 2]
