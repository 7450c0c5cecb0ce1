"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from adtally.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from adtally.llm.tiles import pack_tiles
from tests.llm.corpus import carried_rows, documents, random_text
from tests.support.brute_force import component_roots
from tests.support.compare import assert_same_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_cluster_roots(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return component_roots([*edges, *zip(fingerprints, fingerprints)])


@pytest.fixture(scope="module")
def corpus():
    """Return the input rows and the expected (doc_id, fingerprint, minimum doc_id in cluster) for each."""
    rng = random.Random(2)
    originals = [random_text(rng, 600) for _ in range(8)]
    texts = [
        f"{text} {random_text(rng, extra)}"
        for text in originals
        for extra in (0, 1, 1, 2, 3, 5, 300)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one two",
        "É x",
        "é x",
        "a b c d",
        random_text(rng, 70_000),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (None, "no id"),
        (None, "no id"),
        (None, "other"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_cluster_roots(list(set(fingerprints)), 2)
    assert len(set(roots.values())) < len(roots)

    def get_component_id(value):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if roots[other] == roots[value]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return rows, [
        (doc_id, value, get_component_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_fingerprints_and_clusters_match_brute_force(spark, corpus):
    rows, expected = corpus
    result = find_near_duplicates(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "fingerprint", "component_id"), expected)


def test_keeps_one_complete_row_per_cluster(scaled_spark, corpus):
    rows, expected = corpus
    deduplicated = carried_rows(drop_near_duplicates(documents(scaled_spark, rows)))
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated], representatives
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(),
        SimHashConfig(tile_size=8),
        SimHashConfig(radius=4, tile_size=30),
    ],
)
def test_clusters_match_brute_force_regardless_of_tile_size(spark, method):
    rng = random.Random(4)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints |= {value ^ 1 << a ^ 1 << b for a, b in combinations(range(24), 2)}
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    edges = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), method
    ).collect()
    assert component_roots(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == brute_force_cluster_roots(fingerprints, method.radius)


def test_splits_skewed_cell_into_bounded_tiles(scaled_spark):
    df = scaled_spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id % 200) AS cell", "id AS member"
    )
    tiles = pack_tiles(df, 50).collect()
    assert sorted(member for tile in tiles for member in tile.members) == list(
        range(3000)
    )
    assert max(len(tile.members) for tile in tiles) < 100
