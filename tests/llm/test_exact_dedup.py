"""Tests for exact deduplication and its Bloom filter, checked against Python and SQL reference implementations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.llm.definitions import EXACT_DUPLICATES_SQL
from adtally.llm.exact_dedup import (
    BloomFilterConfig,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from adtally.llm.queries import exact_duplicates
from tests.llm.corpus import (
    assert_matches_statement,
    carried_rows,
    documents,
    random_text,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_final_plan

LONG = random_text(random.Random(0), 200_000)
ROWS = [
    *[
        (1, "a b"),
        (2, " a\tb\n"),
        (3, "ab\x0b\x0c\r"),
        (None, "a   b"),
        (4, "A b"),
        (5, "a b"),
    ],
    *[
        (6, None),
        (7, ""),
        (8, " \n"),
        (9, "😀 x"),
        (9, "😀 x"),
        (None, "alone"),
        (9, "same id"),
    ],
    *[(10, LONG), (11, LONG + " "), (12, LONG + "x")],
    *((100 + n, "hot" if n % 3 == 0 else f"text {n}") for n in range(300)),
]


def expected_duplicate_groups() -> dict[bytes, list[tuple]]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[hashlib.sha256(b"".join((text or "").encode().split())).digest()].append(
            (doc_id, text)
        )
    return groups


@pytest.mark.parametrize(
    ("session", "bloom"),
    [
        ("spark", BloomFilterConfig()),
        ("scaled_spark", BloomFilterConfig(cells_per_row=4, max_words=3)),
    ],
)
def test_mark_duplicates_matches_brute_force_for_any_bloom_config(
    request, session, bloom
):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in expected_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(
        mark_exact_duplicates(documents(request.getfixturevalue(session), ROWS), bloom),
        expected,
    )


@pytest.mark.parametrize("bloom", [BloomFilterConfig(), BloomFilterConfig(max_words=4)])
def test_drop_duplicates_keeps_one_full_row_per_group(spark, bloom):
    actual = carried_rows(drop_exact_duplicates(documents(spark, ROWS), bloom))
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in actual],
        [rows[0] for rows in expected_duplicate_groups().values()],
    )


def test_bloom_filter_avoids_shuffle_for_most_unique_rows(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 1000, F.col("id") % 100).otherwise(F.col("id")).alias("d")
    )
    unique_df, candidates_df = BloomFilterConfig().split(df, "d")
    candidate_values = [row.d for row in candidates_df.collect()]
    assert (
        sum(value < 100 for value in candidate_values) == 1000
        and len(candidate_values) < 1400
    )
    assert "hashpartitioning" not in get_final_plan(unique_df)


def test_bloom_filter_over_broadcast_limit_still_identifies_unique_rows(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 1000, F.col("id") % 100).otherwise(F.col("id")).alias("d")
    )
    unique_df, candidates_df = BloomFilterConfig(max_words=128).split(df, "d")
    unique_values, candidate_values = (
        [row.d for row in split_df.collect()] for split_df in (unique_df, candidates_df)
    )
    assert sorted(unique_values + candidate_values) == sorted(
        row.d for row in df.collect()
    )
    assert min(unique_values) >= 1000 and len(candidate_values) < 1600


def test_matches_reference_sql_on_sample_data(spark, sample_tables):
    assert_matches_statement(
        exact_duplicates(spark, sample_tables),
        sample_tables,
        "documents",
        EXACT_DUPLICATES_SQL,
    )
