"""Tests for source mixing, using a sequential weighted fair queue as the reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import carried_rows, documents


def make_corpus():
    rng = random.Random(5)
    sources = ["B"] * 150 + ["a"] * 3 + ["é"] * 60 + ["😀"] * 60 + [None] * 60
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    return rows + [
        (None, "x\ty\nz", "B"),
        (900, None, "B"),
        (901, " ", "￮"),
        rows[0],
        (902, "w " * 3000, "B"),
    ]


ROWS = make_corpus()


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS)).collect()


def test_targets_follow_weights_and_redistribute_capped_source_shortfall(plan):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    # In code point order, sources B, a, U+00E9, U+FFEE, U+1F600 and null get weights 1, 2, 3, 1, 2, 3.
    # Two of them are capped by the epoch limit.
    words_per_weight = (sizes.total() - 3 * sizes["a"]) / 9
    targets = {
        "B": words_per_weight,
        "a": 3 * sizes["a"],
        "é": 3 * words_per_weight,
        "￮": 0,
        "😀": 2 * words_per_weight,
        None: 3 * words_per_weight,
    }
    assert len(plan) == len(ROWS)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)


def test_mix_matches_weighted_fair_queue_prefix(plan):
    entries, cumulative_words = [], Counter()
    for epoch in range(3):
        for row in sorted((row for row in plan if row.size), key=lambda row: row.turn):
            cumulative_words[row.source] += row.size
            sort_key = (
                cumulative_words[row.source] / row.target,
                row.source is not None,
                row.source,
                row.turn,
                epoch,
            )
            entries.append((sort_key, row))
    remaining_budget = sum(row.size for row in plan)
    expected = {}
    for position, (_, row) in enumerate(sorted(entries), 1):
        if (remaining_budget := remaining_budget - row.size) < 0:
            break
        expected.setdefault((row.source, row.turn), []).append(position)
    assert {
        (row.source, row.turn): row.positions for row in plan if row.copies
    } == expected


def test_each_source_is_close_to_target_within_three_epochs(plan):
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in plan)
    max_doc_size = max(row.size for row in plan)
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        shortfall = rows[0].target - sum(row.taken for row in rows)
        assert -max_doc_size <= shortfall <= max(row.size for row in rows)


def test_mix_preserves_rows_and_planned_order_regardless_of_partitioning(
    scaled_spark, plan
):
    mixed = carried_rows(
        mix_documents(documents(scaled_spark, ROWS[::-1], partitions=5))
    )
    id_by_position = {
        position: row.doc_id for row in plan for position in row.positions
    }
    assert [row["doc_id"] for row in mixed] == [
        id_by_position[position] for position in sorted(id_by_position)
    ]


def test_keeps_rows_differing_only_in_numeric_or_map_columns(spark):
    number = (F.col("id") % 2).alias("number")
    tag = F.create_map(F.lit("tag"), F.col("id") % 3).alias("tags")
    docs = spark.range(12).select(
        F.lit(1).alias("doc_id"), F.lit("w").alias("text"), number, tag
    )
    mixed = mix_documents(
        docs.withColumn("source", F.lit("a")), MixConfig(max_epochs=1)
    ).collect()
    assert Counter((row.number, row.tags["tag"]) for row in mixed) == Counter(
        (n % 2, n % 3) for n in range(12)
    )


def test_applies_per_source_weights_and_reduced_budget(spark):
    rows = [(n, "one two", "abc"[n % 3]) for n in range(120)]
    words_by_source = Counter()
    for row in plan_mix(
        documents(spark, rows),
        MixConfig({"a": 1, "b": 4}, budget_share=0.5, max_epochs=1),
    ).collect():
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == {"a": 40, "b": 80, "c": 0}


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=(1, -1))
