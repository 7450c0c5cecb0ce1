"""Tests for the candidate pairs produced by the final join of the passage search."""

import random

from adtally.llm.passages import _PREFIX_SCHEMA, _prefix_pairs
from tests.support.compare import assert_same_rows


def test_sections_sharing_shingles_are_paired_exactly_once(scaled_spark):
    rng, rows = random.Random(14), []
    for n in range(160):
        shingles = rng.sample(range(-8, 8), rng.randrange(8))
        rows.append((n // 4, n % 2, n % 4 < 2, shingles, [3] * len(shingles)))
    expected = [
        (doc_id, section, source_id, source_section)
        for doc_id, section, is_probe, shingles, _ in rows
        for source_id, source_section, source_is_probe, source_shingles, _ in rows
        if is_probe
        and not source_is_probe
        and source_id < doc_id
        and set(shingles) & set(source_shingles)
    ]
    pairs = _prefix_pairs(scaled_spark.createDataFrame(rows, _PREFIX_SCHEMA))
    assert len(expected) > 1000
    assert_same_rows(
        [(row.doc_id, row.section, *row.source) for row in pairs.collect()], expected
    )
