"""Tests for span similarity against a set-based Jaccard reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.compact_windows import Hashes
from adtally.llm.shared_runs import _prefix_jaccard, similar_spans

TEXTS = st.lists(st.integers(0, 25), min_size=8, max_size=30)


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(0, 7), st.integers(0, 7))
def test_prefix_jaccard_matches_set_jaccard(
    left_text, right_text, left_start, right_start
):
    left, right = (
        Hashes(np.array(text, np.uint64)) for text in (left_text, right_text)
    )
    lengths = [
        (a + 1, b + 1)
        for a in range(len(left_text) - left_start)
        for b in range(len(right_text) - right_start)
    ]
    spans = [
        (
            {*left_text[left_start : left_start + a]},
            {*right_text[right_start : right_start + b]},
        )
        for a, b in lengths
    ]
    actual = _prefix_jaccard(
        left,
        right,
        left.places_in(right),
        left_start,
        right_start,
        *np.array(lengths).T
    )
    assert actual.tolist() == [
        len(left_set & right_set) / len(left_set | right_set)
        for left_set, right_set in spans
    ]


def test_similar_spans_reuses_sorted_hashes(monkeypatch):
    left, right = (
        Hashes(np.array([*range(30), edit, *range(31, 60)], np.uint64))
        for edit in (100, 200)
    )
    positions = left.places_in(right)
    already_matched = np.zeros(60, bool)
    with monkeypatch.context() as patch:
        patch.setattr(Hashes, "__init__", None)
        patch.setattr(np, "unique", None)
        spans = list(similar_spans(left, right, positions, already_matched, 46, 0.8))
    assert spans == [(0, 60, 0, 60)]
