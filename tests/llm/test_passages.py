"""Tests for repeated passage detection against a brute-force search over all windows."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.compact_windows import (
    Hashes,
    compact_windows,
    distinguishing_shingles,
    rarest_shingles,
    find_similar_windows,
)
from adtally.llm.passages import (
    PassageSearchConfig,
    _compute_signatures,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import carried_rows, documents, random_text
from tests.support.compare import assert_same_rows


def verbatim_word_positions(rows, length):
    """Return (doc_id, position) for each word in a window that also occurs in a document with a lower id."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, text in sorted(rows):
        words = text.lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, position) for position in range(start, start + length)
                )
    return repeated


def similar_word_positions(words, source, anchor_len):
    """Return positions in all similar spans of 50+ words whose first and last ``anchor_len`` words match exactly."""
    shingles, source_shingles = (
        list(zip(*(text[n:] for n in range(5)))) for text in (words, source)
    )
    offset_pairs = product(
        range(len(words) - anchor_len + 1), range(len(source) - anchor_len + 1)
    )
    anchors = [
        (i, j)
        for i, j in offset_pairs
        if words[i : i + anchor_len] == source[j : j + anchor_len]
    ]
    positions = set()
    for (first, source_first), (last, source_last) in combinations(anchors, 2):
        if min(last - first, source_last - source_first) + anchor_len >= 50:
            left = set(shingles[first : last + anchor_len - 4])
            right = set(source_shingles[source_first : source_last + anchor_len - 4])
            if len(left & right) / len(left | right) >= 0.8:
                positions.update(range(first, last + anchor_len))
    return positions


def passage_word_positions(passages):
    return {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=40), min_size=1, max_size=4
    ),
    st.integers(1, 4),
)
def test_each_sliding_window_maps_to_compact_window_of_its_min_hash(texts, width):
    hashes = np.array([value << 40 for text in texts for value in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    window_starts, centres = compact_windows(hashes, bounds[:-1], bounds[1:], width)
    for left, right in zip(bounds, bounds[1:]):
        for start in range(left, right - width + 1):
            centre = centres[np.searchsorted(window_starts, start, "right") - 1]
            assert (
                start <= centre < start + width
                and hashes[centre] == hashes[start : start + width].min()
            )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=12, max_size=12),
    st.dictionaries(st.integers(0, 11), st.integers(0, 30), max_size=3),
    st.lists(st.integers(0, 30), min_size=1, max_size=20),
)
def test_similar_windows_select_common_shingle_absent_from_source(
    original, edits, source
):
    def select_shingles(window):
        hashes = np.array(window, np.uint64)
        not_in_source = ~np.isin(window, source)
        shingles, _, _, covered_windows = distinguishing_shingles(
            hashes, not_in_source, np.array([0]), 12, 0.7
        )
        assert len(shingles) <= 4 and len(covered_windows) == (
            set(window) <= set(source)
        )
        return set(shingles.tolist())

    edited = [edits.get(position, shingle) for position, shingle in enumerate(original)]
    shared = set(original) & set(edited)
    if len(shared) / len({*original, *edited}) >= 0.7:
        assert bool(select_shingles(original) & select_shingles(edited)) == bool(
            shared - set(source)
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=12, max_size=12),
    st.dictionaries(st.integers(0, 11), st.integers(0, 30), max_size=3),
    st.lists(st.integers(1, 3), min_size=31, max_size=31),
)
def test_similar_windows_share_one_of_their_rarest_shingles(original, edits, counts):
    def select_shingles(window):
        positions = rarest_shingles(
            np.array(window, np.uint64),
            np.array(counts)[window],
            np.array([0]),
            12,
            0.7,
        )
        return {window[position] for position in positions}

    edited = [edits.get(position, shingle) for position, shingle in enumerate(original)]
    if len({*original} & {*edited}) / len({*original, *edited}) >= 0.7:
        assert select_shingles(original) & select_shingles(edited)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 39), st.integers(0, 200), max_size=8), st.booleans()
)
def test_windows_match_only_if_brute_force_similarity_meets_threshold(edits, swapped):
    texts = [list(range(40)), [edits.get(n, n) for n in range(40)]][
        :: -1 if swapped else 1
    ]
    left, right = (
        Hashes(np.array([random.Random(n).getrandbits(64) for n in text], np.uint64))
        for text in texts
    )
    starts, ends, verbatim = find_similar_windows(
        left, right, left.places_in(right), 10, 0.8
    )

    left_windows, right_windows = (
        [text[start : start + 10] for start in range(31)] for text in texts
    )
    best_scores = [
        max(len({*a} & {*b}) / len({*a, *b}) for b in right_windows)
        for a in left_windows
    ]
    assert {
        start for start, window in enumerate(left_windows) if window in right_windows
    } <= set(verbatim)
    assert all(
        max(best_scores[max(last - 9, 0) : first + 1]) >= 0.8
        for first, last in zip(starts, ends)
    )
    if min(edits.values(), default=40) >= 40:
        assert len(starts) == sum(score >= 0.8 for score in best_scores)


def test_finds_all_verbatim_repeats_despite_signature_collisions(scaled_spark):
    rng = random.Random(7)
    rows = [(n, random_text(rng, rng.randint(5, 700), vocabulary=3)) for n in range(60)]
    config = PassageSearchConfig(
        passage_words=12, similarity=1.0, bands=1, band_hashes=1
    )
    actual = passage_word_positions(
        find_repeated_passages(documents(scaled_spark, rows), config).collect()
    )
    expected = verbatim_word_positions(rows, 12)
    assert len(expected) > 1000 and expected <= actual
    assert len(actual) < 1.2 * len(expected)


def test_finds_injected_passages_and_near_duplicates_without_false_positives(spark):
    rng = random.Random(8)
    frequent, short, too_short, long = (
        random_text(rng, num_words) for num_words in (60, 50, 49, 1500)
    )

    def add_padding(passage):
        return f"{random_text(rng, rng.randrange(600))} {passage} {random_text(rng, rng.randrange(90))}"

    def replace_every(interval, word):
        return " ".join(
            word if n % interval == interval // 2 else old
            for n, old in enumerate(long.split())
        )

    texts = [add_padding(frequent) for _ in range(100)] + [
        add_padding(part) for part in (short, short.upper(), too_short, too_short)
    ]
    texts += [
        long,
        replace_every(48, "changed"),
        replace_every(48, ""),
        replace_every(9, "rewritten"),
    ]
    texts.append(f"{random_text(rng, 200_000)} {frequent}")
    rows = list(enumerate(texts))
    passages = find_repeated_passages(documents(spark, rows)).collect()
    positions_by_doc = defaultdict(set)
    sources_by_doc = defaultdict(set)
    for row in passages:
        positions_by_doc[row.doc_id].update(range(row.start, row.end))
        sources_by_doc[row.doc_id].update(row.source_ids)

    near_duplicate_ids = (105, 106)
    assert passage_word_positions(
        row for row in passages if row.doc_id not in near_duplicate_ids
    ) == verbatim_word_positions(rows, 50)
    assert set(positions_by_doc) == {*range(1, 100), 101, *near_duplicate_ids, 108}
    assert all(
        len(positions_by_doc[doc_id]) > 1400 and 104 in sources_by_doc[doc_id]
        for doc_id in near_duplicate_ids
    )
    assert all(0 in sources_by_doc[doc_id] for doc_id in range(1, 100))


def test_finds_near_duplicates_despite_earlier_partial_quote(spark):
    rng, rows = random.Random(10), []
    for n in range(200):
        words = random_text(rng, 50).split()
        quote = " ".join([random_text(rng, 30), *words[:38], random_text(rng, 30)])
        edited = [*words[:41], "changed", *words[42:]]
        rows += [(n, quote), (1000 + n, " ".join(words)), (2000 + n, " ".join(edited))]

    def find_links(input_rows):
        passages = find_repeated_passages(documents(spark, input_rows)).collect()
        return {(row.doc_id, source) for row in passages for source in row.source_ids}

    links_without_quotes = find_links(row for row in rows if row[0] >= 1000)
    assert len(links_without_quotes) >= 180
    assert (
        links_without_quotes
        <= find_links(rows)
        <= {(2000 + n, 1000 + n) for n in range(200)}
    )


def have_common_signature(*texts):
    def get_signatures(text):
        batch = pa.record_batch({"doc_id": [0], "text": [text.encode()]})
        return {
            value
            for output in _compute_signatures(PassageSearchConfig(), [batch])
            for value in output["signature"].to_pylist()
        }

    return bool(set.intersection(*map(get_signatures, texts)))


def test_matches_full_passages_with_two_word_edit_across_section_boundaries(spark):
    rng = random.Random(11)
    rows = []
    required = set()
    allowed = set()

    def add_padding(passage):
        offset = rng.choice([9, rng.randrange(440, 520)])
        return offset, " ".join(
            [random_text(rng, offset), *passage, random_text(rng, 120)]
        )

    for n in range(200):
        words = random_text(rng, 56 + n % 45).split()
        edit_pos = rng.randrange(5, len(words) - 6)
        edited = [
            *words[:edit_pos],
            *["other", "name", "added"][: rng.choice([0, 2, 2, 2, 3])],
            *words[edit_pos + 2 :],
        ]
        (_, source), (offset, near_duplicate) = add_padding(words), add_padding(edited)
        rows += [(n, source), (1000 + n, near_duplicate)]
        allowed.update(
            (1000 + n, offset + position)
            for position in similar_word_positions(edited, words, 1)
        )
        if have_common_signature(source, near_duplicate):
            required.update(
                (1000 + n, offset + position)
                for position in similar_word_positions(edited, words, 5)
            )
    assert len({doc_id for doc_id, _ in required}) >= 180
    assert (
        required
        <= passage_word_positions(
            find_repeated_passages(documents(spark, rows)).collect()
        )
        <= allowed
    )


def test_matching_words_past_edit_near_boundary_count_towards_passage_length(spark):
    rng, rows = random.Random(12), []
    for n, (edit_pos, replacement) in enumerate(
        [(3, ["changed"]), (49, ["changed"]), (3, []), (49, ["two", "words"])]
    ):
        words = random_text(rng, 53).split()
        for doc_id, passage in (
            (n, words),
            (10 + n, [*words[:edit_pos], *replacement, *words[edit_pos + 1 :]]),
        ):
            rows.append(
                (
                    doc_id,
                    " ".join([random_text(rng, 20), *passage, random_text(rng, 20)]),
                )
            )
    actual = {
        (row.doc_id, row.start, row.end)
        for row in find_repeated_passages(documents(spark, rows)).collect()
    }
    assert actual == {(10, 20, 73), (11, 20, 73), (12, 20, 72), (13, 20, 74)}


def source_links(spark, rows):
    passages = find_repeated_passages(documents(spark, rows)).collect()
    return {(row.doc_id, source) for row in passages for source in row.source_ids}


def test_finds_near_duplicates_despite_many_earlier_partial_quotes(spark):
    rng, rows, expected = random.Random(13), [], set()
    for n in range(200):
        words = random_text(rng, 50 if n < 150 else 70).split()
        edit_pos, replacement = (
            (rng.randrange(5, 45), ["changed"]) if n < 150 else (34, ["other", "name"])
        )
        if n % 3:
            quotes = [
                words[start : start + 38]
                for start in rng.choices(range(len(words) - 37), k=12)
            ]
        else:
            quotes = [
                [
                    *words[len(words) // 2 - 4 :],
                    random_text(rng, 60),
                    *words[: len(words) // 2],
                ]
            ]
        texts = [
            " ".join([random_text(rng, 30), *quote, random_text(rng, 30)])
            for quote in quotes
        ]
        source = " ".join(words)
        near_duplicate = " ".join(
            [*words[:edit_pos], *replacement, *words[edit_pos + len(replacement) :]]
        )
        rows += [
            *enumerate(texts, 20 * n),
            (10_000 + n, source),
            (20_000 + n, near_duplicate),
        ]
        if have_common_signature(source, near_duplicate):
            expected.add((20_000 + n, 10_000 + n))
    assert len(expected) >= 180
    assert (
        expected
        <= source_links(spark, rows)
        <= {(20_000 + n, 10_000 + n) for n in range(200)}
    )


def test_removes_later_occurrences_and_handles_edge_case_rows(spark):
    passage = random_text(random.Random(9), 50)
    repetitive = "again " * 3000
    rows = [(1, passage), (2, f" \t😀 {passage}\n\nin the middle\n{passage} end ")]
    rows += [(3, passage), (3, passage), (3, "short")]
    unchanged = [(None, passage), (4, None), (5, ""), (6, repetitive), (6, repetitive)]
    result = remove_repeated_passages(
        documents(spark, [*rows, *unchanged, (7, repetitive)])
    )
    result_rows = carried_rows(result, ["removed_words", "passages", "links"])
    cleaned = [
        (row["doc_id"], row["text"], row["removed_words"]) for row in result_rows
    ]
    expected = [
        (1, passage, 0),
        (2, " \t😀 in the middle\nend ", 100),
        (3, "", 50),
        (3, "", 50),
        (3, "short", 0),
    ]
    assert_same_rows(
        cleaned, [*expected, (7, "", 3000), *((*row, 0) for row in unchanged)]
    )
    assert {row["doc_id"]: row["links"] for row in result_rows if row["links"]} == {
        1: 3,
        2: 2,
        3: 1,
        6: 1,
        7: 1,
    }


def test_config_rejects_passage_shorter_than_shingle():
    with pytest.raises(ValueError, match="shingle_words"):
        PassageSearchConfig(passage_words=3)
