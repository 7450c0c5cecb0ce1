"""Chain the shingle runs shared by two texts into passages, each scored by its own Jaccard similarity."""

from collections.abc import Iterator, Sequence
from itertools import compress, product

import numpy as np

from adtally.llm.compact_windows import Hashes

# (left_start, left_end, right_start, right_end) as shingle offsets into the two texts. Ends are exclusive.
Span = tuple[int, int, int, int]


def shared_runs(
    left: Hashes, right: Hashes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds of every maximal run common to both texts, as one array per ``Span`` field.

    Consecutive equal shingles are collapsed. The shingle sets are unaffected, and a repeated word produces
    one run instead of hundreds.
    """
    (left_bounds, left), (right_bounds, right) = _run_length_encode(
        left
    ), _run_length_encode(right)
    left_pos, right_pos = left.all_places_in(right)
    order = np.lexsort((left_pos, right_pos - left_pos))
    left_pos = left_pos[order]
    right_pos = right_pos[order]
    breaks = (left_pos[1:] != left_pos[:-1] + 1) | (right_pos[1:] != right_pos[:-1] + 1)
    is_start = np.append(True, breaks)
    is_end = np.append(breaks, True)
    return (
        left_bounds[left_pos[is_start]],
        left_bounds[left_pos[is_end] + 1],
        right_bounds[right_pos[is_start]],
        right_bounds[right_pos[is_end] + 1],
    )


def similar_spans(
    left: Hashes,
    right: Hashes,
    match_positions: np.ndarray,
    covered: np.ndarray,
    width: int,
    threshold: float,
) -> Iterator[Span]:
    """Yield spans bounded by shared runs that meet the Jaccard ``threshold`` and have a shingle not yet ``covered``.

    A gap of ``width`` unmatched shingles is new text, which no span crosses, and a run that jumps back ``width``
    shingles in the right text is a separate occurrence. Among spans of at least ``width`` with the same start,
    only the longest is yielded. All spans slightly shorter than ``width`` are yielded; see ``expand_span``.
    """
    (shared,) = (match_positions >= 0).nonzero()
    min_overlap = threshold * width - 1e-9
    if (
        len(shared) < (1 if left.has_repeats else min_overlap)
        or covered[shared[0] : shared[-1] + 1].all()
    ):
        return
    left_starts, left_ends, right_starts, right_ends = shared_runs(left, right)
    chain_ids = shared[:-1][shared[1:] - shared[:-1] > width].searchsorted(left_starts)

    # Entry (i, j) represents the span from the start of run i to the end of run j.
    left_lengths = left_ends - left_starts[:, None]
    right_lengths = right_ends - right_starts[:, None]
    is_candidate = (
        (left_ends > left_ends[:, None])
        & (right_ends > right_ends[:, None])
        & (right_starts > right_ends[:, None] - width)
    )
    np.fill_diagonal(is_candidate, True)
    is_candidate &= (chain_ids == chain_ids[:, None]) & (
        np.minimum(left_lengths, right_lengths) >= min_overlap
    )
    if not is_candidate.any():
        return

    # Prune most spans using an upper bound on the intersection and a lower bound on the symmetric difference.
    is_first = left.previous < 0
    is_right_only = right.previous < 0
    is_right_only[match_positions[shared]] = False
    (left_only,), (right_only,) = (
        is_first & (match_positions < 0)
    ).nonzero(), is_right_only.nonzero()
    max_overlap = np.minimum(
        shared.searchsorted(left_ends) - shared.searchsorted(left_starts)[:, None],
        is_first.sum() - len(left_only),
    )
    unmatched_before_end = left_only.searchsorted(left_ends) + right_only.searchsorted(
        right_ends
    )
    unmatched_before_start = left_only.searchsorted(
        left_starts
    ) + right_only.searchsorted(right_starts)
    is_candidate &= (
        max_overlap
        >= threshold
        * (max_overlap + unmatched_before_end - unmatched_before_start[:, None])
        - 1e-9
    )

    for run in sorted(
        is_candidate.any(axis=1).nonzero()[0].tolist(), key=left_starts.__getitem__
    ):
        left_start = left_starts[run]
        right_start = right_starts[run]
        prefix_lengths = (
            left_lengths[run, is_candidate[run]],
            right_lengths[run, is_candidate[run]],
        )
        length_pairs = list(zip(*(lengths.tolist() for lengths in prefix_lengths)))
        if covered[left_start : (max_end := left_start + max(length_pairs)[0])].all():
            continue
        if max_end > left_ends[run]:
            is_similar = (
                _prefix_jaccard(
                    left,
                    right,
                    match_positions,
                    left_start,
                    right_start,
                    *prefix_lengths,
                )
                >= threshold
            )
            length_pairs = list(compress(length_pairs, is_similar))
        longest = sorted(pair for pair in length_pairs if min(pair) >= width)[-1:]
        for left_length, right_length in longest + [
            pair for pair in length_pairs if min(pair) < width
        ]:
            yield left_start, left_start + left_length, right_start, right_start + right_length


def expand_span(
    span: Span,
    left: Hashes,
    right: Hashes,
    texts: Sequence[Sequence[bytes]],
    width: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield left-text bounds that extend a short span to ``width`` in both ``texts`` and still meet ``threshold``.

    An edit near the edge of a passage can leave too few matching words beyond it to form a shingle.
    """
    left_start, left_end, right_start, right_end = span
    left_words, right_words = texts
    end_offset = len(left_words) - len(left.values)
    max_extension = int(
        len(set(left.values[left_start:left_end].tolist())) * (1 / threshold - 1) + 1e-9
    )
    backward_extensions = _find_resync_points(
        left_words[:left_start][::-1], right_words[:right_start][::-1], max_extension
    )
    forward_extensions = _find_resync_points(
        left_words[left_end + end_offset :],
        right_words[right_end + end_offset :],
        max_extension,
    )
    for (left_before, right_before), (left_after, right_after) in product(
        backward_extensions, forward_extensions
    ):
        if (
            min(
                left_before + left_end - left_start + left_after,
                right_before + right_end - right_start + right_after,
            )
            < width
        ):
            continue
        left_shingles = set(
            left.values[left_start - left_before : left_end + left_after].tolist()
        )
        right_shingles = set(
            right.values[right_start - right_before : right_end + right_after].tolist()
        )
        if (overlap := len(left_shingles & right_shingles)) / (
            len(left_shingles) + len(right_shingles) - overlap
        ) >= threshold:
            yield left_start - left_before, left_end + left_after


def _run_length_encode(hashes: Hashes) -> tuple[np.ndarray, Hashes]:
    """Return the boundaries of the runs of equal values, and one value per run."""
    if not hashes.has_repeats or hashes.closest_repeat > 1:
        return np.arange(len(hashes.values) + 1), hashes
    (bounds,) = np.concatenate(
        [[True], hashes.values[1:] != hashes.values[:-1], [True]]
    ).nonzero()
    return bounds, Hashes(hashes.values[bounds[:-1]])


def _find_resync_points(
    left_words: Sequence[bytes], right_words: Sequence[bytes], max_length: int
) -> list[tuple[int, int]]:
    """Return the length pairs of prefixes that end in the same word, or the same two words if the lengths differ."""
    length_pairs = [(0, 0)]
    for (i, left_word), (j, right_word) in product(
        enumerate(left_words[:max_length]), enumerate(right_words[:max_length])
    ):
        if left_word == right_word and (
            i == j or (i and j and left_words[i - 1] == right_words[j - 1])
        ):
            length_pairs.append((i + 1, j + 1))
    return length_pairs


def _prefix_jaccard(
    left: Hashes,
    right: Hashes,
    match_positions: np.ndarray,
    left_start: int,
    right_start: int,
    left_lengths: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the Jaccard similarity of the spans at the given starts for each pair of lengths, without sorting."""
    (left_first_pos,) = (left.previous[left_start:] < left_start).nonzero()
    (right_first_pos,) = (right.previous[right_start:] < right_start).nonzero()
    match_offsets = right.places_from(
        match_positions[left_start:][left_first_pos], right_start
    )
    overlap = (
        (left_first_pos < left_lengths[:, None])
        & (match_offsets < right_lengths[:, None])
    ).sum(axis=1)
    return overlap / (
        left_first_pos.searchsorted(left_lengths)
        + right_first_pos.searchsorted(right_lengths)
        - overlap
    )
