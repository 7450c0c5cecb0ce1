"""NumPy routines for passage search: computing MinHash signatures of windows and comparing windows across texts.

A window is a run of ``width`` consecutive shingles, identified by its start position. A compact window groups
consecutive windows that share a min-hash; see Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for
Large Language Model Memorization Evaluation" (SIGMOD 2023).
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# A shingle's priority encodes its position in the low bits. Multiplying by an odd number near the golden
# section permutes the positions, which keeps the tree balanced even for a run of identical shingles.
_POSITIONS = 1 << 24
_PERMUTATION_MULTIPLIER = 10_368_889
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, _POSITIONS)


def shingle_hashes(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Hash every shingle of ``shingle_size`` consecutive words. The input must contain at least one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes[: len(words) - shingle_size + 1]
    for offset in range(1, shingle_size):
        hashes = hashes * _GOLDEN + word_hashes[offset : offset + len(hashes)]
    return _mix_hash(hashes)


def compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows of each text ``hashes[left:right]`` by the position of their minimum hash.

    Builds the Cartesian trees of all texts together, level by level. Each node is the minimum hash of its
    range, and therefore the min-hash of every window in that range that contains it. Ranges shorter than a
    window are pruned, leaving about 2n / width nodes.

    Returns the first window start and the min-hash position of each compact window, in ascending order.
    """
    position_mask = np.uint64(_POSITIONS - 1)
    permuted_positions = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(_PERMUTATION_MULTIPLIER)
        & position_mask
    )
    priorities = np.append(hashes & ~position_mask | permuted_positions, np.uint64(0))
    first_starts, min_positions = [], []
    while len(left):
        min_priority = np.minimum.reduceat(
            priorities, np.column_stack([left, right]).ravel()
        )[::2]
        min_pos = (
            min_priority * np.uint64(_PERMUTATION_INVERSE) & position_mask
        ).astype(np.int64)
        first_starts.append(np.maximum(left, min_pos - width + 1))
        min_positions.append(min_pos)
        left = np.column_stack([left, min_pos + 1]).ravel()
        right = np.column_stack([min_pos, right]).ravel()
        fits_window = right - left >= width
        left = left[fits_window]
        right = right[fits_window]
    return np.sort(np.concatenate(first_starts)), np.sort(np.concatenate(min_positions))


def band_intervals(
    shingles: np.ndarray, left: np.ndarray, right: np.ndarray, width: int, seeds: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Intersect the compact windows of several hash functions into intervals with the same LSH band signature.

    Returns each interval's signature, its text index, and its first and last window start within that text.
    """
    windows = [
        compact_windows(_mix_hash(shingles + np.uint64(seed)), left, right, width)
        for seed in seeds
    ]
    first = np.sort(np.concatenate([starts for starts, _ in windows]))
    signature = np.full(len(first), min(seeds), np.uint64)
    for starts, min_positions in windows:
        signature = (
            _mix_hash(signature)
            + shingles[min_positions[np.searchsorted(starts, first, "right") - 1]]
        )
    text_idx = np.searchsorted(left, first, "right") - 1
    is_new_interval = np.append(
        True, (signature[1:] != signature[:-1]) | (text_idx[1:] != text_idx[:-1])
    )
    signature = signature[is_new_interval]
    text_idx = text_idx[is_new_interval]
    first = first[is_new_interval]
    last = np.minimum(np.append(first[1:], len(shingles)) - 1, right[text_idx] - width)
    return (
        signature.view(np.int64),
        text_idx,
        first - left[text_idx],
        last - left[text_idx],
    )


def sliding_window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of each window. For shingle hashes, the sum wraps on overflow and serves as a window hash."""
    prefix_sums = values.cumsum()
    return prefix_sums[width - 1 :] - (prefix_sums - values)[: len(values) - width + 1]


class Hashes:
    """A hash sequence with a sorted index that is built once and reused across comparisons."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._order = values.argsort()
        self._sorted = values[self._order]
        self.has_repeats = bool((self._sorted[1:] == self._sorted[:-1]).any())
        if self.has_repeats:
            self._order = values.argsort(kind="stable")

    @cached_property
    def previous(self) -> np.ndarray:
        """The position of each value's previous occurrence, or -1 if there is none."""
        previous = np.full(len(self.values), -1)
        if self.has_repeats:
            (duplicate_idx,) = (self._sorted[1:] == self._sorted[:-1]).nonzero()
            previous[self._order[duplicate_idx + 1]] = self._order[duplicate_idx]
        return previous

    @cached_property
    def closest_repeat(self) -> float:
        """The minimum distance between duplicate values, or infinity if all values are distinct."""
        (duplicate_idx,) = (self.previous >= 0).nonzero()
        return (
            (duplicate_idx - self.previous[duplicate_idx]).min()
            if len(duplicate_idx)
            else np.inf
        )

    def places_from(self, first_positions: np.ndarray, start: int) -> np.ndarray:
        """Return the offset from ``start`` to each value's next occurrence, or an offset past the end if none.

        Values are identified by their ``first_positions`` in this sequence.
        """
        size = len(self.values)
        if not self.has_repeats:
            return np.where(first_positions >= start, first_positions - start, size)
        search_keys = first_positions * np.int64(2 * size) + start
        return (
            self._occurrences[self._occurrences.searchsorted(search_keys)] - search_keys
        )

    @cached_property
    def _occurrences(self) -> np.ndarray:
        """Sorted keys encoding each element's (first occurrence, position), followed by a larger sentinel."""
        size = len(self.values)
        return np.append(
            np.sort(self.places_in(self) * np.int64(2 * size) + np.arange(size)),
            2 * size * size,
        )

    def places_in(self, other: "Hashes") -> np.ndarray:
        """Return the first position of each value in ``other``, or -1 if it is absent."""
        insertion_idx = other._sorted[:-1].searchsorted(self._sorted)
        positions = np.empty(len(self.values), np.int32)
        positions[self._order] = np.where(
            other._sorted[insertion_idx] == self._sorted,
            other._order[insertion_idx],
            -1,
        )
        return positions

    def all_places_in(self, other: "Hashes") -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs of positions in this sequence and ``other`` that have equal values."""
        lower_bounds = other._sorted.searchsorted(self._sorted)
        counts = other._sorted.searchsorted(self._sorted, "right") - lower_bounds
        ranks = np.arange(counts.sum()) + (
            lower_bounds + counts - counts.cumsum()
        ).repeat(counts)
        return self._order.repeat(counts), other._order[ranks]


def find_similar_windows(
    query: Hashes,
    other: Hashes,
    match_positions: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows of ``query`` that have an exact or near duplicate in ``other``.

    ``match_positions`` holds each query shingle's first position in ``other``, or -1. A window with enough shared
    shingles but no exact match is aligned with ``other`` at its first and last shared shingle, and must reach
    the Jaccard similarity ``threshold`` in one of the two alignments.

    Returns the first and last shared shingle position of each matching window, and the starts of exact matches.
    """
    (shared,) = (match_positions >= 0).nonzero()
    if len(shared) < threshold * width:
        return shared[:0], shared[:0], shared[:0]
    (starts,) = (
        sliding_window_sums(match_positions >= 0, width) >= threshold * width
    ).nonzero()
    first = shared[shared.searchsorted(starts)]
    last = shared[shared.searchsorted(starts + width) - 1]
    query_sums = sliding_window_sums(query.values, width)[starts]
    other_sums = sliding_window_sums(other.values, width)
    alignments = [
        np.minimum(
            np.maximum(starts + match_positions[pos] - pos, 0), len(other_sums) - 1
        )
        for pos in (first, last)
    ]
    if other.has_repeats:
        is_exact = Hashes(query_sums).places_in(Hashes(other_sums)) >= 0
    else:
        is_exact = query_sums == other_sums[alignments[0]]
    is_similar = is_exact.copy()
    prev_other_starts = -1
    for other_starts in alignments:
        pending = ~is_similar & (other_starts != prev_other_starts)
        prev_other_starts = other_starts
        if pending.any():
            is_similar[pending] = (
                _jaccard(
                    query,
                    other,
                    match_positions,
                    starts[pending],
                    other_starts[pending],
                    width,
                )
                >= threshold
            )
    return first[is_similar], last[is_similar], starts[is_exact]


def distinguishing_shingles(
    shingles: np.ndarray,
    is_missing: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window in ``starts``, select the smallest shingle hashes that are missing from another text.

    This is a prefix filter. A near duplicate lacks at most ``1 - threshold`` of a window's shingles, and one more
    than that is selected. Two similar windows that share any shingle missing from the other text therefore also
    share a selected shingle.

    Returns the distinct selected shingles, the first and last window that selected each, and the windows with
    no missing shingles.
    """
    positions = starts[0] + is_missing[starts[0] : starts[-1] + width].nonzero()[0]
    missing_shingles = np.sort(shingles[positions])
    sentinel_rank = len(missing_shingles)
    ranks = np.full(len(shingles), sentinel_rank, np.int32)
    ranks[positions] = missing_shingles.searchsorted(shingles[positions])
    windows = _sliding_windows(ranks, starts, width)
    windows.sort()
    if (missing_shingles[1:] == missing_shingles[:-1]).any():
        windows[:, 1:][windows[:, 1:] == windows[:, :-1]] = sentinel_rank
        windows.sort()
    windows = windows[:, : _max_missing_shingles(width, threshold) + 1]

    prefix_ranks = windows.ravel().astype(np.intp)
    window_starts = starts.repeat(windows.shape[1])
    first = np.full(sentinel_rank + 1, len(shingles))
    last = np.full(sentinel_rank + 1, -1)
    np.minimum.at(first, prefix_ranks, window_starts)
    np.maximum.at(last, prefix_ranks, window_starts)
    (selected,) = (last[:sentinel_rank] >= 0).nonzero()
    return (
        missing_shingles[selected],
        first[selected],
        last[selected],
        starts[windows[:, 0] == sentinel_rank],
    )


def filter_windows_by_overlap(
    shingles: np.ndarray,
    is_shared: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Return the windows in ``starts`` that could reach ``threshold`` using only shingles flagged in ``is_shared``."""
    missing_shingles = np.sort(shingles[~is_shared])
    n_duplicates = np.count_nonzero(missing_shingles[1:] == missing_shingles[:-1])
    max_missing = _max_missing_shingles(width, threshold)
    starts = starts[
        sliding_window_sums(~is_shared, width)[starts]
        <= min(max_missing + n_duplicates, width - 1)
    ]
    if n_duplicates and len(starts):
        windows = _sliding_windows(
            np.where(is_shared, np.uint64(0), shingles), starts, width
        )
        starts = starts[_count_distinct(windows) - 1 <= max_missing]
    return starts


def find_scattered_windows(
    match_positions: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the windows in ``starts`` whose ``match_positions`` do not fit in one window of the other text."""
    windows = _sliding_windows(match_positions, starts, width)
    return starts[
        ((windows >= 0) & (windows <= windows.max(axis=1)[:, None] - width)).any(axis=1)
    ]


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any window in ``starts``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + width, minlength=length + 1
    )
    return deltas[:length].cumsum() > 0


def rarest_shingles(
    shingles: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Return the positions of the shingles with the lowest ``counts`` in each window.

    This is a prefix filter: similar windows share at least one of these shingles.
    """
    _, positions, inverse = np.unique(shingles, return_index=True, return_inverse=True)
    order = counts[positions].argsort(kind="stable")
    windows = np.sort(
        _sliding_windows(order.argsort().astype(np.int32)[inverse], starts, width)
    )
    distinct_counts = (np.diff(windows, prepend=-1) != 0).cumsum(axis=1)
    in_prefix = distinct_counts - 1 <= (1 - threshold) * distinct_counts[:, -1:] + 1e-9
    return positions[order[np.bincount(windows[in_prefix]).nonzero()]]


def _max_missing_shingles(width: int, threshold: float) -> int:
    """Return the maximum number of a window's shingles that can be missing from a near duplicate."""
    return int((1 - threshold) * width + 1e-9)


def _jaccard(
    query: Hashes,
    other: Hashes,
    match_positions: np.ndarray,
    starts: np.ndarray,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the Jaccard similarity of each aligned window pair, using only positions when no shingle repeats."""
    if other.has_repeats or (query.has_repeats and query.closest_repeat < width):
        query_windows = _sliding_windows(query.values, starts, width)
        other_windows = _sliding_windows(other.values, other_starts, width)
        union_size = _count_distinct(np.hstack([query_windows, other_windows]))
        return (
            _count_distinct(query_windows) + _count_distinct(other_windows) - union_size
        ) / union_size
    offsets = (
        _sliding_windows(match_positions, starts, width)
        - other_starts.astype(np.int32)[:, None]
    )
    intersection_size = (offsets.view(np.uint32) < width).sum(axis=1)
    return intersection_size / (2 * width - intersection_size)


def _sliding_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 2-D array with one row of ``width`` consecutive values per start position."""
    return np.ndarray(
        (len(values) - width + 1, width),
        values.dtype,
        values,
        strides=values.strides * 2,
    )[starts]


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST_MIX
    values = (values ^ values >> np.uint64(27)) * _SECOND_MIX
    return values ^ values >> np.uint64(31)
