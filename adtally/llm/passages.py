"""Substring deduplication: find passages that are exact or near duplicates of text in an earlier document.

1. Compute signatures. For each hash function, a Cartesian tree over the shingle hashes groups all sliding windows
   of passage length into compact windows that share a min-hash. An interval join across the hashes of a band
   gives intervals that share a full signature: a few rows per passage length, instead of one per word.
2. Generate candidates. Each interval is joined to the earliest section with the same signature, so a passage
   found in a million documents produces a million candidates rather than every pair.
3. Verify. The two texts are compared window by window, using the Jaccard similarity of their shingles. Shared
   runs are also merged across gaps shorter than a window, and each resulting span is scored as a whole.
4. Retry. The earliest section may share only a phrase with the others. Windows that it does not contain get new
   signatures from the shingles that it lacks, and are matched and verified against each other.
5. Resolve exact duplicates. Unresolved ("open") windows are grouped by window hash, so no exact duplicate is missed.
6. Run a prefix-filter join. Of identical unresolved windows, only the earliest is kept. Each is verified against
   all earlier ones that share one of its rarest shingles, so dissimilar texts that are picked as the source in
   every pass do not hide a similar window.

Near-duplicate detection is probabilistic: with the defaults, recall is 95% for single windows right at the
similarity threshold, and higher for longer or more similar passages. Candidates are generated per window, so a
passage that is similar only as a whole can be missed if even earlier texts contain the windows that link it to
its source.

A passage extends from its first shared shingle to its last. Matching words beyond an edit at its boundary are
included if needed to reach the minimum length. Texts are processed in overlapping sections, so that no step needs
two long documents at once. A passage over twice the minimum length may therefore be scored in overlapping parts.

Earlier means a smaller ``doc_id``. Words are split on ASCII whitespace and compared with A-Z lowercased.
Repeats within a document, or between rows with the same id, do not count as duplicates. Rows with a null id are
excluded from matching and left unchanged.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adtally.llm.compact_windows import (
    Hashes,
    band_intervals,
    coverage_mask,
    distinguishing_shingles,
    filter_windows_by_overlap,
    rarest_shingles,
    find_scattered_windows,
    shingle_hashes,
    find_similar_windows,
    sliding_window_sums,
)
from adtally.llm.rows import limit_arrow_batch_size
from adtally.llm.shared_runs import similar_spans, expand_span
from adtally.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    matches,
    splice,
    text_bytes,
)
from adtally.operators.joins import (
    join_lookup,
    join_salted,
    join_skewed,
    unique_column_name,
    union_all,
)
from adtally.sources.workspace import materialize, releasing_shuffles

# Each section contains the windows that start at this many consecutive word positions.
WINDOWS_PER_SECTION = 512

_SECTIONS_PER_BATCH = 128
_PAIRS_PER_BATCH = 1024

_INTERVAL_SCHEMA = "signature long, doc_id long, section int, first short, last short"
_SECTION_SCHEMA = "doc_id long, text_hash long, section int, words binary"
_PREFIX_SCHEMA = "doc_id long, section int, seeks boolean, shingle array<long>, row_count array<long>"
_PREFIX_ARRAY_COLUMNS = ("shingle", "row_count")
_PREFIX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section": pa.int32(),
        "seeks": pa.bool_(),
        **dict.fromkeys(_PREFIX_ARRAY_COLUMNS, pa.list_(pa.int64())),
    }
)
_OUTCOME_SCHEMA = (
    "doc_id long, text_hash long, source_id long, starts array<int>, ends array<int>,"
    " open_starts array<int>, untried array<int>, open_hashes array<long>, open_shingles array<long>, words binary,"
    " section int, signature array<long>, first array<short>, last array<short>"
)
_OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "text_hash", "source_id"), pa.int64()),
        **dict.fromkeys(
            ("starts", "ends", "open_starts", "untried"), pa.list_(pa.int32())
        ),
        **dict.fromkeys(("open_hashes", "open_shingles"), pa.list_(pa.int64())),
        "words": pa.binary(),
        "section": pa.int32(),
        "signature": pa.list_(pa.int64()),
        **dict.fromkeys(("first", "last"), pa.list_(pa.int16())),
    }
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and MinHash LSH settings for duplicate passage detection.

    Attributes:
        passage_words: Minimum passage length in words, which is also the sliding window size.
        shingle_words: Words per shingle.
        similarity: Minimum Jaccard similarity between the shingles of two windows, or of two longer spans.
        bands: Independent signatures per window. Two windows that share any signature are candidates.
        band_hashes: Min-hashes per signature. Higher values produce fewer false positive candidates.
        passes: Maximum number of matching passes before the remaining unresolved windows are joined.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2
    passes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.passage_words <= 100_000
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need 1 <= shingle_words <= passage_words <= 100000 and 0 < similarity <= 1"
            )
        if min(self.bands, self.band_hashes, self.passes) < 1:
            raise ValueError("need at least one pass, and one band of one hash")

    @property
    def width(self) -> int:
        """Number of shingles per window."""
        return self.passage_words - self.shingle_words + 1

    def sections(self, words: list[bytes]) -> range:
        """Return a text's section indices, or an empty range if it is shorter than ``passage_words``."""
        return range((len(words) - self.passage_words) // WINDOWS_PER_SECTION + 1)

    def section(self, words: list[bytes], index: int) -> list[bytes]:
        """Return the words of one section, overlapping the next section up to the end of its last window."""
        return words[
            index * WINDOWS_PER_SECTION : (index + 1) * WINDOWS_PER_SECTION
            + self.passage_words
            - 1
        ]

    def surroundings(self, index: int) -> slice:
        """Return a section's slice, padded by ``passage_words`` on each side for passages that cross its boundary."""
        start = max(index * WINDOWS_PER_SECTION - self.passage_words, 0)
        return slice(
            start, (index + 1) * WINDOWS_PER_SECTION + 2 * self.passage_words - 1
        )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per duplicate passage, merging overlapping or adjacent passages.

    Returns ``doc_id``, ``text_hash``, the word positions ``start`` and ``end`` (0-based, end exclusive), and
    the ``source_ids`` of the earlier documents in which the passage was found.
    """
    texts = (
        limit_arrow_batch_size(docs)
        .select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .dropna()
    )
    with releasing_shuffles(docs.sparkSession):
        outcomes = union_all(list(_run_passes(texts, search)))
        exact_repeats = materialize(_resolve_exact_repeats(outcomes, search))
        prefix_outcomes = _match_unresolved_sections(
            _unresolved_sections(outcomes, exact_repeats, search), search
        )
    return _merge_spans(
        union_all(
            [_verified_spans(outcomes), exact_repeats, _verified_spans(prefix_outcomes)]
        )
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from each document's ``text``, keeping only the earliest occurrence.

    Adds ``removed_words``; ``passages``, an array of ``start, end, source_ids``; and ``links``, the number of
    passage-to-source links that involve the id on either side. A passage's trailing whitespace is removed with
    it. Texts without duplicate passages, including null texts, are left unchanged.
    """
    key_col, cuts_col, links_col = (
        unique_column_name(docs, name) for name in ("key", "cuts", "link_count")
    )
    cuts_by_doc = materialize(
        _group_by_document(materialize(find_repeated_passages(docs, search)))
    ).toDF(key_col, cuts_col, links_col)
    matching_cuts = bind(
        F.xxhash64(text_bytes()),
        lambda text_hash: F.filter(cuts_col, lambda cut: cut["text_hash"] == text_hash),
    )
    joined = join_lookup(
        docs.withColumn(key_col, F.col("doc_id")), cuts_by_doc, [key_col]
    )
    annotated = joined.withColumn(
        cuts_col,
        F.when(F.isnull(cuts_col), F.array()).otherwise(matching_cuts["passage"]),
    )

    words = matches(F.col("text"), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")
    deduped_text = F.concat(
        F.regexp_extract("text", f"^{WHITESPACE_PATTERN}*", 0),
        splice(words, F.col(cuts_col), lambda _: F.lit("")),
    )
    removed_words = F.aggregate(
        cuts_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated.withColumns(
        {
            "text": F.when(F.size(cuts_col) > 0, deduped_text).otherwise(F.col("text")),
            "removed_words": removed_words,
            "passages": F.col(cuts_col),
            "links": F.coalesce(links_col, F.lit(0)),
        }
    ).drop(key_col, cuts_col, links_col)


def _group_by_document(passages: DataFrame) -> DataFrame:
    """Return the sorted passages to remove and the link count for each duplicate or source ``doc_id``."""
    cut = F.struct(F.struct("start", "end", "source_ids").alias("passage"), "text_hash")
    repeats = passages.select(
        "doc_id", cut.alias("cut"), F.size("source_ids").alias("links")
    )
    sources = passages.select(
        F.explode("source_ids").alias("doc_id"), F.lit(1).alias("links")
    )
    grouped = union_all([repeats, sources]).groupBy("doc_id")
    return grouped.agg(
        F.sort_array(F.collect_list("cut")).alias("cuts"), F.sum("links").alias("links")
    )


def _run_passes(texts: DataFrame, search: PassageSearchConfig) -> Iterator[DataFrame]:
    """Yield the materialized outcomes of each pass. Later passes only need sections extracted in the first."""
    candidates = _match_earliest(
        materialize(
            texts.mapInArrow(partial(_compute_signatures, search), _INTERVAL_SCHEMA)
        )
    )
    sections = _extract_sections(texts, candidates, search)
    for passes_left in reversed(range(search.passes)):
        verify = partial(_verify_candidates, search, passes_left > 0)
        outcomes = materialize(
            _with_words(candidates, sections).mapInArrow(verify, _OUTCOME_SCHEMA)
        )
        yield outcomes
        intervals = outcomes.select(
            "doc_id", "section", F.inline(F.arrays_zip("signature", "first", "last"))
        )
        if not passes_left or (candidates := _match_earliest(intervals)).isEmpty():
            return
        section_keys = materialize(_candidate_section_keys(candidates).distinct())
        sections = materialize(
            join_lookup(sections, section_keys, ["doc_id", "section"], "left_semi")
        )


def _compute_signatures(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_sections() -> Iterator[tuple[int, int, list[bytes]]]:
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                words = text.lower().split()
                for section_id in search.sections(words):
                    yield doc_id, section_id, search.section(words, section_id)

    sections = iter_sections()
    while chunk := list(islice(sections, _SECTIONS_PER_BATCH)):
        doc_ids, section_ids, words = zip(*chunk)
        doc_ids = np.array(doc_ids, np.int64)
        section_ids = np.array(section_ids, np.int32)
        shingles = shingle_hashes(
            list(chain.from_iterable(words)), search.shingle_words
        )
        bounds = np.cumsum([0, *map(len, words)])
        starts = bounds[:-1]
        ends = bounds[1:] - search.shingle_words + 1
        for band in range(search.bands):
            seeds = range(band * search.band_hashes, (band + 1) * search.band_hashes)
            signature, row_idx, first, last = band_intervals(
                shingles, starts, ends, search.width, seeds
            )
            yield pa.record_batch(
                [
                    signature,
                    doc_ids[row_idx],
                    section_ids[row_idx],
                    first.astype(np.int16),
                    last.astype(np.int16),
                ],
                ["signature", "doc_id", "section", "first", "last"],
            )


def _match_earliest(intervals: DataFrame) -> DataFrame:
    """Pair sections with the earliest section per signature, and materialize the pairs with their interval bounds."""
    section_key = F.struct("doc_id", "section")
    signature_stats = intervals.groupBy("signature").agg(
        F.min(section_key).alias("source"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("row_count"),
    )
    shared_signatures = materialize(
        signature_stats.filter("source.doc_id < latest").drop("latest")
    )
    return materialize(
        join_salted(
            intervals,
            shared_signatures,
            ["signature"],
            "inner",
            key_counts=shared_signatures,
        )
        .filter(section_key != F.col("source"))
        .groupBy("doc_id", "section", "source")
        .agg(F.collect_set(F.struct("first", "last")).alias("shared"))
        .selectExpr(
            "doc_id",
            "section",
            "source",
            "shared.first AS firsts",
            "shared.last AS lasts",
        )
    )


def _candidate_section_keys(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.inline(F.array(F.struct("doc_id", "section"), "source")))


def _extract_sections(
    texts: DataFrame, candidates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Materialize the words and surrounding context of every section that appears in a candidate pair."""

    def slice_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections = []
            for text, section_ids in zip(
                batch["text"].to_pylist(), batch["sections"].to_pylist()
            ):
                words = text.lower().split()
                # A shorter text with the same id may lack the section.
                valid_ids = search.sections(words)
                sections += [
                    b" ".join(words[search.surroundings(n)]) if n in valid_ids else None
                    for n in section_ids
                ]
            doc_keys = batch.select(["doc_id", "text_hash"]).take(
                batch["sections"].value_parent_indices()
            )
            section_keys = doc_keys.append_column(
                "section", batch["sections"].flatten()
            )
            yield section_keys.append_column(
                "words", pa.array(sections, pa.binary())
            ).drop_null()

    sections_by_doc = materialize(
        _candidate_section_keys(candidates)
        .groupBy("doc_id")
        .agg(F.collect_set("section").alias("sections"))
    )
    candidate_texts = join_lookup(
        texts, sections_by_doc, ["doc_id"], "inner"
    ).withColumn("text_hash", F.xxhash64("text"))
    return materialize(
        candidate_texts.mapInArrow(slice_sections, _SECTION_SCHEMA).distinct()
    )


def _with_words(candidates: DataFrame, sections: DataFrame) -> DataFrame:
    """Join the words of both sections to each pair, then repartition and sort so a section's pairs are contiguous."""
    sources = sections.select(
        F.struct("doc_id", "section").alias("source"),
        F.col("words").alias("source_words"),
    )
    with_source_words = join_salted(candidates, sources, ["source"], "inner")
    pairs = with_source_words.join(sections, ["doc_id", "section"])
    return pairs.repartition("doc_id", "section").sortWithinPartitions(
        "doc_id", "section", "text_hash"
    )


def _verify_candidates(
    search: PassageSearchConfig, sign_anew: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the verified passages and any new signatures for each pair, and the unresolved windows for each section."""

    @lru_cache(_PAIRS_PER_BATCH)
    def get_shingles(words: bytes) -> Hashes:
        return Hashes(shingle_hashes(words.split(), search.shingle_words))

    pairs = chain.from_iterable(map(_iter_pairs, batches))
    pairs_by_section = groupby(pairs, itemgetter("doc_id", "section", "text_hash"))
    outcomes = chain.from_iterable(
        _compare_section_pairs(search, sign_anew, list(group), get_shingles)
        for _, group in pairs_by_section
    )
    while rows := list(islice(outcomes, _PAIRS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _OUTCOME_ARROW_SCHEMA)


def _iter_pairs(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each row as a dict, with its shared intervals converted to a per-window ``is_open`` mask."""
    for start in range(0, len(batch), _PAIRS_PER_BATCH):
        chunk = batch.slice(start, _PAIRS_PER_BATCH)
        row_offsets = (
            np.arange(len(chunk)).repeat(chunk["firsts"].value_lengths().to_numpy())
            * WINDOWS_PER_SECTION
        )
        deltas = np.zeros(len(chunk) * WINDOWS_PER_SECTION + 1, np.int32)
        np.add.at(
            deltas, row_offsets + chunk["firsts"].flatten().to_numpy(), np.int32(1)
        )
        np.add.at(
            deltas, row_offsets + chunk["lasts"].flatten().to_numpy() + 1, np.int32(-1)
        )
        masks = (
            deltas.cumsum(dtype=np.int32)[:-1].reshape(len(chunk), WINDOWS_PER_SECTION)
            > 0
        )
        for pair, is_open in zip(
            chunk.drop_columns(["firsts", "lasts"]).to_pylist(), masks
        ):
            yield {**pair, "is_open": is_open}


def _compare_section_pairs(
    search: PassageSearchConfig,
    sign_anew: bool,
    pairs: list[dict],
    get_shingles: Callable[[bytes], Hashes],
) -> Iterator[dict]:
    """Yield the outcomes of one section's pairs. An exact match in any earlier source document resolves a window."""
    shingles = get_shingles(pairs[0]["words"])
    offset = pairs[0]["section"] * WINDOWS_PER_SECTION
    context_start = search.surroundings(pairs[0]["section"]).start
    left_pad = offset - context_start
    hashes = shingles.values[left_pad:]
    unmatched = np.ones(WINDOWS_PER_SECTION, bool)
    comparisons = []
    # Intervals may come from a longer text with the same id.
    unmatched[len(hashes) - search.width + 1 :] = False
    for pair in pairs:
        source_shingles, outcome = get_shingles(pair["source_words"]), {}
        source_positions = shingles.places_in(source_shingles)
        firsts, lasts, exact_starts = find_similar_windows(
            shingles, source_shingles, source_positions, search.width, search.similarity
        )
        exact_starts = (
            exact_starts[
                exact_starts.searchsorted(left_pad) : exact_starts.searchsorted(
                    left_pad + WINDOWS_PER_SECTION
                )
            ]
            - left_pad
        )
        pair["is_open"][exact_starts] = False
        if pair["source"]["doc_id"] < pair["doc_id"]:
            unmatched[exact_starts] = False
            if spans := _confirmed_spans(
                search, pair, shingles, source_shingles, source_positions, firsts, lasts
            ):
                starts, ends = context_start + np.array(spans).T
                outcome.update(starts=starts, ends=ends)
        comparisons.append((pair, source_positions[left_pad:], outcome))

    section_key = {name: pairs[0][name] for name in ("doc_id", "text_hash", "section")}
    is_unresolved = np.zeros(WINDOWS_PER_SECTION, bool)
    untried = np.zeros(len(hashes), bool)
    for pair, source_positions, outcome in comparisons:
        (unresolved_starts,) = (pair["is_open"] & unmatched).nonzero()
        if len(unresolved_starts):
            # A source can represent other texts only if the shared shingles fall within one of its windows.
            overlap_starts = filter_windows_by_overlap(
                hashes,
                source_positions >= 0,
                unresolved_starts,
                search.width,
                search.similarity,
            )
            if len(overlap_starts) and len(
                scattered_starts := find_scattered_windows(
                    source_positions, overlap_starts, search.width
                )
            ):
                is_unresolved[scattered_starts] = True
                untried |= coverage_mask(scattered_starts, search.width, len(hashes))
            if sign_anew:
                distinguishing_hashes, first, last, unresolved_starts = (
                    distinguishing_shingles(
                        hashes,
                        source_positions < 0,
                        unresolved_starts,
                        search.width,
                        search.similarity,
                    )
                )
                signature = distinguishing_hashes + np.uint64(
                    xxh3_64_intdigest(pair["source_words"])
                )
                outcome.update(
                    signature=signature.view(np.int64), first=first, last=last
                )
            else:
                untried |= coverage_mask(
                    unresolved_starts, search.width, len(hashes)
                ) & (source_positions < 0)
            is_unresolved[unresolved_starts] = True
        if array_fields := {
            name: column.tolist() for name, column in outcome.items() if len(column)
        }:
            yield {**section_key, "source_id": pair["source"]["doc_id"], **array_fields}

    if len(starts := is_unresolved.nonzero()[0]):
        yield {
            **section_key,
            "words": pairs[0]["words"],
            "open_starts": (offset + starts).tolist(),
            "open_hashes": sliding_window_sums(hashes, search.width)[starts]
            .view(np.int64)
            .tolist(),
            "open_shingles": np.unique(
                hashes[coverage_mask(starts, search.width, len(hashes))]
            )
            .view(np.int64)
            .tolist(),
            "untried": untried.nonzero()[0].tolist(),
        }


def _confirmed_spans(
    search: PassageSearchConfig,
    pair: dict,
    shingles: Hashes,
    source_shingles: Hashes,
    source_positions: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
) -> list[tuple[int, int]]:
    """Return the word bounds of a pair's duplicate passages: similar windows, and spans that are similar as a whole."""
    passages = []
    covered = np.zeros(len(source_positions), bool)
    shingle_overlap = search.shingle_words - 1

    def add_passage(start: int, end: int) -> None:
        if not covered[start:end].all():
            covered[start:end] = True
            passages.append((start, end + shingle_overlap))

    if len(firsts):
        for start, end in zip(
            *_merge_and_filter_spans(
                firsts, lasts + search.shingle_words, search.passage_words
            )
        ):
            add_passage(start, end - shingle_overlap)
    for span in similar_spans(
        shingles,
        source_shingles,
        source_positions,
        covered,
        search.width,
        search.similarity,
    ):
        start, end, source_start, source_end = span
        if min(end - start, source_end - source_start) >= search.width:
            add_passage(start, end)
        elif not covered[start:end].all():
            word_lists = pair["words"].split(), pair["source_words"].split()
            for bounds in expand_span(
                span,
                shingles,
                source_shingles,
                word_lists,
                search.width,
                search.similarity,
            ):
                add_passage(*bounds)
    return passages


def _merge_and_filter_spans(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent, and drop those shorter than ``min_length``."""
    (gaps,) = (starts[1:] > ends[:-1]).nonzero()
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    ends = np.concatenate([ends[gaps], ends[-1:]])
    is_long_enough = ends - starts >= min_length
    return starts[is_long_enough], ends[is_long_enough]


def _resolve_exact_repeats(
    outcomes: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find exact duplicates among the unresolved windows.

    Identical windows have the same signatures in every pass, and therefore the same sources. If one is
    unresolved, so is its earliest occurrence.
    """
    unresolved = outcomes.select(
        "doc_id", "text_hash", F.inline(F.arrays_zip("open_starts", "open_hashes"))
    )
    windows = unresolved.withColumnsRenamed(
        {"open_starts": "start", "open_hashes": "stretch"}
    )
    window_stats = windows.groupBy("stretch").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("row_count"),
    )
    shared_windows = materialize(
        window_stats.filter("source_id < latest").drop("latest")
    )
    duplicates = join_salted(
        windows, shared_windows, ["stretch"], "inner", key_counts=shared_windows
    ).filter("source_id < doc_id")
    end = F.col("start") + search.passage_words
    return duplicates.select(
        "doc_id", "text_hash", "source_id", "start", end.alias("end")
    )


def _verified_spans(outcomes: DataFrame) -> DataFrame:
    spans = outcomes.select(
        "doc_id", "text_hash", "source_id", F.inline(F.arrays_zip("starts", "ends"))
    )
    return spans.withColumnsRenamed({"starts": "start", "ends": "end"})


def _unresolved_sections(
    outcomes: DataFrame, exact_repeats: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Materialize the sections that have unresolved windows, with their known duplicate spans and shared shingles."""
    key_cols = ["doc_id", "section"]
    shingles = outcomes.select(*key_cols, F.explode("open_shingles").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("row_count"),
    )
    shared_shingles = materialize(shingle_stats.filter("earliest < latest"))
    shingles_with_stats = join_salted(
        shingles, shared_shingles, ["shingle"], "inner", key_counts=shared_shingles
    ).selectExpr(
        *key_cols,
        "struct(shingle, row_count, earliest < doc_id AS earlier, latest > doc_id AS later) AS shared",
    )
    section_range = F.expr(
        f"sequence((start - {search.passage_words}) DIV {WINDOWS_PER_SECTION}, end DIV {WINDOWS_PER_SECTION})"
    )
    section = F.explode(section_range.cast("array<int>")).alias("section")
    duplicate_spans = _verified_spans(outcomes).unionByName(exact_repeats)
    section_dfs = [
        outcomes.filter("words IS NOT NULL").select(
            *key_cols, "text_hash", "words", "open_starts", "untried"
        ),
        exact_repeats.selectExpr(
            "doc_id",
            "text_hash",
            f"int(start DIV {WINDOWS_PER_SECTION}) AS section",
            "start AS copy",
        ),
        duplicate_spans.select(
            "doc_id", "text_hash", section, F.array("start", "end").alias("cut")
        ),
    ]
    sections = (
        union_all(section_dfs)
        .groupBy(*key_cols, "text_hash")
        .agg(
            F.max("words").alias("words"),
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("open_starts", "untried")
            ),
            F.collect_set("copy").alias("copies"),
            F.collect_set("cut").alias("cuts"),
        )
        .filter("words IS NOT NULL")
    )
    shingles_by_section = shingles_with_stats.groupBy(*key_cols).agg(
        F.collect_list("shared").alias("shared")
    )
    shingle_cols = (
        f"shared.{name}" for name in ("shingle", "row_count", "earlier", "later")
    )
    return materialize(
        sections.join(
            shingles_by_section.select(*key_cols, *shingle_cols).hint("merge"), key_cols
        )
    )


def _match_unresolved_sections(
    sections: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Verify section pairs whose unresolved windows share one of their rarest shingles, and materialize the outcomes."""
    prefixes = materialize(
        sections.mapInArrow(partial(_choose_prefixes, search), _PREFIX_SCHEMA)
    )
    candidates = materialize(_prefix_pairs(prefixes))
    with_empty_intervals = candidates.withColumns(
        dict.fromkeys(("firsts", "lasts"), F.array().cast("array<short>"))
    )
    pairs = _with_words(
        with_empty_intervals, sections.select("doc_id", "text_hash", "section", "words")
    )
    return materialize(
        pairs.mapInArrow(partial(_verify_candidates, search, False), _OUTCOME_SCHEMA)
    )


def _prefix_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each probe section (``seeks``) with every earlier section that shares one of its prefix shingles.

    Near duplicates share many prefix shingles. A pair is emitted only for the smallest, to avoid duplicate pairs.
    """
    key_cols = ["doc_id", "section"]
    probe_prefixes = prefixes.filter("seeks")
    probe_shingles = materialize(
        probe_prefixes.select(F.explode("shingle").alias("shingle")).distinct()
    )
    source_shingles = prefixes.filter("NOT seeks").select(
        *key_cols, F.explode("shingle").alias("shingle")
    )
    smaller_shingles = F.expr(
        "slice(prefix, 1, int(array_position(prefix, shingle)) - 1)"
    )
    sources = (
        join_skewed(source_shingles, probe_shingles, ["shingle"], "inner")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set("shingle")).alias("prefix"))
        .withColumn("shingle", F.explode("prefix"))
        .select(
            "shingle",
            F.struct(*key_cols).alias("source"),
            smaller_shingles.alias("source_lesser"),
        )
    )
    exploded = probe_prefixes.select(
        *key_cols,
        F.sort_array("shingle").alias("prefix"),
        F.inline(F.arrays_zip(*_PREFIX_ARRAY_COLUMNS)),
    )
    probes = exploded.withColumn("lesser", smaller_shingles).drop("prefix")
    # Each probe row is weighted by its shingle's frequency, so hot keys are salted by the number of pairs they produce.
    pairs = join_salted(
        probes, sources.hint("merge"), ["shingle"], "inner", key_counts=probes
    )
    return pairs.filter(
        "source.doc_id < doc_id AND NOT arrays_overlap(lesser, source_lesser)"
    ).select(*key_cols, "source")


def _choose_prefixes(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pylist_cols = ["doc_id", "text_hash", "section", "words", "cuts"]
    for batch in batches:
        sections = batch.select(pylist_cols).to_pylist()
        for name in batch.drop_columns(pylist_cols).column_names:
            values = batch[name].flatten().to_numpy(zero_copy_only=False)
            for section, section_values in zip(
                sections,
                np.split(values, batch[name].value_lengths().to_numpy().cumsum()),
            ):
                section[name] = section_values
        if rows := [row for section in sections for row in _prefixes(search, section)]:
            yield pa.RecordBatch.from_pylist(rows, _PREFIX_ARROW_SCHEMA)


def _prefixes(search: PassageSearchConfig, section: dict) -> Iterator[dict]:
    """Yield a section's probe prefix (``seeks``) for finding earlier sections, and its index prefix for later ones."""
    width = search.width
    offset = section["section"] * WINDOWS_PER_SECTION
    words = section["words"].split()[
        offset - search.surroundings(section["section"]).start :
    ]
    hashes = shingle_hashes(words, search.shingle_words)
    positions = Hashes(hashes).places_in(Hashes(section["shingle"].view(np.uint64)))
    counts = np.where(positions >= 0, section["row_count"][positions], 0)
    is_unresolved = np.zeros(WINDOWS_PER_SECTION, bool)
    is_unresolved[section["open_starts"] - offset] = True
    is_unresolved[section["copies"] - offset] = False
    for is_probe, direction in ((True, "earlier"), (False, "later")):
        is_shared = (positions >= 0) & section[direction][positions]
        starts = filter_windows_by_overlap(
            hashes, is_shared, is_unresolved.nonzero()[0], width, search.similarity
        )
        if is_probe and len(starts):
            starts = _filter_candidate_windows(search, section, is_shared, starts)
        if len(starts):
            prefix_idx = rarest_shingles(
                hashes, counts, starts, width, search.similarity
            )
            prefix_idx = prefix_idx[is_shared[prefix_idx]]
            prefix_fields = {
                "shingle": hashes[prefix_idx].view(np.int64).tolist(),
                "row_count": counts[prefix_idx].tolist(),
            }
            yield {
                "doc_id": section["doc_id"],
                "section": section["section"],
                "seeks": is_probe,
                **prefix_fields,
            }


def _filter_candidate_windows(
    search: PassageSearchConfig,
    section: dict,
    is_shared: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Keep windows whose shared shingles include an untried one and span a word not yet marked for removal."""
    offset, (shared_idx,) = (
        section["section"] * WINDOWS_PER_SECTION,
        is_shared.nonzero(),
    )
    untried = np.zeros(len(is_shared), bool)
    is_retained = np.ones(len(is_shared) + search.shingle_words, bool)
    untried[section["untried"]] = True
    for start, end in section["cuts"]:
        is_retained[max(start - offset, 0) : end - offset] = False
    first = shared_idx[shared_idx.searchsorted(starts)]
    last = shared_idx[shared_idx.searchsorted(starts + search.width) - 1]
    retained_before = is_retained.cumsum() - is_retained
    has_retained_word = (
        retained_before[last + search.shingle_words] > retained_before[first]
    )
    return starts[
        has_retained_word
        & (sliding_window_sums(untried & is_shared, search.width)[starts] > 0)
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "text_hash", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
        .drop("passage")
    )
