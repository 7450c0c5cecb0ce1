"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass inserts each text's hash into a counting Bloom filter and keeps the cells with a count above one.
The second pass probes those cells. A row with any cell counted only once is guaranteed unique and skips the
shuffle; only the remaining candidates are shuffled and compared by SHA-256.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts all
match. Each group keeps the longest original text, breaking ties by the smallest ``doc_id`` (nulls last). If rows
tie on both, as identical rows do, exactly one is kept.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.text import WHITESPACE_PATTERN, text_or_empty
from adtally.operators.joins import join_skewed, unique_column_name
from adtally.sources.workspace import materialize

# Maximum average number of set cells per 64-bit word after folding. A denser filter gives too many false positives.
_CELLS_PER_WORD = 10


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter sizing. These settings affect how many rows are shuffled, but never the result.

    Attributes:
        cells_per_row: Counting filter cells per input row. At 16, about 1% of unique rows are false positives
            and are shuffled unnecessarily.
        probes: Cells per hash. They share one 64-bit word, so a single lookup retrieves them all.
        max_words: Maximum number of 64-bit words per broadcast. Cells with a count above one are folded into
            shards of at most this size. A larger corpus gets more shards, so the false positive rate stays bounded.
    """

    cells_per_row: int = 16
    probes: int = 3
    max_words: int = 1 << 22

    def split(self, df: DataFrame, digest_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``digest_col`` into guaranteed unique rows and duplicate candidates."""
        word_idx = F.pmod(
            F.xxhash64(digest_col),
            max(1, math.ceil(df.count() * self.cells_per_row / 64)),
        )
        cells = [
            word_idx * 64 + F.pmod(F.xxhash64(F.lit(probe), digest_col), 64)
            for probe in range(self.probes)
        ]
        mask = reduce(lambda left, right: left.bitwiseOR(right), map(_bit_mask, cells))
        slot_col = unique_column_name(df, "slot")
        bits_col = unique_column_name(df, "bits")

        cell_counts = (
            df.select(F.explode(F.array_distinct(F.array(*cells))).alias("cell"))
            .groupBy("cell")
            .count()
        )
        repeated_cells = materialize(cell_counts.filter("count > 1").select("cell"))
        n_slots = self.max_words * max(
            1, math.ceil(repeated_cells.count() / (self.max_words * _CELLS_PER_WORD))
        )
        cells_by_slot = repeated_cells.groupBy(
            (F.shiftright("cell", 6) % n_slots).alias(slot_col)
        )
        filter_words = cells_by_slot.agg(
            F.bit_or(_bit_mask(F.col("cell"))).alias(bits_col)
        )

        probed = self._with_words(
            df.withColumn(slot_col, word_idx % n_slots), filter_words, slot_col, n_slots
        )
        is_candidate = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(~is_candidate).drop(slot_col, bits_col), probed.filter(
            is_candidate
        ).drop(slot_col, bits_col)

    def _with_words(
        self, df: DataFrame, filter_words: DataFrame, slot_col: str, n_slots: int
    ) -> DataFrame:
        """Join each row to its Bloom filter word, broadcasting one shard at a time to avoid a shuffle.

        With multiple shards, rows are first sorted by slot within each partition and materialized. Parquet page
        statistics then let each shard's join read only the rows in its slot range.
        """
        filter_words = materialize(filter_words.sortWithinPartitions(slot_col))
        if n_slots == self.max_words:
            return df.join(F.broadcast(filter_words), slot_col, "left")
        df = materialize(df.sortWithinPartitions(slot_col))
        shard_predicates = (
            F.col(slot_col).between(start, start + self.max_words - 1)
            for start in range(0, n_slots, self.max_words)
        )
        probed = (
            df.filter(in_shard).join(
                F.broadcast(filter_words.filter(in_shard)), slot_col, "left"
            )
            for in_shard in shard_predicates
        )
        return reduce(DataFrame.union, map(materialize, probed))


def mark_exact_duplicates(
    docs: DataFrame, bloom: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the binary text ``digest`` for each input row.

    The texts are scanned once; both passes read the materialized digests.
    """
    sort_key = _dedup_sort_key().withField("row", F.monotonically_increasing_id())
    digests = materialize(
        docs.select("doc_id", _digest().alias("digest"), sort_key.alias("rank"))
    )
    unique, candidates = bloom.split(digests, "digest")
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("rank").alias("best"), F.count("*").alias("row_count")
        )
    )
    candidates_with_groups = join_skewed(
        candidates, groups, ["digest"], "inner", key_counts=groups
    )
    singletons = unique.withColumns({"best": F.col("rank"), "row_count": F.lit(1)})
    return singletons.unionByName(candidates_with_groups).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("row_count").alias("group_size"),
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, bloom: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Deduplicate documents, preserving all columns. Each task shuffles one text per candidate group."""
    digest_col = unique_column_name(docs, "digest")
    unique, candidates = bloom.split(docs.withColumn(digest_col, _digest()), digest_col)
    deduplicated = (
        candidates.groupBy(digest_col)
        .agg(F.min_by(F.struct("*"), _dedup_sort_key()).alias("best"))
        .select("best.*")
    )
    return unique.union(deduplicated).drop(digest_col)


def _digest() -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), f"{WHITESPACE_PATTERN}+", ""), 256)
    )


def _dedup_sort_key() -> Column:
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
    )


def _bit_mask(cell: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))
