"""Pre-filtering of potential duplicates, so that only candidate rows are shuffled and compared.

A screen is a bounded-size bitmap of key hashes, like a single-hash Bloom filter. It has no false negatives.
Its false positive rate grows as the bitmap fills, so candidates always need an exact comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import broadcast_limit, unique_column_name
from adtally.sources.workspace import materialize

# Bytes counted against the broadcast limit for each bitmap word.
_WORD_BYTES = 16


class Screen:
    """Probabilistic membership filter that tests whether a row's ``key`` is definitely absent or possibly present."""

    def __init__(self, hashes: DataFrame, key: Sequence[str]) -> None:
        self._key = key
        self._words = max(broadcast_limit(hashes) // _WORD_BYTES, 1)
        word_index, bit_index = self._place(F.col("hash"))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        self._bitmap = materialize(
            hashes.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )

    @classmethod
    def of_keys(cls, df: DataFrame, key: Sequence[str]) -> "Screen":
        """Build a screen from all keys in ``df``."""
        return cls(df.select(F.xxhash64(*key).alias("hash")), key)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Sequence[str]) -> "Screen":
        """Build a screen from the duplicate keys in ``df``, treating nulls as equal. Only hashes are shuffled."""
        return cls(
            df.groupBy(F.xxhash64(*key).alias("hash")).count().filter("count > 1"), key
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches.

        Rows with the same key stay together. Key column types must match those used to build the screen.
        """
        word_index, bit_index = self._place(F.xxhash64(*self._key))
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        joined = df.join(
            F.broadcast(self._bitmap.toDF(word_col, bits_col)),
            word_index == F.col(word_col),
            "left",
        )
        is_candidate = F.getbit(F.coalesce(bits_col, F.lit(0)), bit_index) == 1
        return joined.filter(~is_candidate).drop(word_col, bits_col), joined.filter(
            is_candidate
        ).drop(word_col, bits_col)

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        return F.pmod(
            F.shiftright(key_hash, 6), F.lit(self._words)
        ), key_hash.bitwiseAND(63).cast("int")
