"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids match tiktoken's output for the full text without special tokens. Long texts are chunked at the split
pattern's own boundaries, which limits memory per call without changing the ids. Rows are processed
independently, so there is no shuffle, and null ids and duplicate rows need no special handling.
"""

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.rows import limit_arrow_batch_size
from adtally.llm.text import text_or_empty
from adtally.operators.joins import unique_column_name

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the rank files. The extra \s++$ alternative matches what the next one would, but
# avoids the backtracking that overflows tiktoken's stack on very long runs of whitespace.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Unicode whitespace. Excludes four separator control characters matched by Python's \s but not the split pattern's.
_SPACE = r"[^\S\x1c-\x1f]"

# Boundaries that no match of the split pattern crosses: at the start of a whitespace run, before its last
# character, and between a run of ASCII letters or digits and an ASCII character of another class.
_SAFE_BOUNDARY = re.compile(
    rf"(?<!{_SPACE})(?={_SPACE})|(?<={_SPACE})(?={_SPACE}[\S\x1c-\x1f])"
    r"|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])"
)


def split_at_safe_boundaries(text: str, chunk_length: int) -> Iterator[str]:
    """Yield chunks of ``text``, each ending at the first safe boundary after ``chunk_length`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_length)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class _Codec:
    """Per-task wrapper that applies a tiktoken encoding to Arrow batches."""

    def __init__(self, rank_lines: bytes, chunk_length: int) -> None:
        entries = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._chunk_length = chunk_length

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [sum(map(len, chunks)) for chunks in self._ids(texts)], pa.int64()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        all_chunks = [np.empty(0, np.uint32)]
        offsets = [0]
        for chunks in self._ids(texts):
            all_chunks += chunks
            offsets.append(offsets[-1] + sum(map(len, chunks)))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(all_chunks).view(np.int32)
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                self._bytes(row.values.to_numpy()) if row.is_valid else b""
                for row in rows
            ],
            pa.binary(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _ids(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        for text in texts.to_pylist():
            chunks = split_at_safe_boundaries(text, self._chunk_length)
            yield [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]

    def _bytes(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), self._chunk_length)
        return b"".join(
            self._encoding.decode_bytes(ids[i : i + self._chunk_length].tolist())
            for i in starts
        )


class Tokenizer:
    """Byte-level BPE tokenizer for DataFrames.

    Args:
        rank_file: Path to a ``.tiktoken`` file on the driver. Defaults to ``byte_bpe_50k.tiktoken`` in
            ``TOKENIZER_DIR``. Its contents are sent to the executors, so they do not need a local copy.
        chunk_length: Approximate number of characters or token ids per tiktoken call.
    """

    def __init__(
        self, rank_file: str | os.PathLike | None = None, chunk_length: int = 1 << 16
    ) -> None:
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}"
            )
        if chunk_length < 1:
            raise ValueError("chunk_length must be at least 1")
        self._rank_lines = Path(
            rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ).read_bytes()
        self._chunk_length = chunk_length

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text yields an empty array; invalid UTF-8 becomes U+FFFD."""
        return limit_arrow_batch_size(docs).withColumn(
            "token_ids", self._apply(_Codec.encode, _valid_text(), "array<int>")
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the number of tokens ``encode`` would produce, without returning the ids to Spark."""
        return limit_arrow_batch_size(docs).withColumn(
            "n_tokens", self._apply(_Codec.count, _valid_text(), "long")
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, which is binary because tokens may end mid-character.

        Null arrays and null ids produce no bytes. An out-of-vocabulary id raises an error.
        """
        decoded = self._apply(_Codec.decode, F.array_compact("token_ids"), "binary")
        return limit_arrow_batch_size(encoded).withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        result_col = unique_column_name(docs, "pair")
        result = self._apply(
            _Codec.round_trip,
            _valid_text(),
            "struct<token_ids: array<int>, decoded: binary>",
        )
        with_result = limit_arrow_batch_size(docs).withColumn(result_col, result)
        return with_result.withColumns(
            {name: F.col(result_col)[name] for name in ("token_ids", "decoded")}
        ).drop(result_col)

    def _apply(
        self,
        codec_method: Callable[[_Codec, pa.Array], pa.Array],
        column: Column,
        return_type: str,
    ) -> Column:
        rank_lines = self._rank_lines
        chunk_length = self._chunk_length

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(rank_lines, chunk_length)
            for batch in batches:
                yield codec_method(codec, batch)

        return F.arrow_udf(process_batches, return_type)(column)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
