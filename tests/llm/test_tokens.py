"""Tests for BPE against unchunked tiktoken encoding, and for the length histogram against a Python reference."""

import base64
import math
import os
import random
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm.bpe import DEFAULT_RANK_FILE, Tokenizer, split_at_safe_boundaries
from adtally.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import carried_rows, documents, random_text
from tests.support.compare import assert_same_rows

# The published pre-tokenization regex for the rank file.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [*"aZé字7٣ \n\t 　\x1c\x85!'.😀\0", "'s", "'ll", "  ", "<|endoftext|>"]


def make_corpus():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(200)
    ]
    texts += [None, "", "a" * 20_000, "字" * 5000, random_text(rng, 30_000)]
    return [*enumerate(texts), (None, "no id"), (None, "no id")]


ROWS = make_corpus()


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 6))
def test_chunking_never_splits_a_pretoken(text, length):
    pieces = [
        piece
        for chunk in split_at_safe_boundaries(text, length)
        for piece in regex.findall(PRETOKENIZER_PATTERN, chunk)
    ]
    assert pieces == regex.findall(PRETOKENIZER_PATTERN, text)


@pytest.mark.parametrize("chunk_length", [3, 65_536])
def test_token_ids_match_unchunked_encoding_and_round_trip(spark, encode, chunk_length):
    result = Tokenizer(chunk_length=chunk_length).round_trip(documents(spark, ROWS))
    rows = carried_rows(result, ["token_ids", "decoded"])
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row["token_ids"] == encode(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_round_trip_handles_long_whitespace_run_and_invalid_utf8(spark):
    # The second text is intentionally invalid UTF-8.
    texts = F.array(
        F.concat(F.lit("a"), F.repeat(F.lit(" "), 1_200_000), F.lit("b")),
        F.lit(b"a\xff").cast("string"),
    )
    result = Tokenizer().round_trip(
        spark.range(1).select(F.explode(texts).alias("text"))
    )
    assert result.select("decoded").toArrow()[0].to_pylist() == [
        b"a" + b" " * 1_200_000 + b"b",
        "a�".encode(),
    ]


def test_decode_returns_raw_bytes_for_partial_character(spark):
    tokenizer = Tokenizer()
    encoded = tokenizer.encode(documents(spark, [(1, "😀"), (2, "none")]))
    truncated = encoded.withColumn(
        "token_ids", F.when(F.col("doc_id") == 1, F.slice("token_ids", 1, 1))
    )
    assert_same_rows(
        tokenizer.decode(truncated).select("doc_id", "decoded"),
        [(1, "😀".encode()[:3]), (2, b"")],
    )


def test_histogram_quantiles_and_truncated_totals_match_reference(spark, encode):
    lengths = sorted(len(encode(text)) for _, text in ROWS)
    histogram = length_histogram(documents(spark, ROWS), Tokenizer())

    def count_kept_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def make_expected_row(n):
        tail = [length for length in lengths if length >= n]
        quantile = sum(length <= n for length in lengths) / len(lengths)
        return (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            len(lengths),
            sum(lengths),
            quantile,
            count_kept_tokens(n),
        )

    assert_same_rows(histogram, map(make_expected_row, set(lengths)))
    probabilities = [0.01, 0.5, 0.99, 1.0]
    limits = [0, 1, 37, 4096, 10**9]
    quantiles = [(p, lengths[math.ceil(p * len(lengths)) - 1]) for p in probabilities]
    assert_same_rows(length_quantiles(histogram, probabilities), quantiles)
    totals = [
        (
            n,
            sum(length > n for length in lengths),
            count_kept_tokens(n),
            sum(lengths) - count_kept_tokens(n),
        )
        for n in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), totals)


def test_empty_corpus_has_null_quantiles_and_zero_totals(spark):
    histogram = length_histogram(documents(spark, []), Tokenizer())
    assert_same_rows(length_quantiles(histogram, [0.5]), [(0.5, None)])
    assert_same_rows(truncated_totals(histogram, [8]), [(8, 0, 0, 0)])
