"""Token count statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and the effect of any
context limit are then derived from suffix sums without rescanning the text. A corpus of T tokens has fewer
than sqrt(2T) + 1 distinct lengths.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bpe import Tokenizer
from adtally.operators.ranking import with_positions
from adtally.sources.workspace import materialize


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct ``n_tokens``. All documents are counted; null and empty texts have length 0.

    The other columns are:

    - ``documents`` of that length, and the suffix sums ``documents_at_least`` and ``tokens_at_least``;
    - ``total_documents`` and ``total_tokens`` of the corpus;
    - ``quantile``, the fraction of documents of at most that length;
    - ``truncated_tokens``, the tokens remaining if every document is truncated to that length. Down to the next
      observed length, it decreases by ``documents_at_least`` for each token removed from the limit.
    """
    length = F.col("n_tokens")
    docs_at_least = F.col("running_documents")
    bins = (
        tokenizer.count(docs.select("text"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("documents"))
    )
    bins = materialize(bins.withColumn("tokens", length * F.col("documents")))
    return with_positions(bins, [], [length.desc()], ["documents", "tokens"]).select(
        "n_tokens",
        "documents",
        docs_at_least.alias("documents_at_least"),
        F.col("running_tokens").alias("tokens_at_least"),
        "total_documents",
        "total_tokens",
        (
            (F.col("total_documents") - docs_at_least + F.col("documents"))
            / F.col("total_documents")
        ).alias("quantile"),
        (
            F.col("total_tokens") - F.col("running_tokens") + length * docs_at_least
        ).alias("truncated_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of the documents, or null for an empty corpus."""
    total_docs = histogram.agg(F.max("total_documents")).first()[0] or 0
    docs_at_most = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
    )

    def build_quantile(prob: float) -> Column:
        reached = docs_at_most >= math.ceil(Fraction(str(prob)) * total_docs)
        return F.struct(
            F.lit(float(prob)).alias("share"),
            F.min(F.when(reached, F.col("n_tokens"))).alias("n_tokens"),
        )

    return _as_rows(histogram, [build_quantile(prob) for prob in probabilities])


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_cut`` after truncating to each ``context_limit``."""

    def get_suffix_sum(column: str, limit: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("n_tokens") > limit, F.col(column))), F.lit(0)
        )

    def build_truncation_stats(limit: int) -> Column:
        documents_cut = get_suffix_sum("documents_at_least", limit)
        tokens_cut = get_suffix_sum("tokens_at_least", limit) - limit * documents_cut
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            documents_cut.alias("documents_cut"),
            (get_suffix_sum("tokens_at_least", 0) - tokens_cut).alias("tokens_kept"),
            tokens_cut.alias("tokens_cut"),
        )

    return _as_rows(histogram, [build_truncation_stats(limit) for limit in limits])


def _as_rows(histogram: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    return histogram.agg(F.array(*agg_structs).alias("answers")).select(
        F.inline("answers")
    )
