"""From raw documents to training tokens: filter, clean, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <target>

Each stage takes the Spark session, the previous stage's output and the source folder. All stages except
the last preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows
and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.bpe import Tokenizer
from adtally.llm.line_dedup import drop_boilerplate
from adtally.llm.mixing import mix_documents
from adtally.llm.quality import filter_by_quality
from adtally.llm.queries import (
    QUALITY_THRESHOLD,
    learn_quality,
    read_corpus_table,
    with_token_digests,
)
from adtally.llm.simhash import drop_near_duplicates
from adtally.operators.joins import unique_column_name
from adtally.session import build_session
from adtally.sources.workspace import materialize

# A source combines many sites, so boilerplate appears in a smaller fraction of its documents than for a single host.
SOURCE_BOILERPLATE_RATIO = 0.02


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and the labels in ``sf_dir``, then drop the documents it rejects."""
    _, model = learn_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, QUALITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for the modified documents."""
    count_col = unique_column_name(docs, "dropped_lines")
    cleaned_df = drop_boilerplate(
        docs, "source", SOURCE_BOILERPLATE_RATIO, count_as=count_col
    )
    n_chars = F.when(F.col(count_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(count_col)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total size with source weights cycling 1, 2, 3. A document appears at most three times."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token IDs with SHA-256 digests of the IDs and the decoded bytes."""
    encoded_df = with_token_digests(Tokenizer().round_trip(docs))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the encoded mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
