"""Queries that run each corpus operator on a full table from a folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.bpe import Tokenizer
from adtally.llm.exact_dedup import mark_exact_duplicates
from adtally.llm.line_dedup import drop_boilerplate
from adtally.llm.markup import host_of, extract_visible_text
from adtally.llm.mixing import plan_mix
from adtally.llm.neighbours import VectorIndex
from adtally.llm.passages import remove_repeated_passages
from adtally.llm.pii import find_personal_data
from adtally.llm.pii_kinds import PII_KINDS
from adtally.llm.quality import QualityModel, extract_features, fit_quality_model
from adtally.llm.simhash import find_near_duplicates
from adtally.llm.token_counts import length_histogram
from adtally.operators.joins import join_lookup
from adtally.sources.workspace import materialize

QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the PII found in each document.

    The counts and ``base_sha256`` cover the seed matches; ``spans`` also lists the ``n_discovered`` matches
    added by bootstrapping. Spans are formatted as ``kind:start:end``, ordered by kind and then by start.
    """

    def format_spans(spans: Column) -> Column:
        ordered = F.concat(*(filter_by_kind(spans, kind.name) for kind in PII_KINDS))
        return F.array_join(
            F.transform(
                ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(spans: Column, name: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == name)

    findings = find_personal_data(read_corpus_table(spark, folder)).documents
    return findings.withColumn(
        "seeds", F.filter("spans", lambda span: span["seed"])
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(F.col("seeds"), kind.name))
            .cast("long")
            .alias(f"n_{kind.name}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(F.col("seeds")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("seeds")).cast("long").alias("n_discovered"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_corpus_table(spark, folder).select("doc_id", "text", "source"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = Tokenizer().round_trip(read_corpus_table(spark, folder))
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact histogram of document token counts, with quantiles and the tokens left per context limit."""
    return length_histogram(read_corpus_table(spark, folder), Tokenizer())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component at Hamming radius 2."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among those with the same whitespace-normalised text."""
    marked = mark_exact_duplicates(read_corpus_table(spark, folder))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text, dropping lines that appear on more than 10% of its host's pages."""
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(materialize(pages))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% ``held_out`` split."""
    features, model = learn_quality(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    scored = features.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(F.col("features")).alias("score"),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.withColumns(
        {"predicted": predicted, "class_prior": F.lit(model.prior)}
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their positions."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """Return the materialized ``doc_id, features`` of all documents, and a model fitted with quality 1 as positive.

    Labels in the 20% held-out split are ignored, as are labels with quality 0 or null.
    """
    features = materialize(extract_features(docs))
    trusted_ids = labels.filter((F.col("quality") == 1) & ~_is_held_out()).select(
        "doc_id"
    )
    return features, fit_quality_model(
        join_lookup(features, trusted_ids, ["doc_id"], "left_semi"), features
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens``, and the SHA-256 of the space-joined ``token_ids`` and of the ``decoded`` bytes."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
