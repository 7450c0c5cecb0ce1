"""Tests for the quality classifier, trained without negative labels and evaluated on held-out documents."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.llm.quality import extract_features, fit_quality_model, filter_by_quality
from adtally.llm.queries import quality_scores
from tests.llm.corpus import carried_rows, documents, random_text
from tests.support.compare import assert_same_rows


def make_quality_sample(rng: random.Random, is_good: bool) -> str:
    """Return random prose, corrupted in one of three ways unless ``is_good`` is true."""
    words = random_text(rng, rng.randint(30, 300)).split()
    corrupted_texts = [
        " $$$ ".join(words),
        " ".join(words).upper(),
        " ".join(words[:3] * 40),
    ]
    return " ".join(words) if is_good else rng.choice(corrupted_texts)


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_estimates_class_prior_and_rejects_unseen_low_quality_documents(spark, prior):
    rng = random.Random(6)

    def make_features(labels):
        return extract_features(
            documents(
                spark,
                (
                    (n, make_quality_sample(rng, is_good))
                    for n, is_good in enumerate(labels)
                ),
            )
        )

    model = fit_quality_model(
        make_features([True] * 300),
        make_features(n < 1000 * prior for n in range(1000)),
        500,
    )
    assert model.prior == pytest.approx(prior, abs=0.05)

    good_rows = [(n, make_quality_sample(rng, True)) for n in range(50)]
    good_rows += [
        good_rows[0],
        (None, good_rows[1][1]),
        (60, random_text(rng, 200_000)),
    ]
    bad_rows = [(100 + n, make_quality_sample(rng, False)) for n in range(50)] + [
        (200, None),
        (201, ""),
        (202, " \n"),
    ]
    accepted_rows = carried_rows(
        filter_by_quality(documents(spark, good_rows + bad_rows), model, 0.3)
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in accepted_rows], good_rows)


def test_accepts_any_text_with_words_when_trained_without_positive_examples(spark):
    features_df = extract_features(documents(spark, [(1, "$$$ $$$"), (2, None)]))
    model = fit_quality_model(features_df.limit(0), features_df)
    assert_same_rows(
        features_df.select("doc_id", model.score(F.col("features"))),
        [(1, 1.0), (2, 0.0)],
    )


def test_classifies_sample_accurately_without_held_out_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    labels["quality"] = [
        1 - quality if doc_id in held_out else quality
        for doc_id, quality in true_labels.items()
    ]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_tables}/documents.parquet"),
        tmp_path / "documents.parquet",
    )

    scores = quality_scores(spark, str(tmp_path)).collect()
    assert_same_rows(scores, quality_scores(spark, sample_tables))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert {row.doc_id for row in scores if row.held_out} & set(true_labels) == held_out
    assert sum(
        row.predicted == true_labels[row.doc_id]
        for row in scores
        if row.doc_id in held_out
    ) >= 0.97 * len(held_out)
