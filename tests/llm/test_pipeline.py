"""Tests for each pipeline stage, and for every query on empty tables."""

import hashlib
import random
import subprocess
import sys
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from adtally.llm import queries
from adtally.sources.workspace import materialize
from tests.llm.corpus import carried_rows, documents, random_text

QUERIES = [
    *(
        queries.personal_data,
        queries.nearest_neighbours,
        queries.source_mix,
        queries.bpe_round_trip,
    ),
    *(
        queries.token_lengths,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.pages_without_boilerplate,
    ),
    *(queries.quality_scores, queries.documents_without_repeats, corpus_pipeline.run),
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    bodies = {n: random_text(rng, rng.randint(80, 200)) for n in [*range(150), None]}
    bodies[149] = random_text(rng, 20_000)
    good_rows = [
        (n, f"{body}\nall rights reserved", ["a", "b", None][(n or 0) % 3])
        for n, body in bodies.items()
    ]
    duplicate_rows = [good_rows[0], (200, good_rows[1][1].replace(" ", "  ", 1), "a")]
    # Intentionally corrupted, low-quality documents.
    bad_rows = [
        (300 + n, random_text(rng, 100).replace(" ", "### "), "a") for n in range(30)
    ] + [(400, None), (401, "")]
    labels = pa.table(
        {"doc_id": [*range(100), 300, None], "quality": [1] * 100 + [None, 1]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    results = [documents(spark, good_rows + duplicate_rows + bad_rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    filtered, cleaned, deduplicated, mixed = map(carried_rows, results[1:5])

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert (
        count_ids(filtered)
        == Counter(row[0] for row in good_rows + duplicate_rows)
        == count_ids(cleaned)
    )
    assert all(
        "rights" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in cleaned
    )
    assert (
        len(deduplicated) == len(bodies)
        and {row["doc_id"]: row["text"] for row in deduplicated} == bodies
    )
    assert 1 < max(count_ids(mixed).values()) <= 3
    encoded = results[-1].collect()
    assert count_ids(encoded) == count_ids(mixed)
    for row in encoded:
        assert row.n_tokens == len(row.token_ids) > 0
        assert (
            row.decoded_sha256
            == hashlib.sha256(bodies[row.doc_id].encode()).hexdigest()
        )


def test_queries_handle_empty_tables_and_do_not_require_library_on_executors(
    spark, small_tables, tmp_path, monkeypatch
):
    def capture_task(serializer, task, dumps=CloudPickleSerializer.dumps):
        (tmp_path / f"{uuid.uuid4()}.task").write_bytes(
            payload := dumps(serializer, task)
        )
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_task)
    for table in ("documents", "embeddings", "pages", "labels"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        ) == [[]] * len(QUERIES)

    task_files = list(tmp_path.glob("*.task"))
    script = "import pickle, sys; sys.modules['adtally'] = None; [pickle.load(open(f, 'rb')) for f in sys.argv[1:]]"
    assert (
        task_files
        and subprocess.run(
            [sys.executable, "-c", script, *task_files], check=False
        ).returncode
        == 0
    )
