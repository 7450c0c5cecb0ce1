"""Helpers for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' temporary columns, plus two that require escaping.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "Copies",
        "copy",
        "row",
        "rank",
        "digest",
        "slot",
        "bits",
        "best",
        "site",
        "listed",
        "kept",
        "pair",
    ),
    *(
        "features",
        "fingerprint",
        "spans",
        "cuts",
        "size",
        "position",
        "row_count",
        "_salt",
        "_slices",
        "_other_site",
    ),
    *("_other__site", "text_hash", "a.b", "c`d"),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``COLUMNS`` and ``CONFLICTING_COLUMNS`` from ``(doc_id, text[, source])`` rows."""
    padded = [(*row, "web")[:3] for row in rows]
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in padded], pa.int64()),
            "text": pa.array([row[1] for row in padded], pa.string()),
            "lang": pa.nulls(len(padded), pa.string()),
            "source": pa.array([row[2] for row in padded], pa.string()),
            "n_chars": pa.array(
                [None if row[1] is None else len(row[1]) for row in padded], pa.int64()
            ),
        }
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def carried_rows(result: DataFrame, added: Sequence[str] = ()) -> list[dict]:
    """Collect ``result``, asserting that it has the ``documents`` columns in order, followed by ``added``.

    Also asserts that the values of ``CONFLICTING_COLUMNS`` are unchanged.
    """
    assert result.columns == [*COLUMNS, *CONFLICTING_COLUMNS, *added]
    rows = result.toArrow().to_pylist()
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random lowercase words."""
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(str(rng.randrange(vocabulary)) for _ in range(num_words)).translate(
        digits_to_letters
    )


def assert_matches_statement(df: DataFrame, folder: str, table: str, sql: str) -> None:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
