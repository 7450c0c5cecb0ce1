"""Row-level utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import fits_broadcast, join_salted
from adtally.sources.workspace import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes and return ``df`` unchanged.

    A task's arrays are many times larger than its input text. An existing limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def row_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Only identical rows share a key."""
    escaped_names = (
        name.replace("`", "``") for name in docs.columns if name != "doc_id"
    )
    hashes = (F.xxhash64(F.col(f"`{name}`").cast("string")) for name in escaped_names)
    return F.struct("doc_id", F.xxhash64(*hashes).alias("content"))


def apply_row_decisions(
    docs: DataFrame, decisions: DataFrame, selections: Column
) -> DataFrame:
    """Join decisions computed on a narrow projection back to the full documents.

    ``decisions`` has one row per row of ``docs``, with its ``row_key`` as ``key``. The ``selections`` array is
    exploded into rows of the element (``pick``) and the full ``document``; an empty or null array yields no rows.
    Texts are not shuffled if the decisions are small enough to broadcast and there are no duplicate rows.
    """
    exploded = materialize(
        decisions.select("key", F.posexplode_outer(selections).alias("copy", "pick"))
    )
    keyed = docs.select(row_key(docs).alias("key"), F.struct("*").alias("document"))
    if (
        not exploded.filter("copy IS NULL OR copy = 0")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        keyed = keyed.dropDuplicates(["key"])
    selected = exploded.filter("copy IS NOT NULL").drop("copy")
    if fits_broadcast(selected):
        return keyed.join(F.broadcast(selected), "key").select("pick", "document")
    return join_salted(selected, keyed, ["key"], "inner").select("pick", "document")


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, so the result is independent of partitioning.

    The ``row_count`` input rows are prefiltered so that only about twice ``max_rows`` are shuffled.
    """
    row_count = df.count() if row_count is None else row_count
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.filter(uniform_hash * row_count < 2 * max_rows)
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
