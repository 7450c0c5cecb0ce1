"""SparkSession setup, partition tuning and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance settings only; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task that writes a few month partitions keep a file open for each, to avoid sorting wide rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    # Backfills, streams and fitting loops repeat the same plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression costs more than planning the mart queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Fact tables take about 20x their Parquet size in memory, so use one shuffle partition per few megabytes on disk.
FILE_BYTES_PER_PARTITION_SETTING = "spark.adtally.fileBytesPerPartition"
DEFAULT_FILE_BYTES_PER_PARTITION = 4 * 1024 * 1024
MAX_PARTITIONS = 20_000

_PARTITIONS_PER_SCAN = 4
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_PARTITIONS_SETTING = "spark.adtally.fittedPartitions"


def build_session(
    name: str = "adtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster configuration override the recommended settings."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def tune_partitions_for_size(spark: SparkSession, file_bytes: int) -> None:
    """Tune scan and shuffle partitions for a fact table of this size, so sorts and aggregations stay in memory.

    Does nothing if the table fits in one scan task and the existing shuffle partitions, and never overrides the
    caller's settings. Adaptive query execution coalesces the extra partitions in smaller shuffles.
    """
    conf = spark.conf
    partition_bytes = int(
        conf.get(
            FILE_BYTES_PER_PARTITION_SETTING, str(DEFAULT_FILE_BYTES_PER_PARTITION)
        )
    )
    required = min(file_bytes // partition_bytes, MAX_PARTITIONS)
    current = conf.get(_PARTITIONS_SETTING, None)
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if required > min(shuffle_partitions, _PARTITIONS_PER_SCAN):
        _apply_default_settings(
            spark,
            {
                **RECOMMENDED_SETTINGS,
                _SCAN_BYTES_SETTING: str(_PARTITIONS_PER_SCAN * partition_bytes),
            },
        )
    if required <= shuffle_partitions:
        return
    if current is None or (
        current == conf.get(_AUTO_PARTITIONS_SETTING, None) and int(current) < required
    ):
        conf.set(_AUTO_PARTITIONS_SETTING, str(required))
        conf.set(_PARTITIONS_SETTING, str(required))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle executors.

    Results are returned in submission order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
