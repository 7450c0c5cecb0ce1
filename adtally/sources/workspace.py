"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.files import make_work_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_target_location(spark: SparkSession, name: str) -> str:
    """Return a unique output path in the shared folder, for jobs run without an explicit target."""
    return f"{get_shared_folder(spark)}/adtally-{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. The files last until the application exits.

    Like ``checkpoint()``, this truncates the lineage. It also allows column pruning downstream and gives
    the planner the actual table size, which determines whether the table can be broadcast.
    """
    spark = frame.sparkSession
    path = f"{_get_work_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it completes, instead of waiting for garbage collection.

    A materialized step no longer needs its shuffle files, so a pipeline keeps only one step's files on disk at a time.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_work_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _work_folders:
        _work_folders[app_id, parent] = make_work_folder(spark, parent)
    return _work_folders[app_id, parent]
