"""Directory listings and JSON metadata logs on any Hadoop-compatible file system configured in Spark."""

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_work_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only that subfolder is deleted when Spark exits."""
    folder = f"{parent}/adtally-work-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


class Journal:
    """Append-only log of job progress, stored as sequentially numbered JSON files in a folder.

    Records are written atomically and are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._system, _ = _get_filesystem_and_path(spark, folder)

    def __len__(self) -> int:
        """Count the records by binary search over their contiguous indices, which avoids listing the folder."""

        def is_missing(index: int) -> bool:
            return not self._system.exists(self._record(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self._read(index) for index in range(len(self))]

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the journal is empty."""
        count = len(self)
        return self._read(count - 1) if count else {}

    def add(self, record: dict[str, Any]) -> None:
        """Append a record atomically by writing a hidden temp file and renaming it. Dates become ISO strings."""
        temp_path = _hadoop_path(self._spark, f"{self._folder}/_{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(json.dumps(record, default=str).encode())
        if not self._system.rename(temp_path, self._record(len(self))):
            raise OSError(
                f"could not add a record to {self._folder}; is another job writing there?"
            )

    def _record(self, index: int):
        return _hadoop_path(self._spark, f"{self._folder}/{index:010d}.json")

    def _read(self, index: int) -> dict[str, Any]:
        with closing(self._system.open(self._record(index))) as stream:
            return json.loads(stream.readAllBytes())
