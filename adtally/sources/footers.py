"""Validate every Parquet file of a table against the declared schema.

Spark infers a table's schema from one file and returns nulls for columns missing from other files. This
module checks all footers on the executors using Spark's own readers, so it works on any supported file system.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from pathlib import PurePosixPath
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adtally.sources.schemas import SCHEMAS, SchemaError, check_schema

# Per-type defaults for a column that is missing from a file, chosen far outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001L",
    "date": "DATE '+987654-03-21'",
    "decimal(18,2)": "-9999999999987654.32BD",
    "string": "'\U0010fffd no such column'",
}


def read_with_schema_check(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table's declared columns. On a mismatch, raise ``SchemaError`` with the table, column and file."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    files = sorted(df.inputFiles())
    if not files:
        return df
    # Partition columns are encoded in folder names and are not stored in the data files.
    relative_path = files[0].rpartition(PurePosixPath(path).name)[2]
    expected = StructType(
        [field for field in SCHEMAS[table] if f"/{field.name}=" not in relative_path]
    )
    _check_types(spark, table, expected, files, [path])
    if len(files) > 1:
        # Predicate pushdown skips row groups whose statistics exclude every sentinel, so valid files are not scanned.
        sentinel_df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
        flagged_files = sentinel_df.filter(
            reduce(or_, map(_is_sentinel, expected))
        ).select("_metadata.file_path")
        for (file,) in flagged_files.distinct().collect():
            _check_types(spark, table, expected, [file])
    return df


def schema_with_sentinels(table: str) -> StructType:
    """Return the declared schema with a sentinel as each column's default value."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _sentinel_literal(f)}
            )
            for f in SCHEMAS[table]
        ]
    )


def fail_on_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Wrap each column so that evaluating it raises an error if it is missing from the source file.

    ``df`` must have been read with ``schema_with_sentinels``.
    """

    def require_column(field: StructField) -> Column:
        message = F.concat(
            F.lit(f"{table}.{field.name} is missing in "), "_metadata.file_path"
        )
        return (
            F.when(_is_sentinel(field), F.raise_error(message))
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    return df.select(*map(require_column, SCHEMAS[table]))


def _sentinel_literal(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_sentinel_literal(field))


def _check_types(
    spark: SparkSession,
    table: str,
    expected: StructType,
    files: Sequence[str],
    paths: Sequence[str] = (),
) -> None:
    """Validate the merged schema of ``files``, bisecting on failure to find the mismatched file.

    ``paths`` is an optional shorter list that covers the same files, such as their root folder.
    """
    paths = paths or [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(file)) for file in files
    ]
    try:
        check_schema(
            table, spark.read.parquet(*paths, mergeSchema=True).schema, expected
        )
        return
    except SchemaError as error:
        if len(files) == 1:
            raise SchemaError(f"{error} in {files[0]}") from None
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    _check_types(spark, table, expected, files[: len(files) // 2])
    _check_types(spark, table, expected, files[len(files) // 2 :])
