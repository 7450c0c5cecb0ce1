"""Read and write results as plain Parquet, in a folder or as a catalog table."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from adtally.sources.files import list_names
from adtally.sources.schemas import SchemaError, check_schema
from adtally.sources.workspace import materialize

CATALOG_PREFIX = "catalog:"
WRITE_MODES = ("append", "overwrite")


def catalog_name(location: str) -> str | None:
    """Return the name from a ``catalog:<name>`` location, or ``None`` for a folder path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def table_in(location: str, name: str) -> str:
    """Return the location of a table within a folder or catalog database."""
    return f"{location}.{name}" if catalog_name(location) else f"{location}/{name}"


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stored table. Passing ``schema`` sets the column order and allows reading an empty folder."""
    if name := catalog_name(location):
        df = spark.table(name)
    else:
        df = (spark.read.schema(schema) if schema else spark.read).parquet(location)
    return df.selectExpr(*schema.names) if schema else df


def write_table(
    frame: DataFrame,
    target: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    plain: Sequence[str] = (),
) -> DataFrame:
    """Append to or overwrite a table, matching columns by name, and return the stored table.

    An overwrite leaves existing data intact until all new rows have been computed and written.
    Dictionary encoding is disabled for the ``plain`` columns; see ``table_writer``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = frame.sparkSession
    name = catalog_name(target)
    is_replace = mode == "overwrite" and bool(
        spark.catalog.tableExists(name) if name else list_names(spark, target)
    )
    if is_replace and partition_by and not name:
        _overwrite_partitions(frame, target, partition_by, plain)
    else:
        if not name:
            _validate_overwrite_target(frame, target, partition_by)
        # A full overwrite deletes the existing data before running the query, so materialize the result first.
        writer = (
            table_writer(materialize(frame) if is_replace else frame, plain)
            .mode(mode)
            .partitionBy(*partition_by)
        )
        (writer.saveAsTable if name else writer.save)(name or target, "parquet")
    return read_table(spark, target, frame.schema)


def replace_partitions(
    frame: DataFrame, folder: str, *partition_by: str, plain: Sequence[str] = ()
) -> None:
    """Dynamically overwrite only the partitions present in ``frame``. Spark stages them until the job commits."""
    _validate_overwrite_target(frame, folder, partition_by)
    writer = table_writer(frame, plain).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, "overwrite")


def table_writer(frame: DataFrame, plain: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the session configures another codec.

    ``plain`` lists the columns to write without dictionary encoding. Use it for columns whose values repeat
    mostly in nearby rows, where a dictionary only increases file size.
    """
    codec = frame.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return frame.write.options(
        compression=codec,
        **{f"parquet.enable.dictionary#{name}": "false" for name in plain},
    )


def cluster_for_writing(frame: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits partitions too large for one task."""
    return frame.hint("rebalance", partition_by)


def _overwrite_partitions(
    frame: DataFrame, folder: str, partition_by: Sequence[str], plain: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``frame``, then truncate the remaining ones."""
    spark = frame.sparkSession
    old_files = set(read_table(spark, folder, frame.schema).inputFiles())
    replace_partitions(frame, folder, *partition_by, plain=plain)
    stale_files = old_files.intersection(
        read_table(spark, folder, frame.schema).inputFiles()
    )
    for partition_path in sorted(
        {unquote(file).rpartition("/")[0] for file in stale_files}
    ):
        frame.drop(*partition_by).limit(0).write.parquet(partition_path, "overwrite")


def _validate_overwrite_target(
    frame: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Raise ``SchemaError`` if the folder's contents do not match this table's partition layout and schema.

    This guards against a mistyped target. Only one path down to a data file is checked, to avoid listing a large table.
    """
    spark, path = frame.sparkSession, folder
    for prefix in [*(f"{column}=" for column in partition_by), "part-"]:
        names = list_names(spark, path)
        if not names:
            return
        if unexpected_names := [name for name in names if not name.startswith(prefix)]:
            raise SchemaError(
                f"{path} holds {unexpected_names[0]}, which is not part of this table"
            )
        path = f"{path}/{names[0]}"
    existing_schema = spark.read.parquet(path).schema
    new_schema = frame.drop(*partition_by).schema
    if set(existing_schema.names) != set(new_schema.names):
        raise SchemaError(
            f"{folder} holds another table, with the columns {', '.join(existing_schema.names)}"
        )
    check_schema(folder, existing_schema, new_schema)
