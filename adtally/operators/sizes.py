"""Table size estimates: the planner's file-based size and the decoded in-memory size.

The two can differ widely. Sixty million repetitive rows can compress to a Parquet file of under a megabyte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_ROW_BYTES = 32
_MAX_CACHED_TABLES = 1000

# Lookup tables are reused across many joins, so cache their sizes by plan hash, file size and byte limit.
_decoded_size_cache: dict[tuple[int, int, int], int] = {}


def planned_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate without triggering a Spark job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(frame: DataFrame) -> bool:
    """Check whether the planner's file-based estimate for ``frame`` is within the auto-broadcast threshold."""
    return (
        planned_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_when_decoded(frame: DataFrame, max_bytes: int) -> bool:
    """Check whether the source tables of ``frame``, or failing that its own rows, fit in ``max_bytes`` of memory."""
    tables = _scanned_tables(frame)
    if (
        sum(map(planned_bytes, tables)) <= max_bytes
        and sum(_decoded_bytes(t, max_bytes) for t in tables) <= max_bytes
    ):
        return True
    return _decoded_bytes(frame, max_bytes) <= max_bytes


def row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``frame`` in bytes."""
    return F.expr(
        " + ".join(
            [
                f"{_ROW_BYTES}L",
                *(
                    _value_bytes(_quote_identifier(f.name), f.dataType)
                    for f in frame.schema
                ),
            ]
        )
    )


def _scanned_tables(frame: DataFrame) -> list[DataFrame]:
    spark = frame.sparkSession
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return [
        DataFrame(dataset_cls.ofRows(spark._jsparkSession, leaves.apply(i)), spark)
        for i in range(leaves.size())
    ]


def _decoded_bytes(frame: DataFrame, max_bytes: int) -> int:
    """Estimate the decoded size in a single task, stopping once row overhead alone exceeds ``max_bytes``."""
    cache_key = frame.semanticHash(), planned_bytes(frame), max_bytes
    if (size := _decoded_size_cache.get(cache_key)) is None:
        head = frame.coalesce(1).limit(min(max_bytes // _ROW_BYTES + 1, 2**31 - 1))
        if len(_decoded_size_cache) >= _MAX_CACHED_TABLES:
            _decoded_size_cache.clear()
        size = _decoded_size_cache[cache_key] = (
            head.select(F.sum(row_bytes(frame))).collect()[0][0] or 0
        )
    return size


def _value_bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of one value in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes(f"{expr}.{_quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
        return f"({' + '.join(['16L', *field_sizes])})"
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes("element", data_type.elementType)
        return f"(24L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0))"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes(f"map_entries({expr})", ArrayType(entry_type))
    return "8L"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
