"""CSV dialect and parsing for the finance reports.

Files are UTF-8 with a header and LF or CRLF line endings. Quotes inside a field are escaped by doubling, and
a quoted field may span lines. An unquoted empty field is null, whereas ``""`` is an empty string. Spaces and
backslashes are literal. Dates are in ISO format, and amounts use a decimal point with at most two decimal places.
"""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField

from adtally.sources.schemas import PAYMENTS, SCHEMAS

CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Auto-detecting the line ending would also normalize CRLF to LF inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SCHEMA = SCHEMAS[PAYMENTS]

# Spark's built-in parsing is too lenient for monetary amounts: it reads 1.005 as 1.01 and 1,50 as 150.
_TYPE_PATTERNS = {
    DateType: r"\A\d{4}-\d\d-\d\d\z",
    DecimalType: r"\A[+-]?\d+(\.\d{1,2}0*)?\z",
}


def stream_invoice_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ``*.csv`` files under ``folder`` recursively as string columns, including header rows.

    Each record has a ``source_file``. ``raw_record`` is set if the record has too few or too many fields.
    """
    reader = spark.readStream.schema(
        ", ".join(f"{name} string" for name in [*_SCHEMA.names, "raw_record"])
    ).options(
        **CSV_DIALECT,
        multiLine=True,
        # Spark reads unquoted empty fields and this value as null; the default "" would also null empty strings.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="raw_record",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        # By default, Spark ignores files modified more than a week before the newest one.
        maxFileAge="36500d",
    )
    last_col = _SCHEMA.names[-1]
    return reader.csv(folder).withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            last_col: F.nullif(F.btrim(last_col, F.lit("\r")), F.lit("")),
        }
    )


def is_header() -> Column:
    """Return whether a record matches the declared column names in order, ignoring any byte order mark."""
    return F.btrim(F.concat_ws(",", *_SCHEMA.names), F.lit("\ufeff")) == ",".join(
        _SCHEMA.names
    )


def typed_columns() -> list[Column]:
    """Return the payment columns cast to their declared types."""
    return [_cast_field(field).alias(field.name) for field in _SCHEMA]


def has_invalid_value() -> Column:
    """Return whether any non-null field fails a strict cast to its declared type."""
    return reduce(
        or_,
        (
            F.col(field.name).isNotNull() & _cast_field(field).isNull()
            for field in _SCHEMA
        ),
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    pattern = _TYPE_PATTERNS.get(type(field.dataType))
    return (
        F.when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))
        if pattern
        else raw_value
    )
