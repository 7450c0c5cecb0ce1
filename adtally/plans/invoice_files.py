"""Incremental ingestion of finance reports from CSV files, processing each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import month_of
from adtally.operators.joins import join_lookup
from adtally.sources import invoice_csv
from adtally.sources.schemas import PAYMENTS, SCHEMAS
from adtally.sources.versioned import VersionedTable
from adtally.sources.workspace import new_target_location
from adtally.streaming.sinks import append, cached, start_stream


def load_invoice_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new CSV reports from the ``source`` directory and return the invoice table.

    ``target`` holds the versioned tables ``invoices`` and ``quarantine``, plus ``progress``, Spark's checkpoint of
    processed files. The quarantine table stores the raw text, source file and ``problem`` of each rejected record.
    """
    target = target or new_target_location(spark, "invoices")
    invoices = VersionedTable(spark, f"{target}/invoices", month_of("load_date"))
    quarantine = VersionedTable(spark, f"{target}/quarantine", F.col("batch"))

    def write_batch(records: DataFrame, batch_id: int) -> None:
        with cached(records):
            validated = _with_validation_error(records)
            append(
                invoices,
                validated.filter("problem IS NULL").select(
                    *invoice_csv.typed_columns()
                ),
                batch_id,
            )
            append(
                quarantine,
                validated.filter("problem IS NOT NULL").withColumn(
                    "batch", F.lit(batch_id)
                ),
                batch_id,
            )

    start_stream(
        invoice_csv.stream_invoice_records(spark, source), target, write_batch
    ).awaitTermination()
    return invoices.read(schema=SCHEMAS[PAYMENTS])


def _with_validation_error(records: DataFrame) -> DataFrame:
    """Add a ``problem`` column. A bad header fails every record in the file, as its columns may be swapped."""
    is_header = invoice_csv.is_header()
    files_with_header = (
        records.filter(is_header)
        .select("source_file", F.lit(True).alias("has_header"))
        .distinct()
    )
    problem = (
        F.when(F.col("has_header").isNull(), "wrong_header")
        .when(F.col("raw_record").isNotNull(), "wrong_field_count")
        .when(invoice_csv.has_invalid_value(), "bad_value")
    )
    data_rows = join_lookup(
        records.filter(~is_header), files_with_header, ["source_file"]
    )
    return data_rows.withColumn("problem", problem).drop("has_header")
