"""Load the raw tables from Parquet folders, a catalog or supplied DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from adtally.operators.joins import fits_broadcast
from adtally.operators.sizes import planned_bytes
from adtally.session import tune_partitions_for_size, run_concurrently
from adtally.sources import schemas
from adtally.sources.footers import read_with_schema_check
from adtally.sources.tables import catalog_name

# Row limit for collecting a catalog lookup table of unknown size into memory.
MAX_LOOKUP_ROWS = 100_000

# Tables are opened concurrently, and the largest one must determine the partition count.
_partition_tuning_lock = Lock()


class Inputs:
    """The seven raw tables. Each is opened on first access, when all its files are validated against its schema.

    Args:
        location: A folder containing ``<table>.parquet`` for each table, or ``catalog:<database>``.
        frames: DataFrames that override the stored tables, keyed by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._location = location
        self._frames = {
            name: _select_declared_columns(name, df)
            for name, df in (frames or {}).items()
        }

    def table(self, name: str) -> DataFrame:
        """Return the named table with only its declared columns."""
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def check(self, *names: str) -> None:
        """Open and validate the named tables concurrently, so that a job fails fast on a schema mismatch."""
        run_concurrently(
            self.spark,
            *(partial(self.table, name) for name in names if name not in self._frames),
        )

    def replace(self, frames: Mapping[str, DataFrame]) -> Inputs:
        """Return a copy with the given tables overridden by ``frames``."""
        return Inputs(self.spark, self._location, {**self._frames, **frames})

    def restrict(self, names: Iterable[str], condition: Column) -> Inputs:
        """Return a copy with the named tables filtered, for example to their state as of an earlier date."""
        return self.replace(
            {name: self.table(name).filter(condition) for name in names}
        )

    @property
    def requests(self) -> DataFrame:
        """Ad requests by day, placement, device and app."""
        return self.table(schemas.REQUESTS)

    @property
    def delivery(self) -> DataFrame:
        """Delivered ads by day, placement, device, app and campaign."""
        return self.table(schemas.DELIVERY)

    @property
    def payments(self) -> DataFrame:
        """Invoice lines from the monthly finance reports."""
        return self.table(schemas.PAYMENTS)

    @property
    def terms(self) -> DataFrame:
        """The billing unit of each campaign by month."""
        return self.table(schemas.TERMS)

    @property
    def audience(self) -> DataFrame:
        """Daily, weekly and monthly active users of each device model."""
        return self.table(schemas.AUDIENCE)

    @property
    def formats(self) -> DataFrame:
        """The display and billing format of each placement."""
        return self.table(schemas.FORMATS)

    @property
    def models(self) -> DataFrame:
        """The device model of each raw device code."""
        return self.table(schemas.MODELS)

    def _open(self, name: str) -> DataFrame:
        if self._location is None:
            raise LookupError(
                f"{name} is needed, but neither a DataFrame nor a location was given for it"
            )
        if database := catalog_name(self._location):
            df = _select_declared_columns(name, self.spark.table(f"{database}.{name}"))
            return (
                _ensure_size_estimate(df)
                if name in (schemas.MODELS, schemas.FORMATS, schemas.AUDIENCE)
                else df
            )
        df = read_with_schema_check(
            self.spark, name, f"{self._location.rstrip('/')}/{name}.parquet"
        )
        if name in schemas.FACTS:
            with _partition_tuning_lock:
                tune_partitions_for_size(self.spark, planned_bytes(df))
        return df


Source = str | Inputs


def open_inputs(
    spark: SparkSession, source: Source | None, tables: Iterable[str] = ()
) -> Inputs:
    """Return ``Inputs`` for a location, or reuse an existing instance, and validate ``tables`` eagerly."""
    inputs = (
        source if isinstance(source, Inputs) else Inputs(spark, source and str(source))
    )
    inputs.check(*tables)
    return inputs


def _ensure_size_estimate(lookup_df: DataFrame) -> DataFrame:
    """Rebuild a small lookup table in memory, unless its size estimate already allows a broadcast.

    A catalog table may have no size statistics, in which case it would never be broadcast.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    rows = lookup_df.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    return (
        lookup_df.sparkSession.createDataFrame(rows, lookup_df.schema)
        if len(rows) <= MAX_LOOKUP_ROWS
        else lookup_df
    )


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    declared_schema = schemas.SCHEMAS[name]
    schemas.check_schema(name, df.schema, declared_schema)
    return (
        df if df.columns == declared_schema.names else df.select(*declared_schema.names)
    )
