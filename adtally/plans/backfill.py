"""Resumable month-by-month mart backfills."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.dates import date_literal, in_month, month_of, parse_date
from adtally.functions.measures import sums
from adtally.marts.revenue import RevenueMart
from adtally.marts.schemas import REVENUE_SCHEMA, TRAFFIC_SCHEMA
from adtally.marts.traffic import TRAFFIC_INPUTS, traffic_mart_by_day
from adtally.operators.joins import union_all
from adtally.rules import DEFAULT_RULES, Rules
from adtally.session import run_concurrently
from adtally.sources.files import Journal
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import FACTS, SCHEMAS
from adtally.sources.tables import read_table, replace_partitions
from adtally.sources.workspace import new_target_location


class Backfill:
    """Publishes a mart one month at a time, oldest first and null dates last.

    A month is committed to the target's journal only after its files are written. A new run resumes from the
    journal alone: it skips committed months and overwrites any partial output from an interrupted month.

    Args:
        dates: Source rows whose ``date`` column determines the months to backfill.
        build_month: Function that returns the mart rows for a given month.
    """

    def __init__(
        self,
        target: str,
        schema: StructType,
        partition_by: str,
        dates: DataFrame,
        build_month: Callable[[date | None], DataFrame],
    ) -> None:
        self._spark = dates.sparkSession
        self._target = target
        self._schema = schema
        self._partition_by = partition_by
        self._dates = dates
        self._build = build_month
        self._journal = Journal(self._spark, f"{target}/_backfill")

    @cached_property
    def months(self) -> list[date | None]:
        """All months of the mart, in publication order."""
        months = [
            month
            for (month,) in self._dates.select(month_of("date")).distinct().collect()
        ]
        return sorted(months, key=lambda month: month or date.max)

    def run(self, max_months: int | None = None) -> list[date | None]:
        """Publish the pending months, up to ``max_months`` if given, and return the months published."""
        finished = self._finished()
        run_number = self._journal.last().get("run_number", 0) + 1
        self._journal.add({"run_number": run_number, "finished": False})
        pending = [month for month in self.months if month not in finished][:max_months]
        for month in pending:
            month_df = self._build(month).selectExpr(*self._schema.names)
            replace_partitions(month_df, self._target, self._partition_by)
            self._journal.add(
                {"run_number": run_number, "finished": True, "month": month}
            )
        return pending

    def read(self) -> DataFrame:
        """Read the mart rows published so far."""
        return read_table(self._spark, self._target, self._schema)

    def progress(self) -> DataFrame:
        """Return each finished month with the run that published it and the totals of its stored rows."""
        run_number = F.lit(None).cast("int")
        for month, run in self._finished().items():
            run_number = F.when(
                F.col("month").eqNullSafe(date_literal(month)), run
            ).otherwise(run_number)
        measures = [
            name
            for name in ("impressions", "clicks", "gross_blended")
            if name in self._schema.names
        ]
        return (
            self.read()
            .groupBy(month_of("date").alias("month"))
            .agg(F.count("*").alias("row_count"), *sums(*measures))
            .select("month", run_number.alias("run_number"), "row_count", *measures)
            .filter(F.col("run_number").isNotNull())
        )

    def _finished(self) -> dict[date | None, int]:
        records = self._journal.records()
        return {
            parse_date(record["month"]): record["run_number"]
            for record in records
            if record["finished"]
        }


def traffic_backfill(
    spark: SparkSession, source: Source, target: str, *, rules: Rules = DEFAULT_RULES
) -> Backfill:
    """Create the traffic mart backfill. Days are independent, so each month reads only its own source rows."""
    inputs = open_inputs(spark, source, TRAFFIC_INPUTS)

    def build_month(month: date | None) -> DataFrame:
        return traffic_mart_by_day(
            spark, inputs.restrict(FACTS, in_month("date", month)), rules=rules
        )

    return Backfill(
        target, TRAFFIC_SCHEMA, "date", union_all(map(inputs.table, FACTS)), build_month
    )


def revenue_backfill(
    spark: SparkSession, source: Source, target: str, *, rules: Rules = DEFAULT_RULES
) -> Backfill:
    """Create the revenue mart backfill. Prices are computed once per run from the full history."""
    mart = RevenueMart(spark, source, rules)
    return Backfill(target, REVENUE_SCHEMA, "month", mart.inputs.delivery, mart.month)


def backfill_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    runs: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill both marts in ``runs`` separate runs of roughly equal size, and return their progress."""
    inputs = open_inputs(spark, source, SCHEMAS)
    target = target or new_target_location(spark, "backfill")

    def load(mart_name: str, create_backfill: Callable[..., Backfill]) -> DataFrame:
        for run in range(1, runs + 1):
            backfill = create_backfill(
                spark, inputs, f"{target}/{mart_name}_mart", rules=rules
            )
            backfill.run(len(backfill.months) // runs if run < runs else None)
        return backfill.progress().select(F.lit(mart_name).alias("mart"), "*")

    return union_all(
        run_concurrently(
            spark,
            lambda: load("traffic", traffic_backfill),
            lambda: load("revenue", revenue_backfill),
        )
    )
