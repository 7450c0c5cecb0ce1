"""Full loads of the traffic and revenue marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.marts.revenue import MONEY, REVENUE_INPUTS, revenue_mart
from adtally.marts.traffic import TRAFFIC_INPUTS, traffic_mart_by_day
from adtally.quality.lookups import warn_on_duplicate_keys
from adtally.rules import DEFAULT_RULES, Rules
from adtally.session import run_concurrently
from adtally.sources.inputs import Inputs, Source, open_inputs
from adtally.sources.tables import write_table
from adtally.sources.workspace import new_target_location


def load_traffic_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    mode: str = "append",
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the traffic mart, partitioned by date, and return the stored table.

    Every load writes the full history, so rerun with ``mode="overwrite"`` to avoid duplicating rows.
    """
    inputs = open_inputs(spark, source)

    def write() -> DataFrame:
        mart = traffic_mart_by_day(spark, inputs, rules=rules)
        return write_table(
            mart, target or new_target_location(spark, "traffic-mart"), mode, ["date"]
        )

    return _validate_and_write(inputs, TRAFFIC_INPUTS, write)


def load_revenue_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    mode: str = "append",
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the revenue mart, partitioned by month, and return the stored table.

    Every load writes the full history, so rerun with ``mode="overwrite"`` to avoid duplicating rows.
    There are few month partitions, so the pricing tasks write the wide rows directly, without another shuffle.
    """
    inputs = open_inputs(spark, source)

    def write() -> DataFrame:
        mart = revenue_mart(spark, inputs, rules=rules)
        return write_table(
            mart,
            target or new_target_location(spark, "revenue-mart"),
            mode,
            ["month"],
            plain=MONEY,
        )

    return _validate_and_write(inputs, REVENUE_INPUTS, write)


def _validate_and_write(
    inputs: Inputs, tables: Sequence[str], write: Callable[[], DataFrame]
) -> DataFrame:
    """Validate the inputs and write. A bad schema fails before the write; duplicate lookup keys only log a warning."""
    inputs.check(*tables)
    stored, _ = run_concurrently(
        inputs.spark, write, lambda: warn_on_duplicate_keys(inputs, tables)
    )
    return stored
