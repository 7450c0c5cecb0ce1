"""Sum and ratio expressions. Missing measures stay null by default, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"


def sums(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name. The sum is null if there are no non-null values."""
    return [F.sum(measure).alias(measure) for measure in measures]


def or_zero(measure: Column | str) -> Column:
    """Replace a null measure with 0."""
    return F.coalesce(measure, F.lit(0))


def sums_or_zero(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name. The sum is 0 if there are no non-null values."""
    return [or_zero(F.sum(measure)).alias(measure) for measure in measures]


def sum_where(condition: Column, measure: str) -> Column:
    """Sum the measure over rows matching the condition, returning 0 if there are none."""
    return or_zero(F.sum(F.when(condition, F.col(measure))))


def deterministic_sum(amount_col: str) -> Column:
    """Sum floating-point amounts as decimals so that the total is independent of row order."""
    return F.sum(F.col(amount_col).cast("decimal(38,14)"))


def per_thousand(amount_col: str, count_col: str) -> Column:
    """Compute the amount per thousand units of ``count_col``."""
    return F.try_divide(1000 * F.col(amount_col), count_col)


def round_count(count: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(count).cast("long")
