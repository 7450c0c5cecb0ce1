"""Date expressions. They use only date types, so results are independent of the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null for ``None``."""
    return F.lit(day and day.isoformat()).cast("date")


def parse_date(text: str | None) -> date | None:
    """Parse an ISO date string as stored in a job's journal, returning ``None`` if it is missing or empty."""
    return date.fromisoformat(text) if text else None


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def period_start(day: str, grain: str) -> Column:
    """Truncate a date to the given grain: day, week or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.col(day) if grain == "day" else F.trunc(day, grain)


def periods(day: str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one row per grain, with ``grain`` and ``period_start`` columns."""
    structs = [
        F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start"))
        for g in grains
    ]
    return F.inline(F.array(*structs))


def in_month(day: str, month: date | None) -> Column:
    """Build a single-month filter that supports Parquet predicate pushdown. ``None`` matches null dates."""
    if month is None:
        return F.col(day).isNull()
    return F.col(day).between(date_literal(month), F.last_day(date_literal(month)))


def loaded_between(start_date: date | None, end_date: date | None) -> Column:
    """Build a filter for ``start_date < load_date <= end_date``. ``None`` leaves that side unbounded."""
    load_date = F.col("load_date")
    is_after_start = load_date > date_literal(start_date) if start_date else F.lit(True)
    return (
        is_after_start & (load_date <= date_literal(end_date))
        if end_date
        else is_after_start
    )


def on_days(day: str, dates: Collection[date | None]) -> Column:
    """Build a filter on ``dates`` that supports Parquet predicate pushdown. A ``None`` entry matches null dates."""
    literals = ", ".join(f"DATE '{value}'" for value in dates if value is not None)
    in_dates = F.expr(f"{day} IN ({literals})") if literals else F.lit(False)
    return in_dates | F.col(day).isNull() if None in dates else in_dates
