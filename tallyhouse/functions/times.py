"""Date and time arithmetic on timestamps without a time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, expr, lit, trunc, unix_date

from tallyhouse.schema import DATE, TIMESTAMP


def day_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return col(column).cast(DATE)


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(column), "month")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``, as a literal to allow predicate pushdown."""
    return lit(day.isoformat()).cast(TIMESTAMP)


def is_on_or_before(column: str, day: date) -> Column:
    """Check whether a timestamp falls on or before ``day``."""
    return col(column) < start_of_day(day + timedelta(days=1))


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return expr(f"(`{column}` - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``epoch_micros``."""
    return duration // timedelta(microseconds=1)


def trailing_days_window(date_column: str, days_before: int, *keys: str) -> WindowSpec:
    """Build a range window over a row's date and the preceding ``days_before`` calendar days.

    Intended for tables with one row per key and date, where the date range bounds partition size.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(-days_before, 0)
    )
