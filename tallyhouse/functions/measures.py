"""Metric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_divide, when

from tallyhouse.schema import MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def flagged_count() -> Column:
    """Count the transactions flagged as fraud. Null flags are treated as false."""
    return count_if("is_fraud")


def flagged_amount() -> Column:
    """Sum the amounts flagged as fraud, returning 0 if there are none."""
    return sum_money_or_zero(when(col("is_fraud"), col("amount")))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    part, total = (
        col(value) if isinstance(value, str) else value for value in (part, total)
    )
    return try_divide(part.cast("double") * 100, total.cast("double"))


def growth_percentage(current: str, previous: str) -> Column:
    """Return the percentage change from ``previous``, or 0 if it is null or not positive."""
    change = percentage(col(current) - col(previous), previous)
    return when(col(previous) > 0, change).otherwise(0.0)


def most_frequent(value: str, frequency: str) -> Column:
    """Return the non-null mode from rows of value counts, breaking ties by smallest value."""
    candidate = struct((-col(frequency)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), candidate))["value"]
