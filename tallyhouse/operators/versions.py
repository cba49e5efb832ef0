"""Deterministic deduplication by key.

Rows are compared column by column, with nulls lowest, so the result never depends on input order.
An aggregate is used instead of a window so that duplicates are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.schema import ACCOUNTS, CUSTOMERS


def deduplicate_by_key(
    df: DataFrame, key: str, priority: Sequence[Column] = ()
) -> DataFrame:
    """Keep the highest ``priority`` row per key, breaking ties by column from left to right."""
    priority_cols = [
        column.alias(f"_priority_{index}") for index, column in enumerate(priority)
    ]
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.max(struct(*priority_cols, *value_cols)).alias("_row"))
        .select(key, "_row.*")
        .select(*df.columns)
    )


def get_latest_per_key(staged: DataFrame, key: str) -> DataFrame:
    """Return the latest staged row per key by ``drop_date``, keeping the greatest row on ties."""
    return deduplicate_by_key(staged, key, [col("drop_date")])


def deduplicate_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``account_id``, returning the key and ``columns`` of the greatest row."""
    return _deduplicate_dimension(accounts, ACCOUNTS.columns, columns)


def deduplicate_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``customer_id``, returning the key and ``columns`` of the greatest row."""
    return _deduplicate_dimension(customers, CUSTOMERS.columns, columns)


def _deduplicate_dimension(
    df: DataFrame, schema_cols: list[str], output_cols: Sequence[str]
) -> DataFrame:
    key = schema_cols[0]
    if not output_cols:
        return df.select(key).distinct()
    # Columns after the last output column only break ties, so they can be pruned.
    comparison_cols = schema_cols[: max(map(schema_cols.index, output_cols)) + 1]
    return deduplicate_by_key(df.select(*comparison_cols), key).select(
        key, *output_cols
    )
