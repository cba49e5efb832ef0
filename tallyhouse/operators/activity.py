"""Transaction aggregates per account and per customer.

Reports aggregate before joining. This reduces a high-volume account to one row before any
dimension join, and lets Spark prune columns that the selected measures do not need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.measures import (
    flagged_amount,
    flagged_count,
    zero_if_null,
    sum_money,
)
from tallyhouse.functions.times import day_of
from tallyhouse.operators.versions import deduplicate_accounts


def filter_with_account_and_time(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null account id and timestamp."""
    return transactions.filter(
        "account_id IS NOT NULL AND transaction_date IS NOT NULL"
    )


def aggregate_activity(transactions: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute ``txn_count``, ``total_amount``, ``fraud_count`` and ``fraud_amount`` per group."""
    return transactions.groupBy(*group_keys).agg(
        count("*").alias("txn_count"),
        sum_money("amount").alias("total_amount"),
        flagged_count().alias("fraud_count"),
        flagged_amount().alias("fraud_amount"),
    )


def activity_rollup_columns() -> list[Column]:
    """Return expressions that roll up ``aggregate_activity`` output, ignoring missing activity."""
    return [
        zero_if_null(F.sum("txn_count")).alias("txn_count"),
        sum_money("total_amount").alias("total_amount"),
        zero_if_null(F.sum("fraud_count")).alias("fraud_count"),
        zero_if_null(sum_money("fraud_amount")).alias("fraud_amount"),
    ]


def aggregate_daily_account_activity(transactions: DataFrame) -> DataFrame:
    """Compute ``txn_count`` and ``total_amount`` per ``account_id`` and ``txn_day``."""
    return (
        filter_with_account_and_time(transactions)
        .groupBy("account_id", day_of("transaction_date").alias("txn_day"))
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("total_amount"))
    )


def aggregate_owner_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate activity and balances per account owner, counting each account's balance once."""
    return (
        deduplicate_accounts(accounts, "customer_id", "balance")
        .filter(col("customer_id").isNotNull())
        .join(aggregate_activity(transactions, "account_id"), "account_id", "left")
        .groupBy("customer_id")
        .agg(sum_money("balance").alias("total_balance"), *activity_rollup_columns())
    )
