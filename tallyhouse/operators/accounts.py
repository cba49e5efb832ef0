"""Account reports and enrichment of transactions with account details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from tallyhouse.functions.measures import sum_money_or_zero
from tallyhouse.functions.times import day_of, month_of, is_on_or_before
from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.versions import deduplicate_accounts, deduplicate_customers
from tallyhouse.schema import MONEY_TOTAL, TRANSACTION_TYPES, TRANSACTIONS


def account_statements(transactions: DataFrame) -> DataFrame:
    """Compute each account's monthly totals by transaction type and its cumulative volume."""
    txn_type = col("transaction_type")
    amount = col("amount")
    other_amount = when(txn_type.isin(*TRANSACTION_TYPES), None).otherwise(amount)
    cumulative_window = Window.partitionBy("account_id").orderBy("txn_month")
    return (
        filter_with_account_and_time(transactions)
        .groupBy("account_id", month_of("transaction_date").alias("txn_month"))
        .agg(
            count("*").alias("txn_count"),
            *[
                sum_money_or_zero(when(txn_type == name, amount)).alias(
                    f"{name.lower()}s"
                )
                for name in TRANSACTION_TYPES
            ],
            sum_money_or_zero(other_amount).alias("other_amount"),
            sum_money_or_zero(amount).alias("total_volume"),
        )
        .withColumn(
            "cumulative_volume",
            F.sum("total_volume").over(cumulative_window).cast(MONEY_TOTAL),
        )
    )


def dormant_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date,
    idle_threshold_days: int = 90,
) -> DataFrame:
    """Return active accounts that have been idle for more than ``idle_threshold_days``.

    Idle time is measured from the last transaction, or from the open date if there is none.
    """
    last_activity = (
        transactions.filter(is_on_or_before("transaction_date", as_of))
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_txn_at"))
    )
    idle_days = datediff(lit(as_of), coalesce(day_of("last_txn_at"), "open_date"))
    return (
        deduplicate_accounts(accounts, "customer_id", "balance", "open_date", "status")
        .filter(col("status") == "Active")
        .join(last_activity, "account_id", "left")
        .select(
            "account_id",
            "customer_id",
            "balance",
            "last_txn_at",
            idle_days.alias("idle_days"),
        )
        .filter(col("idle_days") > idle_threshold_days)
    )


def join_account_owners(
    customers: DataFrame, accounts: DataFrame, *owner_columns: str
) -> DataFrame:
    """Return one row per account with its type, status and the requested owner columns."""
    return skew_join(
        deduplicate_accounts(accounts, "customer_id", "account_type", "status"),
        deduplicate_customers(customers, *owner_columns),
        ["customer_id"],
        skewed_like=accounts,
    )


def enrich_transactions(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add month, account and owner columns, null where unknown. Each input row appears once."""
    account_details = join_account_owners(customers, accounts, "city", "country")
    return skew_join(transactions, account_details, ["account_id"]).select(
        *TRANSACTIONS.columns,
        month_of("transaction_date").alias("txn_month"),
        "customer_id",
        "account_type",
        col("status").alias("account_status"),
        "city",
        "country",
    )
