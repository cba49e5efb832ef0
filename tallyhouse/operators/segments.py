"""Customer segmentation by balance and activity.

Balances are aggregated in two ways. The existing report sums balances after joining accounts to
transactions, so an account with a balance of 20,000 and three transactions contributes 60,000,
and duplicate rows increase the fan-out further. ``customer_segments`` and
``segment_distribution`` preserve this behavior so that their results stay comparable.
All other public functions in this module count each balance once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
    when,
)

from tallyhouse.functions.measures import zero_if_null, percentage, sum_money
from tallyhouse.functions.times import start_of_day
from tallyhouse.operators.activity import (
    aggregate_activity,
    aggregate_owner_activity,
    activity_rollup_columns,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.versions import deduplicate_accounts, deduplicate_customers
from tallyhouse.schema import MONEY_TOTAL


@dataclass(frozen=True)
class SegmentRule:
    """Exclusive balance and transaction count thresholds for customer segmentation."""

    balance_over: int = 50_000
    txns_over: int = 50

    def label(self, balance_col: str, txn_count_col: str) -> Column:
        """Return the segment label for a balance and a count. Nulls never exceed a threshold."""
        is_high_value = col(balance_col) > self.balance_over
        is_active = col(txn_count_col) > self.txns_over
        return (
            when(is_high_value & is_active, "High Value - Active")
            .when(is_high_value, "High Value - Inactive")
            .when(is_active, "Active User")
            .otherwise("Standard User")
        )


DEFAULT_SEGMENT_RULE = SegmentRule()


def customer_segments(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
) -> DataFrame:
    """Assign a segment to each account holder, counting each balance once per transaction.

    Results are sorted by total balance in descending order, with nulls first.
    """
    group_cols = ["customer_id", "first_name", "last_name"]
    return _compute_weighted_segments(
        customers, accounts, transactions, group_cols, rule
    ).orderBy(desc_nulls_first("total_balance"), *group_cols)


def segment_distribution(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
) -> DataFrame:
    """Return the number of customer ids per segment, counting each balance once per transaction."""
    segmented = _compute_weighted_segments(
        customers, accounts, transactions, ["customer_id"], rule
    )
    return segmented.groupBy("customer_segment").count()


def _compute_weighted_segments(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    group_cols: Sequence[str],
    rule: SegmentRule,
) -> DataFrame:
    """Assign segments from three-way join totals, multiplying by row counts to avoid fan-out."""
    account_balances = accounts.select("account_id", "customer_id", "balance")
    weighted_balance = col("balance") * coalesce("txn_count", lit(1))
    customer_totals = (
        skew_join(
            account_balances,
            aggregate_activity(transactions, "account_id"),
            ["account_id"],
        )
        .groupBy("customer_id")
        .agg(sum_money(weighted_balance).alias("balance"), *activity_rollup_columns())
    )
    customer_counts = customers.groupBy(*group_cols).agg(count("*").alias("copies"))
    row_count = col("copies")
    return (
        skew_join(
            customer_counts,
            customer_totals,
            ["customer_id"],
            "inner",
            skewed_like=customers,
        )
        .select(
            *group_cols,
            (col("balance") * row_count).cast(MONEY_TOTAL).alias("total_balance"),
            (col("txn_count") * row_count).alias("total_transactions"),
            (col("total_amount") * row_count).cast(MONEY_TOTAL).alias("total_spent"),
        )
        .withColumn(
            "customer_segment", rule.label("total_balance", "total_transactions")
        )
    )


def segment_customers_per_account(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
) -> DataFrame:
    """Assign a segment to each account holder, counting each account's balance once."""
    return (
        deduplicate_customers(customers, "first_name", "last_name")
        .join(aggregate_owner_activity(accounts, transactions), "customer_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "total_balance",
            col("txn_count").alias("total_transactions"),
            col("total_amount").alias("total_spent"),
            rule.label("total_balance", "txn_count").alias("customer_segment"),
        )
    )


def compute_segment_migration(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    cutoff_date: date,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
) -> DataFrame:
    """Count segment transitions between the periods before and after ``cutoff_date``.

    The warehouse does not store historical balances, so both periods use the current balance.
    """
    txn_time = col("transaction_date")
    txn_counts = transactions.groupBy("account_id").agg(
        count_if(txn_time < start_of_day(cutoff_date)).alias("before"),
        count_if(txn_time >= start_of_day(cutoff_date)).alias("after"),
    )
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("from_segment")
    )
    return (
        deduplicate_accounts(accounts, "customer_id", "balance")
        .join(txn_counts, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("balance", "before", "after")
            ]
        )
        .join(deduplicate_customers(customers), "customer_id")
        .groupBy(
            rule.label("balance", "before").alias("from_segment"),
            rule.label("balance", "after").alias("to_segment"),
        )
        .agg(count("*").alias("customer_count"))
        .withColumn(
            "share_percentage", percentage("customer_count", from_segment_total)
        )
    )


def compute_fraud_by_segment(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
) -> DataFrame:
    """Compute the fraud rate, losses and affected customer count per segment and country."""
    return (
        deduplicate_customers(customers, "country")
        .join(aggregate_owner_activity(accounts, transactions), "customer_id")
        .groupBy(
            rule.label("total_balance", "txn_count").alias("customer_segment"),
            "country",
        )
        .agg(
            count("*").alias("customer_count"),
            count_if(col("fraud_count") > 0).alias("affected_customers"),
            F.sum("txn_count").alias("total_transactions"),
            F.sum("fraud_count").alias("fraud_transactions"),
            sum_money("fraud_amount").alias("fraud_amount"),
        )
        .withColumn(
            "fraud_rate_percentage",
            percentage("fraud_transactions", "total_transactions"),
        )
    )
