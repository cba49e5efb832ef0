"""Summary KPIs and volume trends. Duplicate rows are included in counts and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    grouping_id,
    lag,
)

from tallyhouse.functions.measures import (
    flagged_count,
    growth_percentage,
    percentage,
    sum_money,
)
from tallyhouse.functions.times import day_of, month_of, trailing_days_window
from tallyhouse.operators.activity import aggregate_activity, activity_rollup_columns
from tallyhouse.operators.versions import deduplicate_accounts, deduplicate_customers
from tallyhouse.schema import MONEY_TOTAL, TIMESTAMP

TREND_DAYS = 30


def total_volume(transactions: DataFrame) -> DataFrame:
    """Sum all transaction amounts regardless of type or sign; null if there are no amounts."""
    return transactions.agg(sum_money("amount").alias("total_volume"))


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Count account rows whose status is exactly ``Active``."""
    return accounts.filter(col("status") == "Active").agg(
        count("*").alias("active_accounts")
    )


def fraud_count(transactions: DataFrame) -> DataFrame:
    """Count transactions flagged as fraud."""
    return transactions.filter("is_fraud").agg(count("*").alias("fraud_count"))


def data_exists(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and whether it is nonzero."""
    return transactions.agg(
        count("*").alias("row_count"), (count("*") > 0).alias("data_exists")
    )


def headline_figures(transactions: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``total_volume`` and ``fraud_count`` in a single pass."""
    return transactions.agg(
        count("*").alias("row_count"),
        sum_money("amount").alias("total_volume"),
        flagged_count().alias("fraud_count"),
    )


def daily_volume(transactions: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return daily volume for the latest dates that have data, newest first.

    Days without transactions are not filled in, and a null date sorts as the latest date.
    """
    return (
        transactions.groupBy(day_of("transaction_date").alias("date"))
        .agg(sum_money("amount").alias("daily_volume"))
        .orderBy(desc_nulls_first("date"))
        .limit(days)
    )


def rolling_30_day_volume(transactions: DataFrame) -> DataFrame:
    """Compute rolling 30-calendar-day volume, count and fraud rate for each day with data."""
    dated_transactions = transactions.filter(col("transaction_date").isNotNull())
    window = trailing_days_window("txn_day", 29)
    rolling_count = F.sum("txn_count").over(window)
    return aggregate_activity(
        dated_transactions, day_of("transaction_date").alias("txn_day")
    ).select(
        "txn_day",
        col("total_amount").alias("daily_volume"),
        F.sum("total_amount").over(window).cast(MONEY_TOTAL).alias("volume_30d"),
        rolling_count.alias("txn_count_30d"),
        percentage(F.sum("fraud_count").over(window), rolling_count).alias(
            "fraud_rate_30d"
        ),
    )


def monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly volume, count and month-over-month growth, newest first.

    Months without data are skipped, so growth is relative to the previous month with data. Rows
    with a null date are grouped into a null month, which is treated as the latest.
    """
    month = month_of("transaction_date").cast(TIMESTAMP).alias("txn_month")
    return _with_growth(aggregate_activity(transactions, month)).orderBy(
        desc_nulls_first("txn_month")
    )


def monthly_growth_by_country(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute monthly growth of dated transactions by customer country (null if unknown)."""
    dated_transactions = transactions.filter(col("transaction_date").isNotNull())
    monthly_totals = (
        aggregate_activity(
            dated_transactions,
            "account_id",
            month_of("transaction_date").alias("txn_month"),
        )
        .join(deduplicate_accounts(accounts, "customer_id"), "account_id", "left")
        .groupBy("customer_id", "txn_month")
        .agg(*activity_rollup_columns())
        .join(deduplicate_customers(customers, "country"), "customer_id", "left")
        .groupBy("country", "txn_month")
        .agg(*activity_rollup_columns())
    )
    return _with_growth(monthly_totals, "country")


def _with_growth(monthly_totals: DataFrame, *keys: str) -> DataFrame:
    # There is one row per month and key, so even an unpartitioned window is small.
    month_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("txn_month"))
    return monthly_totals.select(
        *keys,
        "txn_month",
        col("total_amount").alias("total_volume"),
        "txn_count",
        lag("total_amount").over(month_window).alias("prev_month_volume"),
    ).withColumn(
        "mom_growth_percentage", growth_percentage("total_volume", "prev_month_volume")
    )


def volume_cube(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by month, account type and transaction type, with all subtotals.

    ``total_level`` is the grouping id, which distinguishes subtotals from null values: it adds 4
    when month is rolled up, 2 for account type and 1 for transaction type. The data is
    pre-aggregated so that the cube's eightfold expansion never applies to raw transactions.
    """
    dimensions = ["txn_month", "account_type", "transaction_type"]
    month = month_of("transaction_date").alias("txn_month")
    return (
        aggregate_activity(transactions, "account_id", month, "transaction_type")
        .join(deduplicate_accounts(accounts, "account_type"), "account_id", "left")
        .groupBy(*dimensions)
        .agg(*activity_rollup_columns())
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("total_level"), *activity_rollup_columns())
        .select(
            "total_level",
            *dimensions,
            "txn_count",
            "fraud_count",
            col("total_amount").alias("total_volume"),
            "fraud_amount",
        )
    )
