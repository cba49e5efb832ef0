"""Transaction velocity checks for detecting possible money laundering or automated activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from tallyhouse.functions.measures import sum_money
from tallyhouse.functions.times import (
    epoch_micros,
    duration_to_micros,
    start_of_day,
    trailing_days_window,
)
from tallyhouse.operators.activity import (
    aggregate_daily_account_activity,
    aggregate_activity,
    filter_with_account_and_time,
)
from tallyhouse.operators.running import add_trailing_aggregates
from tallyhouse.operators.skew import skew_join
from tallyhouse.schema import MONEY_TOTAL

LOOKBACK_DAYS = 30
TXN_COUNT_THRESHOLD = 100


def account_velocity(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    txns_over: int = TXN_COUNT_THRESHOLD,
) -> DataFrame:
    """Find accounts with more than ``txns_over`` recent transactions, highest count first.

    The window starts at midnight ``lookback_days`` before ``as_of``, which defaults to today.
    Transactions dated after ``as_of`` are also included. As in a regular three-way join,
    duplicate customer or account rows multiply the account's totals.
    """
    start_date = (as_of or date.today()) - timedelta(days=lookback_days)
    recent_txns = transactions.filter(
        col("transaction_date") >= start_of_day(start_date)
    )
    account_details = accounts.select("account_id", "customer_id", "account_type")
    active_accounts = skew_join(
        account_details,
        aggregate_activity(recent_txns, "account_id"),
        ["account_id"],
        "inner",
    )
    customer_counts = customers.groupBy(
        "customer_id", "first_name", "last_name"
    ).count()
    return (
        skew_join(
            active_accounts,
            customer_counts,
            ["customer_id"],
            "inner",
            skewed_like=accounts,
        )
        .groupBy("account_id", "first_name", "last_name", "account_type")
        .agg(
            F.sum(col("txn_count") * col("count")).alias("txn_count_last_30_days"),
            sum_money(col("total_amount") * col("count")).alias(
                "total_amount_last_30_days"
            ),
        )
        .filter(col("txn_count_last_30_days") > txns_over)
        .orderBy(desc("txn_count_last_30_days"), "account_id")
    )


def add_rolling_totals(
    daily_activity: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    **extra_aggregates: Column,
) -> DataFrame:
    """Add rolling counts and amounts to the output of ``aggregate_daily_account_activity``.

    The window covers the current day and the preceding ``lookback_days``. ``extra_aggregates``
    are evaluated over the same window, so they need no additional sort.
    """
    window = trailing_days_window("txn_day", lookback_days, "account_id")
    return daily_activity.withColumns(
        {
            "window_count": F.sum("txn_count").over(window),
            "window_amount": F.sum("total_amount").over(window).cast(MONEY_TOTAL),
            **{
                name: aggregate.over(window)
                for name, aggregate in extra_aggregates.items()
            },
        }
    )


def peak_account_velocity(
    transactions: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    txns_over: int = TXN_COUNT_THRESHOLD,
) -> DataFrame:
    """Summarize alerts for each account that has ever exceeded the velocity threshold.

    Returns the number of alert days, the first alert day and the peak window's day and totals.
    """
    peak_sort_key = struct(
        (-col("window_count")).alias("calm"), "txn_day", "window_amount"
    )
    return (
        add_rolling_totals(
            aggregate_daily_account_activity(transactions), lookback_days
        )
        .filter(col("window_count") > txns_over)
        .groupBy("account_id")
        .agg(
            count("*").alias("alert_days"),
            F.min("txn_day").alias("first_alert_day"),
            F.min(peak_sort_key)["txn_day"].alias("peak_day"),
            F.max("window_count").alias("peak_count"),
            F.min(peak_sort_key)["window_amount"].alias("peak_amount"),
        )
    )


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """Compute account activity over the 24 hours and 30 days preceding each transaction.

    Only strictly earlier rows are counted, so transactions with the same timestamp are excluded.
    """
    day_micros = duration_to_micros(timedelta(days=1))
    month_micros = duration_to_micros(timedelta(days=30))
    id_cols = ["transaction_id", "account_id", "transaction_date"]
    valid_txns = filter_with_account_and_time(transactions).select(
        *id_cols, "amount", epoch_micros("transaction_date").alias("time")
    )
    return add_trailing_aggregates(
        valid_txns,
        ["account_id"],
        "time",
        sums={
            "count_24h": (lit(1), day_micros),
            "amount_24h": (col("amount"), day_micros),
            "count_30d": (lit(1), month_micros),
            "amount_30d": (col("amount"), month_micros),
        },
        maxima={"prev_txn_at": col("transaction_date")},
    ).select(
        *id_cols,
        "count_24h",
        col("amount_24h").cast(MONEY_TOTAL),
        "count_30d",
        col("amount_30d").cast(MONEY_TOTAL),
        "prev_txn_at",
    )
