"""Merchant fraud reports. Names are matched exactly, and null names form their own group."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.measures import flagged_count, percentage, sum_money
from tallyhouse.functions.times import epoch_micros, duration_to_micros, month_of
from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.operators.running import add_trailing_aggregates
from tallyhouse.sources.scratch import materialize

MERCHANT_RATE_COLUMNS = (
    "merchant_name",
    "total_transactions",
    "fraud_transactions",
    "fraud_rate_percentage",
)


def compute_merchant_fraud_rates(transactions: DataFrame, *keys: Column) -> DataFrame:
    """Compute counts, amounts and fraud rate by merchant and any additional grouping keys."""
    return transactions.groupBy(*keys, "merchant_name").agg(
        count("*").alias("total_transactions"),
        flagged_count().alias("fraud_transactions"),
        sum_money("amount").alias("total_revenue"),
        sum_money(when(col("is_fraud"), col("amount")).otherwise(0)).alias(
            "fraud_amount"
        ),
        percentage(flagged_count(), count("*")).alias("fraud_rate_percentage"),
    )


def _fraud_rate_sort_order() -> list[Column]:
    return [desc("fraud_rate_percentage"), asc_nulls_last("merchant_name")]


def merchant_fraud(
    transactions: DataFrame, txns_over: int = 10, limit: int = 20
) -> DataFrame:
    """Return the top merchants by fraud rate among those with over ``txns_over`` transactions."""
    return (
        compute_merchant_fraud_rates(transactions)
        .filter(col("total_transactions") > txns_over)
        .orderBy(*_fraud_rate_sort_order())
        .limit(limit)
    )


def get_top_fraud_merchants(
    transactions: DataFrame, txns_over: int = 10, limit: int = 10
) -> DataFrame:
    """Return the top merchants by fraud rate, without amounts, for the dashboard's bar chart."""
    return merchant_fraud(transactions, txns_over, limit).select(*MERCHANT_RATE_COLUMNS)


def get_monthly_top_fraud_merchants(
    transactions: DataFrame, txns_over: int = 10, limit: int = 10
) -> DataFrame:
    """Return each month's top merchants by fraud rate, with their previous calendar month's rate."""
    dated_transactions = transactions.filter(col("transaction_date").isNotNull())
    merchant_window = Window.partitionBy("merchant_name").orderBy("txn_month")
    is_consecutive_month = lag("txn_month").over(merchant_window) == add_months(
        "txn_month", -1
    )
    previous_rate = when(
        is_consecutive_month, lag("fraud_rate_percentage").over(merchant_window)
    )
    # Spark applies the row_number limit before the shuffle, so no task receives an entire month.
    rank = row_number().over(
        Window.partitionBy("txn_month").orderBy(*_fraud_rate_sort_order())
    )
    return (
        compute_merchant_fraud_rates(
            dated_transactions, month_of("transaction_date").alias("txn_month")
        )
        .withColumn("prev_rate_percentage", previous_rate)
        .filter(col("total_transactions") > txns_over)
        .withColumn("month_rank", rank)
        .filter(col("month_rank") <= limit)
        .select(
            "txn_month", "month_rank", *MERCHANT_RATE_COLUMNS, "prev_rate_percentage"
        )
    )


def common_purchase_points(
    transactions: DataFrame,
    lookahead: timedelta = timedelta(days=30),
    visitor_threshold: int = 10,
) -> DataFrame:
    """Find common points of purchase: merchants where card details may have been compromised.

    An account counts as a victim of a merchant if it has fraud elsewhere within ``lookahead`` after
    an unflagged visit. To avoid joining visits to fraudulent transactions, subsequent fraud is
    counted per account and then per account and merchant; any difference occurred elsewhere.
    """
    is_fraud = col("flagged")
    fraud_count_spec = (when(is_fraud, 1), duration_to_micros(lookahead))
    events = (
        filter_with_account_and_time(transactions)
        .select(
            "account_id",
            "merchant_name",
            (-epoch_micros("transaction_date")).alias("time_reversed"),
            col("is_fraud").eqNullSafe(True).alias("flagged"),
        )
        .filter(is_fraud | col("merchant_name").isNotNull())
    )
    candidate_events = materialize(
        add_trailing_aggregates(
            events, ["account_id"], "time_reversed", {"frauds_after": fraud_count_spec}
        ).filter(
            col("merchant_name").isNotNull() & (is_fraud | (col("frauds_after") > 0))
        ),
        "suspect-visits",
    )
    visit_keys = ["account_id", "merchant_name"]
    victims = (
        add_trailing_aggregates(
            candidate_events,
            visit_keys,
            "time_reversed",
            {"frauds_there": fraud_count_spec},
        )
        .filter(~is_fraud & (col("frauds_after") > col("frauds_there")))
        .select(*visit_keys, lit(True).alias("victim"))
    )
    visitors = events.filter(~is_fraud).select(*visit_keys, lit(False).alias("victim"))
    return (
        visitors.unionByName(victims)
        .groupBy(*visit_keys)
        .agg(F.max("victim").alias("victim"))
        .groupBy("merchant_name")
        .agg(
            count("*").alias("visitor_accounts"),
            count_if("victim").alias("victim_accounts"),
        )
        .filter(col("visitor_accounts") > visitor_threshold)
        .withColumn(
            "victim_percentage", percentage("victim_accounts", "visitor_accounts")
        )
    )
