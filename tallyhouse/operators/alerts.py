"""Rule-based detection of suspicious transactions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, sequence, struct, when

from tallyhouse.functions.times import (
    day_of,
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
    trailing_days_window,
)
from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.operators.running import (
    add_previous_position,
    rank_in_group,
    add_trailing_aggregates,
)
from tallyhouse.operators.skew import find_hot_keys, skew_join
from tallyhouse.operators.versions import deduplicate_by_key
from tallyhouse.schema import MONEY_TOTAL
from tallyhouse.sources.scratch import materialize


def structuring_alerts(
    transactions: DataFrame,
    min_amount: int = 9_000,
    reporting_threshold: int = 10_000,
    window_days: int = 7,
    min_deposits: int = 3,
) -> DataFrame:
    """Find days when an account completed a series of deposits just under the reporting threshold.

    Identical rows are deduplicated, so reloading a file does not trigger an alert.
    """
    amount = col("amount")
    window = trailing_days_window("alert_day", window_days - 1, "account_id")
    return (
        filter_with_account_and_time(transactions)
        .filter(
            (col("transaction_type") == "Deposit")
            & (amount >= min_amount)
            & (amount < reporting_threshold)
        )
        .distinct()
        .groupBy("account_id", day_of("transaction_date").alias("alert_day"))
        .agg(
            count("*").alias("deposits"),
            F.sum(amount).alias("amount"),
            F.min("transaction_date").alias("first_at"),
        )
        .select(
            "account_id",
            "alert_day",
            F.sum("deposits").over(window).alias("deposit_count"),
            F.sum(amount).over(window).cast(MONEY_TOTAL).alias("total_amount"),
            F.min("first_at").over(window).alias("first_deposit_at"),
        )
        .filter(col("deposit_count") >= min_deposits)
    )


def pass_through_alerts(
    transactions: DataFrame,
    min_amount: int = 5_000,
    min_outflow_percent: int = 90,
    max_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find large deposits that are mostly withdrawn or transferred out within ``max_gap``.

    Identical rows are deduplicated. Only the day of a large deposit and the days just after it are
    examined. Outflows are computed as a trailing sum over reversed time, which avoids a range join
    between deposits and outflows.
    """
    txn_type = col("transaction_type")
    amount = col("amount")
    is_large_deposit = (txn_type == "Deposit") & (amount >= min_amount)
    is_outflow = txn_type.isin("Withdrawal", "Transfer")
    txn_columns = ["transaction_id", "account_id", "transaction_date", "amount"]
    eligible_txns = (
        filter_with_account_and_time(transactions)
        .filter(amount > 0)
        .withColumn("day", day_of("transaction_date"))
    )
    lookahead_dates = sequence(
        "day", date_add("day", math.ceil(max_gap / timedelta(days=1)))
    )
    candidate_days = materialize(
        eligible_txns.filter(is_large_deposit)
        .select("account_id", explode(lookahead_dates).alias("day"))
        .distinct(),
        "watched-days",
    )
    candidate_txns = materialize(
        skew_join(
            eligible_txns.filter(is_large_deposit | is_outflow),
            candidate_days,
            candidate_days.columns,
            "left_semi",
        )
        .distinct()
        .select(*txn_columns, is_outflow.alias("outgoing")),
        "movements",
    )
    is_outgoing = col("outgoing")
    return (
        add_trailing_aggregates(
            candidate_txns.withColumn(
                "time_reversed", -epoch_micros("transaction_date")
            ),
            ["account_id"],
            "time_reversed",
            sums={
                "outflow_count": (when(is_outgoing, 1), duration_to_micros(max_gap)),
                "outflow_amount": (
                    when(is_outgoing, amount),
                    duration_to_micros(max_gap),
                ),
            },
        )
        .filter(~is_outgoing)
        .select(*txn_columns, "outflow_count", col("outflow_amount").cast(MONEY_TOTAL))
        .filter(col("outflow_amount") * 100 >= amount * min_outflow_percent)
    )


def double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find repeat charges with a new id but the same account, merchant and amount within ``max_gap``.

    Rows are first deduplicated by transaction id, so reloaded copies are never reported.
    """
    charge_keys = ["account_id", "merchant_name", "amount"]
    charges = materialize(
        filter_with_account_and_time(
            deduplicate_by_key(transactions.drop("is_fraud"), "transaction_id")
        )
        .filter(col("merchant_name").isNotNull() & (col("amount") > 0))
        .select("transaction_id", *charge_keys, "transaction_date"),
        "charges",
    )
    sort_key = struct(epoch_micros("transaction_date").alias("time"), "transaction_id")
    return (
        add_previous_position(
            charges.select(*charge_keys, sort_key.alias("this")),
            charge_keys,
            "this",
            "previous",
        )
        .filter(col("this.time") - col("previous.time") <= duration_to_micros(max_gap))
        .select(
            "this.transaction_id",
            *charge_keys,
            from_epoch_micros(col("this.time")).alias("transaction_date"),
            col("previous.transaction_id").alias("prev_transaction_id"),
            from_epoch_micros(col("previous.time")).alias("prev_txn_at"),
        )
    )


def amount_outliers(
    transactions: DataFrame, min_rows: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find unusually high amounts per account and transaction type.

    An outlier exceeds the upper quartile by more than ``iqr_multiplier`` interquartile ranges.
    Quartiles are exact: the amount at rank k is the largest with fewer than k rows below it.
    """
    amount = col("amount")
    group_keys = ["account_id", "kind"]
    # Wrap the transaction type in a struct to make the join key null-safe.
    eligible_txns = transactions.filter(
        "account_id IS NOT NULL AND amount IS NOT NULL"
    ).select(
        "transaction_id",
        "account_id",
        struct("transaction_type").alias("kind"),
        "amount",
    )
    amounts_in_cents = eligible_txns.select(
        *group_keys, "amount", (amount * 100).cast("long").alias("cents")
    )
    hot_keys = find_hot_keys(amounts_in_cents, group_keys, "cents")
    rows_below = col("rows_below")
    group_size = col("group_size")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    upper_fence = q3 + (q3 - q1) * iqr_multiplier
    quartiles = (
        rank_in_group(amounts_in_cents, group_keys, "cents", hot_keys)
        .filter(group_size >= min_rows)
        .groupBy(*group_keys)
        .agg(
            F.max(when(4 * rows_below < group_size, amount)).alias("lower_quartile"),
            F.max(when(4 * rows_below < 3 * group_size, amount)).alias(
                "upper_quartile"
            ),
            F.max(amount).alias("largest"),
        )
        .filter(col("largest") > upper_fence)
    )
    return (
        skew_join(eligible_txns, quartiles, group_keys, "inner", hot=hot_keys)
        .filter(amount > upper_fence)
        .select("transaction_id", "account_id", "kind.transaction_type", amount, q1, q3)
    )
