"""Change tracking across staged drops: version history, reconciliation and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.conversion import cast_columns
from tallyhouse.functions.measures import zero_if_null, sum_money
from tallyhouse.functions.times import day_of
from tallyhouse.operators.conform import get_latest_versions
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_all
from tallyhouse.operators.versions import deduplicate_by_key
from tallyhouse.schema import ACCOUNTS, MONEY_TOTAL, TRANSACTIONS


def account_history(accounts: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's status, type and owner.

    The stored state comes first and has a null ``valid_from``; ``valid_to`` is exclusive. A drop
    with unchanged state does not create a version. Rows are deduplicated per account and drop
    before the window functions run, so the number of drops bounds each window partition's size.
    """
    state = struct("status", "account_type", "customer_id").alias("state")
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    stored = accounts.select("account_id", state)
    staged = staged_accounts.select(
        "account_id", state, col("drop_date").alias("valid_from")
    )
    return (
        union_all([stored, staged])
        .filter(col("account_id").isNotNull())
        .groupBy("account_id", "valid_from")
        .agg(F.max("state").alias("state"))
        .withColumn(
            "repeated", col("state").eqNullSafe(lag("state").over(account_window))
        )
        .filter(~col("repeated"))
        .select(
            "account_id",
            row_number().over(account_window).alias("version_no"),
            "state.*",
            "valid_from",
            lead("valid_from").over(account_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def status_at_transaction(
    accounts: DataFrame, staged_accounts: DataFrame, staged_transactions: DataFrame
) -> DataFrame:
    """Look up the point-in-time account status for each staged transaction that has a date.

    The status comes from the latest drop on or before that day, falling back to the stored status.
    Statuses are forward-filled over a timeline with one row per account and day. Joining on that
    timeline avoids comparing each transaction with every version of its account.
    """
    join_keys = ["account_id", "day"]
    transactions = (
        staged_transactions.select(
            *cast_columns(
                TRANSACTIONS, "transaction_id", "account_id", "transaction_date"
            )
        )
        .filter(col("transaction_date").isNotNull())
        .withColumn("day", day_of("transaction_date"))
    )
    stored_status, staged_status = (
        struct("status", lit(source).alias("source")).alias("known")
        for source in ("stored", "staged")
    )
    events = [
        accounts.select("account_id", stored_status),
        staged_accounts.select(
            "account_id", staged_status, col("drop_date").alias("day")
        ),
        transactions.select(*join_keys),
    ]
    forward_fill_window = Window.partitionBy("account_id").orderBy("day")
    timeline = (
        union_all(events)
        .groupBy(*join_keys)
        .agg(F.max("known").alias("known"))
        .withColumn("known", last("known", ignorenulls=True).over(forward_fill_window))
    )
    return skew_join(transactions, timeline, join_keys).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "known.status",
        coalesce("known.source", lit("unknown")).alias("status_source"),
    )


def reconcile_accounts(accounts: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Compare each account's latest staged version with its stored version."""
    compare_columns = ACCOUNTS.columns[1:]
    stored = deduplicate_by_key(accounts, "account_id").select(
        "account_id", struct(*compare_columns).alias("old")
    )
    staged = get_latest_versions(staged_accounts, ACCOUNTS).select(
        "account_id", struct(*compare_columns).alias("new")
    )
    changed_columns = concat_ws(
        ",",
        *[
            when(~col("old")[name].eqNullSafe(col("new")[name]), name)
            for name in compare_columns
        ],
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "absent")
        .when(changed_columns != "", "changed")
        .otherwise("same")
    )
    return stored.join(staged, "account_id", "full").select(
        "account_id",
        change_type.alias("difference"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        col("old.balance").alias("old_balance"),
        col("new.balance").alias("new_balance"),
        (zero_if_null("new.balance") - zero_if_null("old.balance"))
        .cast(MONEY_TOTAL)
        .alias("balance_change"),
    )


def late_arrivals(staged_transactions: DataFrame) -> DataFrame:
    """Summarize transaction count, amount and maximum arrival delay per drop and lateness bucket."""
    delay_days = datediff("drop_date", day_of("transaction_date"))
    lateness = (
        when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "future")
        .when(delay_days <= 1, "on_time")
        .when(delay_days <= 30, "late")
        .otherwise("very_late")
    )
    return (
        staged_transactions.select(
            "drop_date", *cast_columns(TRANSACTIONS, "amount", "transaction_date")
        )
        .groupBy("drop_date", lateness.alias("lateness"))
        .agg(
            count("*").alias("txn_count"),
            sum_money("amount").alias("total_amount"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
