"""Streaming velocity alerts over transactions that may arrive out of order.

Late rows are always counted, so daily counts can never be evicted. They are kept in a table
partitioned by month rather than in Spark's state store, which they would outgrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last_day, lit, sequence

from tallyhouse.functions.measures import sum_money
from tallyhouse.operators.activity import aggregate_daily_account_activity
from tallyhouse.operators.skew import is_broadcastable
from tallyhouse.operators.stack import union_all
from tallyhouse.operators.velocity import (
    LOOKBACK_DAYS,
    TXN_COUNT_THRESHOLD,
    add_rolling_totals,
)
from tallyhouse.plans.merge import upsert_by_keys
from tallyhouse.schema import DATE
from tallyhouse.sources.store import (
    PendingCommit,
    Snapshot,
    TableStore,
    month_partition_expr,
    repartition_for_write,
)
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.streaming.batches import StreamJob

ACCOUNT_DAYS = "account_days"
VELOCITY_ALERTS = "velocity_alerts"


def build_velocity_alerts_job(
    transactions: DataFrame,
    store: TableStore,
    lookback_days: int = LOOKBACK_DAYS,
    txns_over: int = TXN_COUNT_THRESHOLD,
) -> StreamJob:
    """Build a job that records in ``velocity_alerts`` each day an account violated the velocity rule.

    Each batch appends its counts to ``account_days`` and then recomputes the affected rolling
    windows. Counts only increase, so an alert can be updated but is never retracted.
    """

    def process_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        snapshot = store.snapshot()
        new_counts = commit.append(
            ACCOUNT_DAYS,
            repartition_for_write(
                commit, ACCOUNT_DAYS, aggregate_daily_account_activity(batch_df)
            ),
        )
        existing_counts = snapshot.read(
            ACCOUNT_DAYS, _find_affected_months(snapshot, commit, lookback_days)
        )
        counts = _get_candidate_account_counts(existing_counts, new_counts, txns_over)
        alerts = _compute_changed_windows(counts, lookback_days).filter(
            col("txn_count") > txns_over
        )
        upsert_by_keys(commit, VELOCITY_ALERTS, alerts, ["account_id", "alert_day"])

    source_df = transactions.select("account_id", "transaction_date", "amount")
    with store.change() as commit:
        activity_template = aggregate_daily_account_activity(source_df)
        commit.create(
            ACCOUNT_DAYS, activity_template.schema, month_partition_expr("txn_day")
        )
        alert_template = activity_template.withColumnRenamed("txn_day", "alert_day")
        commit.create(
            VELOCITY_ALERTS, alert_template.schema, month_partition_expr("alert_day")
        )
    return StreamJob(VELOCITY_ALERTS, source_df, store, process_batch)


def _find_affected_months(
    before: Snapshot, after: Snapshot, lookback_days: int
) -> set[str]:
    """Return the month partitions within ``lookback_days`` of any month with newly written folders."""
    old_folders, new_folders = (
        snapshot.tables[ACCOUNT_DAYS].folders for snapshot in (before, after)
    )
    months = {label for path, label in new_folders.items() if path not in old_folders}
    if not all(month[0].isdigit() for month in months):
        # Labels with a signed year, such as +10000, are truncated before the month, so skip pruning.
        return before.labels(ACCOUNT_DAYS)
    month_start = col("month").cast(DATE)
    affected_days = explode(
        sequence(month_start - lookback_days, last_day(month_start) + lookback_days)
    ).alias("txn_day")
    months_df = create_literal_df(
        after.spark, [{"month": month} for month in months], "month string"
    )
    return after.labels_of(ACCOUNT_DAYS, months_df.select(affected_days))


def _get_candidate_account_counts(
    existing_counts: DataFrame, new_counts: DataFrame, txns_over: int
) -> DataFrame:
    """Return counts for updated accounts whose total exceeds ``txns_over``, flagging new rows ``changed``.

    If the updated accounts can be broadcast, a semi join filters the existing counts before the
    shuffle. Otherwise the join is skipped, as it would shuffle those counts a second time.
    """
    updated_accounts = new_counts.select("account_id").distinct()
    if is_broadcastable(updated_accounts):
        existing_counts = existing_counts.join(
            updated_accounts, "account_id", "left_semi"
        )
    account_window = Window.partitionBy("account_id")
    is_candidate = F.max("changed").over(account_window) & (
        F.sum("txn_count").over(account_window) > txns_over
    )
    counts = union_all([existing_counts, new_counts.withColumn("changed", lit(True))])
    return counts.withColumn("is_busy", is_candidate).filter("is_busy").drop("is_busy")


def _compute_changed_windows(counts: DataFrame, lookback_days: int) -> DataFrame:
    """Return rolling totals for the windows that contain a ``changed`` count."""
    daily_totals = counts.groupBy("account_id", "txn_day").agg(
        F.sum("txn_count").alias("txn_count"),
        sum_money("total_amount").alias("total_amount"),
        F.max("changed").alias("changed"),
    )
    return (
        add_rolling_totals(daily_totals, lookback_days, window_changed=F.max("changed"))
        .filter("window_changed")
        .select(
            "account_id",
            col("txn_day").alias("alert_day"),
            col("window_count").alias("txn_count"),
            col("window_amount").alias("total_amount"),
        )
    )
