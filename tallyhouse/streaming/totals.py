"""Streaming aggregations over typed transactions, which may arrive out of order.

No watermark is set, so late rows are always counted and a bad future date cannot cause other rows
to be dropped. State still stays small, with one entry per day or merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.measures import flagged_count, sum_money
from tallyhouse.functions.times import day_of
from tallyhouse.operators.kpis import headline_figures
from tallyhouse.operators.merchants import (
    MERCHANT_RATE_COLUMNS,
    compute_merchant_fraud_rates,
)
from tallyhouse.operators.versions import deduplicate_by_key
from tallyhouse.plans.merge import upsert_by_keys
from tallyhouse.sources.store import PendingCommit, TableStore, month_partition_expr
from tallyhouse.sources.tables import Tables, create_literal_df
from tallyhouse.streaming.batches import StreamJob

HEADLINE_KPIS = "headline_kpis"
DAILY_VOLUME = "daily_volume"
MERCHANT_RATES = "merchant_rates"


def build_headline_kpis_job(transactions: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains the single ``headline_kpis`` row: count, total volume and fraud count."""
    kpis = headline_figures(transactions)
    with store.change() as commit:
        if HEADLINE_KPIS not in commit.tables:
            initial_rows = [{"row_count": 0, "fraud_count": 0}]
            commit.replace(
                HEADLINE_KPIS, create_literal_df(store.spark, initial_rows, kpis.schema)
            )
    return StreamJob(
        HEADLINE_KPIS,
        kpis,
        store,
        lambda commit, batch_df: commit.replace(HEADLINE_KPIS, batch_df),
        "complete",
    )


def build_daily_volume_job(transactions: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that upserts ``daily_volume``, correcting past days as late transactions arrive."""
    daily_totals = transactions.groupBy(
        day_of("transaction_date").alias("txn_day")
    ).agg(
        count("*").alias("txn_count"),
        flagged_count().alias("fraud_count"),
        sum_money("amount").alias("daily_volume"),
    )

    def process_batch(commit: PendingCommit, updates_df: DataFrame) -> None:
        upsert_by_keys(commit, DAILY_VOLUME, updates_df, ["txn_day"])

    with store.change() as commit:
        commit.create(
            DAILY_VOLUME, daily_totals.schema, month_partition_expr("txn_day")
        )
    return StreamJob(DAILY_VOLUME, daily_totals, store, process_batch, "update")


def merchant_fraud(transactions: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains per-merchant counts and fraud rates; see ``read_merchant_rates``.

    Each batch appends rows to ``merchant_rates`` only for the merchants it updated.
    Compaction removes the superseded rows.
    """
    rates = compute_merchant_fraud_rates(transactions).select(*MERCHANT_RATE_COLUMNS)

    def process_batch(commit: PendingCommit, updates_df: DataFrame) -> None:
        commit.append(MERCHANT_RATES, updates_df.hint("rebalance"))

    with store.change() as commit:
        commit.create(MERCHANT_RATES, rates.schema)
    return StreamJob(
        MERCHANT_RATES,
        rates,
        store,
        process_batch,
        "update",
        {MERCHANT_RATES: _get_latest_rates},
    )


def read_merchant_rates(tables: Tables, txns_over: int = 10) -> DataFrame:
    """Read the latest metrics for merchants with enough transactions (over ``txns_over``) to be ranked."""
    return _get_latest_rates(
        tables.read(MERCHANT_RATES).filter(col("total_transactions") > txns_over)
    )


def _get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest row per merchant. Counts only increase, so the highest count is the latest."""
    return deduplicate_by_key(rates, "merchant_name", [col("total_transactions")])
