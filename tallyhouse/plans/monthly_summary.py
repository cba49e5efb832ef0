"""Monthly summary table, updated incrementally from each data drop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.measures import sum_money
from tallyhouse.functions.times import month_of
from tallyhouse.operators import conform
from tallyhouse.operators.stack import union_all
from tallyhouse.schema import DATE, MONEY_TOTAL, TRANSACTIONS
from tallyhouse.sources.store import TableStore

MONTHLY_VOLUME = "monthly_volume"
_APPLIED_DROPS = "monthly_volume_drops"


def initialize_summary(store: TableStore, transactions: DataFrame) -> None:
    """Create the summary table from the stored transactions if it does not exist.

    The table holds each month's ``txn_count`` and ``total_volume``. Months affected by the latest
    drop also record that drop's ``drop_date``, ``added_count`` and ``added_volume``.
    """
    with store.change() as commit:
        if MONTHLY_VOLUME not in commit.tables:
            monthly_totals = _compute_monthly_totals(transactions).select(
                lit(None).cast(DATE).alias("drop_date"),
                "txn_month",
                lit(None).cast("long").alias("added_count"),
                lit(None).cast(MONEY_TOTAL).alias("added_volume"),
                "txn_count",
                "total_volume",
            )
            commit.replace(MONTHLY_VOLUME, monthly_totals)


def apply_drop(store: TableStore, staged: DataFrame, drop_date: date) -> DataFrame:
    """Add one drop's loadable transactions, including late-arriving ones, to the monthly totals.

    Only that drop and the summary are read. Returns the restated months, or an empty DataFrame if
    the drop was already applied.
    """
    with store.change() as commit:
        applied_drops = commit.marks.get(_APPLIED_DROPS, [])
        if drop_date.isoformat() in applied_drops:
            return commit.read(MONTHLY_VOLUME).limit(0)
        new_txns = conform.get_loadable_rows(
            staged.filter(col("drop_date") == drop_date), TRANSACTIONS
        )
        added_totals = _compute_monthly_totals(
            conform.cast_to_schema(new_txns, TRANSACTIONS)
        )
        existing_totals = commit.read(MONTHLY_VOLUME).select(*added_totals.columns)
        is_added = col("drop_date").isNotNull()
        updated_totals = (
            union_all(
                [existing_totals, added_totals.withColumn("drop_date", lit(drop_date))]
            )
            .groupBy("txn_month")
            .agg(
                F.max("drop_date").alias("drop_date"),
                F.sum(when(is_added, col("txn_count"))).alias("added_count"),
                sum_money(when(is_added, col("total_volume"))).alias("added_volume"),
                F.sum("txn_count").alias("txn_count"),
                sum_money("total_volume").alias("total_volume"),
            )
        )
        commit.replace(
            MONTHLY_VOLUME, updated_totals.select(*commit.read(MONTHLY_VOLUME).columns)
        )
        commit.marks[_APPLIED_DROPS] = [*applied_drops, drop_date.isoformat()]
    return commit.read(MONTHLY_VOLUME).filter(is_added)


def catch_up(store: TableStore, staged: DataFrame) -> DataFrame:
    """Apply all staged drops in chronological order and return the resulting restatements."""
    drop_dates = sorted(
        row.drop_date for row in staged.select("drop_date").distinct().collect()
    )
    empty_df = store.read(MONTHLY_VOLUME).limit(0)
    return union_all(
        [empty_df, *[apply_drop(store, staged, drop_date) for drop_date in drop_dates]]
    )


def _compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    return (
        transactions.groupBy(month_of("transaction_date").alias("txn_month"))
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("total_volume"))
        .filter(col("txn_month").isNotNull())
    )
