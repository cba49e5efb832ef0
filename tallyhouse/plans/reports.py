"""Build reports from a single snapshot of a named warehouse and publish them for consumers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, grouping

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.measures import flagged_count, zero_if_null, sum_money
from tallyhouse.functions.times import day_of
from tallyhouse.operators import kpis, merchants, segments, velocity
from tallyhouse.operators.stack import union_with_label, union_all
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, Tables, create_literal_df
from tallyhouse.sources.warehouse import read_warehouse

DASHBOARD_SNAPSHOT = "dashboard_snapshot"
_PANEL_SCHEMA = (
    "panel string, label string, item_count bigint, amount decimal(25,2), "
    "fraud_rate_percentage double"
)

# The (count, amount) columns summed for each report's control totals.
_CONTROL_COLUMNS = {
    "monthly_growth": ("txn_count", "total_volume"),
    "customer_segments": ("total_transactions", "total_spent"),
    "merchant_fraud": ("total_transactions", "total_revenue"),
    "account_velocity": ("txn_count_last_30_days", "total_amount_last_30_days"),
}


def build_dashboard_panels(tables: Tables) -> DataFrame:
    """Build all dashboard rows by ``panel``, or only ``data_exists`` if there are no transactions."""
    customers = tables.customers
    accounts = tables.accounts
    transactions = tables.transactions
    if transactions.isEmpty():
        empty_state_rows = [{"panel": "data_exists", "item_count": 0}]
        return create_literal_df(
            transactions.sparkSession, empty_state_rows, _PANEL_SCHEMA
        )
    distribution_df = segments.segment_distribution(customers, accounts, transactions)
    panels = {
        "active_accounts": kpis.active_accounts(accounts).toDF("item_count"),
        "segment_distribution": distribution_df.toDF("label", "item_count"),
        "top_fraud_merchants": merchants.get_top_fraud_merchants(transactions).select(
            col("merchant_name").alias("label"),
            col("total_transactions").alias("item_count"),
            "fraud_rate_percentage",
        ),
    }
    return union_all(
        [_build_volume_panels(transactions), union_with_label("panel", panels)]
    )


def _build_volume_panels(transactions: DataFrame) -> DataFrame:
    """Build the daily trend and the three headline metrics from a single daily aggregation."""
    daily_df = transactions.groupBy(day_of("transaction_date").alias("day")).agg(
        count("*").alias("rows"),
        sum_money("amount").alias("volume"),
        flagged_count().alias("fraud"),
    )
    rollup_df = (
        daily_df.rollup("day")
        .agg(
            (grouping("day") == 1).alias("is_total"),
            F.sum("rows").alias("rows"),
            sum_money("volume").alias("volume"),
            F.sum("fraud").alias("fraud"),
        )
        .orderBy(desc("is_total"), desc_nulls_first("day"))
        .limit(1 + kpis.TREND_DAYS)
    )
    unpivot_expr = """stack(4,
        'daily_volume', CAST(day AS STRING), NULL, volume,
        'data_exists', NULL, rows, NULL,
        'total_volume', NULL, NULL, volume,
        'fraud_count', NULL, fraud, NULL
    ) AS (panel, label, item_count, amount)"""
    panels_df = rollup_df.selectExpr("is_total", unpivot_expr)
    return panels_df.filter("is_total != (panel = 'daily_volume')").drop("is_total")


def publish_dashboard(
    spark: SparkSession,
    warehouse_name: str,
    output_path: str,
    location: str | None = None,
) -> DataFrame:
    """Write the dashboard panels to ``dashboard_snapshot`` in the table store at ``output_path``.

    The dashboard can keep reading the previous snapshot until the new one is committed.
    """
    panels_df = build_dashboard_panels(read_warehouse(spark, warehouse_name, location))
    with TableStore(spark, output_path).change() as change:
        change.replace(DASHBOARD_SNAPSHOT, panels_df)
    return change.read(DASHBOARD_SNAPSHOT)


def account_velocity(tables: Tables, as_of: date) -> DataFrame:
    """Build the velocity report, reading only the monthly partitions in the lookback window."""
    recent_df = tables.transactions_since(
        as_of - timedelta(days=velocity.LOOKBACK_DAYS)
    )
    return velocity.account_velocity(
        tables.customers, tables.accounts, recent_df, as_of
    )


def write_kpi_report(
    spark: SparkSession,
    warehouse_name: str,
    as_of: date,
    output_path: str,
    location: str | None = None,
) -> DataFrame:
    """Write the four management reports to a Parquet folder, and return their control totals."""
    tables = read_warehouse(spark, warehouse_name, location)
    customers = tables.customers
    accounts = tables.accounts
    transactions = tables.transactions
    reports = {
        "monthly_growth": kpis.monthly_growth(transactions),
        "customer_segments": segments.customer_segments(
            customers, accounts, transactions
        ),
        "merchant_fraud": merchants.merchant_fraud(transactions),
        "account_velocity": account_velocity(tables, as_of),
    }

    def write_report(report_name: str) -> DataFrame:
        count_col, amount_col = _CONTROL_COLUMNS[report_name]
        return (
            ParquetFolder(spark, output_path)
            .write(report_name, reports[report_name])
            .agg(
                count("*").alias("row_count"),
                zero_if_null(F.sum(count_col)).alias("txn_count"),
                sum_money(amount_col).alias("total_amount"),
            )
        )

    return union_with_label(
        "report",
        dict(zip(reports, map_concurrently(spark, write_report, reports), strict=True)),
    )
