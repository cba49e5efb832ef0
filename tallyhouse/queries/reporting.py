"""Queries for the dashboard, the management report and transaction volume trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import forecast
from tallyhouse.operators import kpis, sketches
from tallyhouse.plans import derived, monthly_summary, reports
from tallyhouse.queries import AS_OF
from tallyhouse.schema import TRANSACTIONS
from tallyhouse.sources import warehouse
from tallyhouse.sources.scratch import new_scratch_path, create_scratch_tables
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder

ACTIVITY_BY_COUNTRY_AND_ACCOUNT_TYPE = """
WITH usage AS (
    SELECT account_id, COUNT(*) AS txn_count, SUM(amount) AS volume
    FROM fact_transactions
    GROUP BY account_id
), ownership AS (
    SELECT account_id, MAX(customer_id) AS customer_id, MAX(account_type) AS account_type
    FROM dim_accounts
    GROUP BY account_id
), holdings AS (
    SELECT customer_id, account_type, COUNT(*) AS accounts, SUM(txn_count) AS txn_count,
           SUM(volume) AS volume
    FROM ownership JOIN usage USING (account_id)
    GROUP BY customer_id, account_type
), residence AS (
    SELECT customer_id, MAX(country) AS country FROM dim_customers GROUP BY customer_id
)
SELECT country, account_type, CAST(SUM(accounts) AS BIGINT) AS used_accounts,
       CAST(SUM(txn_count) AS BIGINT) AS txn_count, CAST(SUM(volume) AS DECIMAL(25, 2)) AS volume
FROM holdings JOIN residence USING (customer_id)
GROUP BY country, account_type
"""


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts of all transactions."""
    return kpis.total_volume(ParquetFolder(spark, data_dir).transactions)


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active accounts."""
    return kpis.active_accounts(ParquetFolder(spark, data_dir).accounts)


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions flagged as fraud."""
    return kpis.fraud_count(ParquetFolder(spark, data_dir).transactions)


def data_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the warehouse contains any transactions, along with their count."""
    return kpis.data_exists(ParquetFolder(spark, data_dir).transactions)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume for the 30 most recent dates with data."""
    return kpis.daily_volume(ParquetFolder(spark, data_dir).transactions)


def rolling_30_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate over a trailing window of 30 calendar days for each day."""
    return kpis.rolling_30_day_volume(ParquetFolder(spark, data_dir).transactions)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 6, 1)
) -> DataFrame:
    """Return 30 days of forecast, actual and prior-week volume per transaction type."""
    return forecast.daily_volume_forecast(
        ParquetFolder(spark, data_dir).transactions, start
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and transaction count, with month-over-month growth."""
    return kpis.monthly_growth(ParquetFolder(spark, data_dir).transactions)


def monthly_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth by customer country."""
    tables = ParquetFolder(spark, data_dir)
    return kpis.monthly_growth_by_country(
        tables.customers, tables.accounts, tables.transactions
    )


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud by month, account type and transaction type, with all subtotals."""
    tables = ParquetFolder(spark, data_dir)
    return kpis.volume_cube(tables.accounts, tables.transactions)


def incremental_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged drops in order and report how each restates the stored monthly totals."""
    tables = ParquetFolder(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "monthly-summary"))
    monthly_summary.initialize_summary(store, tables.transactions)
    return monthly_summary.catch_up(store, tables.staged(TRANSACTIONS))


def wide_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions enriched with account and customer details, partitioned by month."""
    output = create_scratch_tables(spark, "wide")
    return derived.write_wide_transactions(ParquetFolder(spark, data_dir), output)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard panels and return the stored snapshot."""
    database = warehouse.register_folder_as_database(ParquetFolder(spark, data_dir))
    return reports.publish_dashboard(
        spark, database, new_scratch_path(spark, "dashboard")
    )


def kpi_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the four management reports and return their control totals."""
    database = warehouse.register_folder_as_database(ParquetFolder(spark, data_dir))
    return reports.write_kpi_report(
        spark, database, as_of, new_scratch_path(spark, "kpi-report")
    )


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    statement: str = ACTIVITY_BY_COUNTRY_AND_ACCOUNT_TYPE,
) -> DataFrame:
    """Run a SQL query against the warehouse. Defaults to activity by country and account type."""
    return warehouse.query_warehouse(ParquetFolder(spark, data_dir), statement)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account counts per day and over a trailing 30-day window."""
    return sketches.approx_active_accounts(ParquetFolder(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts by type and fraud flag."""
    return sketches.approx_amount_quantiles(ParquetFolder(spark, data_dir).transactions)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and merchants with at least 0.5% of all transactions, with estimated counts."""
    return sketches.approx_heavy_hitters(ParquetFolder(spark, data_dir).transactions)
