"""Customer and account queries: segmentation, retention, statements and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, clusters
from tallyhouse.operators import accounts, changes, customers, segments
from tallyhouse.plans import derived
from tallyhouse.queries import AS_OF
from tallyhouse.schema import ACCOUNTS, TRANSACTIONS
from tallyhouse.sources.scratch import create_scratch_tables
from tallyhouse.sources.tables import ParquetFolder


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment account holders, counting each account balance once per transaction."""
    tables = ParquetFolder(spark, data_dir)
    return segments.customer_segments(
        tables.customers, tables.accounts, tables.transactions
    )


def customer_segments_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment account holders, counting each account balance exactly once."""
    tables = ParquetFolder(spark, data_dir)
    return segments.segment_customers_per_account(
        tables.customers, tables.accounts, tables.transactions
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    tables = ParquetFolder(spark, data_dir)
    return segments.segment_distribution(
        tables.customers, tables.accounts, tables.transactions
    )


def segment_migration(
    spark: SparkSession, data_dir: str, boundary: date = date(2024, 1, 1)
) -> DataFrame:
    """Compute customer segment transitions between the periods before and after ``boundary``."""
    tables = ParquetFolder(spark, data_dir)
    return segments.compute_segment_migration(
        tables.customers, tables.accounts, tables.transactions, boundary
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts and new, retained and returning customers per month."""
    tables = ParquetFolder(spark, data_dir)
    return customers.monthly_active_customers(tables.accounts, tables.transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that transacts in later months."""
    tables = ParquetFolder(spark, data_dir)
    return customers.cohort_retention(
        tables.customers, tables.accounts, tables.transactions
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer."""
    tables = ParquetFolder(spark, data_dir)
    return customers.customer_overview(
        tables.customers, tables.accounts, tables.transactions
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5."""
    tables = ParquetFolder(spark, data_dir)
    return customers.customer_rfm_scores(tables.accounts, tables.transactions, as_of)


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by transaction volume in each country."""
    tables = ParquetFolder(spark, data_dir)
    return customers.top_customers_by_country(
        tables.customers, tables.accounts, tables.transactions
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by balance, activity and volume."""
    tables = ParquetFolder(spark, data_dir)
    return clusters.customer_clusters(tables.accounts, tables.transactions)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict next-quarter churn probability for customers active in the quarter before ``cutoff``."""
    tables = ParquetFolder(spark, data_dir)
    return churn.churn_scores(tables.accounts, tables.transactions, cutoff)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for each account by transaction type."""
    return accounts.account_statements(ParquetFolder(spark, data_dir).transactions)


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find active accounts that have not been used for more than 90 days."""
    tables = ParquetFolder(spark, data_dir)
    return accounts.dormant_accounts(tables.accounts, tables.transactions, as_of)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each account's status, type and owner."""
    output_tables = create_scratch_tables(spark, "history")
    return derived.write_account_history(ParquetFolder(spark, data_dir), output_tables)


def status_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged transactions with the account status as of the transaction date."""
    tables = ParquetFolder(spark, data_dir)
    return changes.status_at_transaction(
        tables.accounts, tables.staged(ACCOUNTS), tables.staged(TRANSACTIONS)
    )
