"""Fraud and anti-money laundering queries: rankings, rules, network analysis and model scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import start_of_day
from tallyhouse.models import anomalies
from tallyhouse.models.fraud import FraudModel
from tallyhouse.operators import alerts, merchants, networks, segments, velocity
from tallyhouse.queries import AS_OF
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import ParquetFolder


def merchant_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchants by fraud rate, with the amount at risk."""
    return merchants.merchant_fraud(ParquetFolder(spark, data_dir).transactions)


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by fraud rate."""
    return merchants.get_top_fraud_merchants(
        ParquetFolder(spark, data_dir).transactions
    )


def monthly_top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by fraud rate for each month."""
    return merchants.get_monthly_top_fraud_merchants(
        ParquetFolder(spark, data_dir).transactions
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each merchant's visitors with fraud elsewhere within 30 days."""
    return merchants.common_purchase_points(ParquetFolder(spark, data_dir).transactions)


def fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate and losses per customer segment and country."""
    tables = ParquetFolder(spark, data_dir)
    return segments.compute_fraud_by_segment(
        tables.customers, tables.accounts, tables.transactions
    )


def account_velocity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find accounts with more than 100 transactions in the last 30 days."""
    tables = ParquetFolder(spark, data_dir)
    return velocity.account_velocity(
        tables.customers, tables.accounts, tables.transactions, as_of
    )


def peak_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that ever exceeded the velocity threshold, and when they did."""
    return velocity.peak_account_velocity(ParquetFolder(spark, data_dir).transactions)


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account activity over the trailing day and month for each transaction."""
    return velocity.transaction_velocity(ParquetFolder(spark, data_dir).transactions)


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three or more deposits just under 10,000 within a week."""
    return alerts.structuring_alerts(ParquetFolder(spark, data_dir).transactions)


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deposits of 5,000 or more where 90% flows out of the account within a day."""
    return alerts.pass_through_alerts(ParquetFolder(spark, data_dir).transactions)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made under a new id within five minutes."""
    return alerts.double_charges(ParquetFolder(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are unusually high for their account and transaction type."""
    return alerts.amount_outliers(ParquetFolder(spark, data_dir).transactions)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customer ids linked by shared emails and addresses."""
    return networks.linked_customers(ParquetFolder(spark, data_dir).customers)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by fraud at the same merchant in the same month."""
    return networks.fraud_rings(ParquetFolder(spark, data_dir).transactions)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's and merchant's risk from its own fraud and that of its counterparties."""
    return networks.fraud_risk_propagation(ParquetFolder(spark, data_dir).transactions)


def fraud_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Train and save a fraud model on transactions before ``cutoff``, then score those on or after."""
    transactions = ParquetFolder(spark, data_dir).transactions
    is_before_cutoff = col("transaction_date") < start_of_day(cutoff)
    model_path = new_scratch_path(spark, "fraud-model")
    FraudModel.train(transactions.filter(is_before_cutoff)).save(model_path)
    scored_df = FraudModel.load(spark, model_path).score(
        transactions.filter(~is_before_cutoff)
    )
    return scored_df.select(
        "transaction_id", "transaction_date", "amount", "is_fraud", "fraud_score"
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by how far their behaviour deviates from their peer group."""
    tables = ParquetFolder(spark, data_dir)
    return anomalies.account_anomaly_scores(tables.accounts, tables.transactions)
