"""Synthetic data sized to match a real extract, for load tests that must not use real records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import generate
from tallyhouse.queries import AS_OF
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from tallyhouse.sources.delivery import write_delivery
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import ParquetFolder

SEED = 42
TRANSACTIONS_PER_ACCOUNT = 5


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate one synthetic customer per existing customer row and export them as CSV."""
    row_count = ParquetFolder(spark, data_dir).customers.count()
    return _export_csv(
        generate.generate_customers(spark, row_count, seed=seed, as_of=as_of), CUSTOMERS
    )


def generate_accounts(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate one to three synthetic accounts per customer and export them as CSV."""
    customers = ParquetFolder(spark, data_dir).customers
    return _export_csv(
        generate.generate_accounts(customers, seed=seed, as_of=as_of), ACCOUNTS
    )


def generate_transactions(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate five synthetic transactions per account row and export them as CSV.

    Transactions are assigned to active accounts only.
    """
    accounts = ParquetFolder(spark, data_dir).accounts
    row_count = TRANSACTIONS_PER_ACCOUNT * accounts.count()
    transactions = generate.generate_transactions(
        accounts, row_count, seed=seed, as_of=as_of
    )
    return _export_csv(transactions, TRANSACTIONS)


def _export_csv(rows: DataFrame, entity: Entity) -> DataFrame:
    write_delivery(new_scratch_path(rows.sparkSession, "landing"), {entity: rows})
    return rows
