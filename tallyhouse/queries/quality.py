"""Data quality checks and profiling for the staging and warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import changes, quality
from tallyhouse.operators.profile import column_profile
from tallyhouse.operators.stack import union_with_label
from tallyhouse.queries import AS_OF
from tallyhouse.schema import ACCOUNTS, ENTITIES, TRANSACTIONS
from tallyhouse.sources.tables import ParquetFolder


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the six staging and warehouse tables."""
    tables = ParquetFolder(spark, data_dir)
    violations = {
        table: quality.find_primary_key_violations(tables.read(table), entity.key)
        for entity in ENTITIES
        for table in (entity.staging_table, entity.table)
    }
    return union_with_label("table_name", violations)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned accounts and transactions in staging and in the warehouse."""
    tables = ParquetFolder(spark, data_dir)
    violations = {
        child: quality.find_foreign_key_violations(
            tables.read(child), tables.read(parent), entity
        )
        for entity in (ACCOUNTS, TRANSACTIONS)
        for child, parent in (
            (entity.staging_table, entity.parent.staging_table),
            (entity.table, entity.parent.table),
        )
    }
    return union_with_label("table_name", violations)


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that do not conform to their warehouse column definition."""
    tables = ParquetFolder(spark, data_dir)
    violations = {
        entity.staging_table: quality.find_type_violations(
            tables.staged(entity), entity
        )
        for entity in ENTITIES
    }
    return union_with_label("table_name", violations)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for each staging table, grouped by drop date."""
    tables = ParquetFolder(spark, data_dir)
    profiles = {
        entity.staging_table: column_profile(tables.staged(entity), by=["drop_date"])
        for entity in ENTITIES
    }
    return union_with_label("table_name", profiles)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction arrival delays for each drop."""
    return changes.late_arrivals(ParquetFolder(spark, data_dir).staged(TRANSACTIONS))


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that a refresh from staging would make to each account."""
    tables = ParquetFolder(spark, data_dir)
    return changes.reconcile_accounts(tables.accounts, tables.staged(ACCOUNTS))


def warehouse_rule_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the warehouse rows that violate each business rule."""
    tables = ParquetFolder(spark, data_dir)
    return quality.audit_warehouse_rules(
        tables.customers, tables.accounts, tables.transactions, as_of
    )
