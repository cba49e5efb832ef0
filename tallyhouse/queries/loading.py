"""Warehouse load and export queries: type casting, upserts, compaction and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import conform
from tallyhouse.plans import compaction, derived, exchange, merge, rebuild
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from tallyhouse.sources.scratch import new_scratch_path, create_scratch_tables
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.sources.warehouse import create_scratch_warehouse


def conform_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast staged customers to the warehouse schema and quarantine invalid rows."""
    return _conform(spark, data_dir, CUSTOMERS, strict)


def conform_accounts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast staged accounts to the warehouse schema and quarantine invalid rows."""
    return _conform(spark, data_dir, ACCOUNTS, strict)


def conform_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast staged transactions to the warehouse schema and quarantine invalid rows."""
    return _conform(spark, data_dir, TRANSACTIONS, strict)


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse with valid keys from the staged rows and summarize their load outcomes."""
    warehouse = create_scratch_warehouse(spark)
    rebuild.rebuild_with_valid_keys(warehouse, ParquetFolder(spark, data_dir))
    return rebuild.summarize_load_outcomes(warehouse.snapshot())


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged customers into a copy of the customer table and return the result."""
    return _upsert(spark, data_dir, CUSTOMERS)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged transactions into a copy of the transaction table and return the result."""
    return _upsert(spark, data_dir, TRANSACTIONS)


def compact_transactions(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Append every drop, compact the table, and return totals and file counts per month."""
    tables = ParquetFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    loadable_df = conform.get_loadable_rows(tables.staged(TRANSACTIONS), TRANSACTIONS)
    with warehouse.change() as change:
        change.replace(TRANSACTIONS.table, tables.transactions)
        for (drop_date,) in sorted(
            tables.staged(TRANSACTIONS).select("drop_date").distinct().collect()
        ):
            batch_df = loadable_df.filter(loadable_df.drop_date == drop_date).drop(
                "drop_date"
            )
            change.append(
                TRANSACTIONS.table, conform.cast_to_schema(batch_df, TRANSACTIONS)
            )
    return compaction.compact_transactions(spark, warehouse.name, rows_per_file)


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by id, retaining the removed rows for audit."""
    output_tables = create_scratch_tables(spark, "repair")
    return derived.repair_transactions(ParquetFolder(spark, data_dir), output_tables)


def publish_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse tables as CSV and return the delivery manifest."""
    output_path = new_scratch_path(spark, "landing")
    return exchange.publish_landing_files(
        spark, ParquetFolder(spark, data_dir), output_path
    )


def _conform(
    spark: SparkSession, data_dir: str, entity: Entity, strict: bool
) -> DataFrame:
    output_tables = create_scratch_tables(spark, "conformed")
    return derived.write_conformed(
        ParquetFolder(spark, data_dir), entity, output_tables, strict
    )


def _upsert(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    tables = ParquetFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.load({entity.table: tables.read(entity.table)})
    return merge.upsert(warehouse, entity, tables.staged(entity))
