"""Tables derived from staging or the warehouse and written to a Parquet folder.

Each job returns its main table as written, and a rerun overwrites the previous output.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import start_of_day
from tallyhouse.operators import accounts, changes, conform, duplicates
from tallyhouse.schema import ACCOUNTS, TRANSACTIONS, Entity
from tallyhouse.sources.tables import ParquetFolder, Tables

ACCOUNT_HISTORY = "account_history"
REPAIRED_TRANSACTIONS = "repaired_transactions"
REMOVED_TRANSACTIONS = "removed_transactions"
WIDE_TRANSACTIONS = "wide_transactions"

# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_conformed(
    source: Tables, entity: Entity, output: ParquetFolder, strict: bool = False
) -> DataFrame:
    """Write conforming rows to ``conformed_<entity>`` and the rest to ``quarantine_<entity>``.

    If ``strict`` is set, a nonconforming row raises an error before either table is written.
    """
    staged = source.staged(entity)
    conformed = conform.conform(staged, entity, strict)
    output.write(
        entity.quarantine_table, conform.get_nonconforming_rows(staged, entity)
    )
    return output.write(f"conformed_{entity.name}", conformed)


def write_account_history(source: Tables, output: ParquetFolder) -> DataFrame:
    """Write ``account_history`` to preserve the past versions that a full refresh would discard."""
    history = changes.account_history(source.accounts, source.staged(ACCOUNTS))
    return output.write(ACCOUNT_HISTORY, history)


def repair_transactions(source: Tables, output: ParquetFolder) -> DataFrame:
    """Deduplicate transactions by id and write them to ``repaired_transactions``.

    Dropped rows are written to ``removed_transactions`` for auditing.
    """
    dedup_result = duplicates.deduplicate(source.transactions, TRANSACTIONS.key)
    output.write(REMOVED_TRANSACTIONS, dedup_result.removed)
    return output.write(REPAIRED_TRANSACTIONS, dedup_result.kept)


def write_wide_transactions(source: Tables, output: ParquetFolder) -> DataFrame:
    """Write ``wide_transactions`` partitioned by ``txn_month``, including rows with a null date."""
    enriched = accounts.enrich_transactions(
        source.customers, source.accounts, source.transactions
    )
    path = output.path(WIDE_TRANSACTIONS)
    (
        enriched.hint("rebalance", "txn_month")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="txn_month")
    )
    return (
        output.spark.read.schema(enriched.schema)
        .parquet(path)
        .select(*enriched.columns)
    )


def rebuild_wide_month(
    source: Tables, output: ParquetFolder, month: date | None
) -> None:
    """Overwrite one monthly partition of ``wide_transactions``; ``None`` is the null partition.

    Only that month's transactions are read. If none remain, the partition is emptied.
    """
    txn_time = col("transaction_date")
    if month is None:
        partition = _NULL_PARTITION
        predicate = txn_time.isNull()
    else:
        month_start = month.replace(day=1)
        next_month = (month_start + timedelta(days=31)).replace(day=1)
        partition = month_start
        predicate = (txn_time >= start_of_day(month_start)) & (
            txn_time < start_of_day(next_month)
        )
    enriched = accounts.enrich_transactions(
        source.customers, source.accounts, source.transactions.filter(predicate)
    )
    enriched.drop("txn_month").hint("rebalance").write.parquet(
        f"{output.path(WIDE_TRANSACTIONS)}/txn_month={partition}", mode="overwrite"
    )
