"""Scheduled compaction of the small files that appends and merges add to the transaction table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    create_map,
    expr,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
)

from tallyhouse.functions.measures import flagged_count, zero_if_null, sum_money
from tallyhouse.functions.times import month_of
from tallyhouse.plans.merge import merge_corrections
from tallyhouse.schema import ENTITIES, TRANSACTIONS
from tallyhouse.sources.store import PARTITION_BY_TRANSACTION_MONTH, Snapshot
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_TABLE = TRANSACTIONS.table


def compact_transactions(
    spark: SparkSession, warehouse_name: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Merge pending corrections and compact fragmented months without changing query results.

    A month is skipped if no file exceeds ``rows_per_file`` and it has at most twice the minimum
    number of files, so a second run rewrites nothing. The new files are committed atomically, and
    replaced folders are then removed from the catalog. Those written by this process are deleted,
    and older ones are left to the retention job; see ``TableStore.unused_folders``.

    Returns each month's control totals, with its ``files_before`` and ``files_after``.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    warehouse = Warehouse(spark, warehouse_name)
    with warehouse.change() as commit:
        initial_stats = file_stats = _collect_file_stats(commit)
        initial_metadata = commit.tables[_TABLE]
        for entity in ENTITIES:
            merge_corrections(commit, entity)
        if initial_metadata.partition_by != PARTITION_BY_TRANSACTION_MONTH:
            commit.replace(_TABLE, commit.read(_TABLE), PARTITION_BY_TRANSACTION_MONTH)
        if commit.tables[_TABLE] != initial_metadata:
            file_stats = _collect_file_stats(commit)
        min_file_counts = {
            stats.label: -(-stats.rows // rows_per_file) for stats in file_stats
        }
        target_file_counts = {
            stats.label: min_file_counts[stats.label]
            for stats in file_stats
            if stats.largest > rows_per_file
            or stats.files_before > 2 * min_file_counts[stats.label]
        }
        if target_file_counts:
            df = _repartition_by_month(
                commit.read(_TABLE, target_file_counts), target_file_counts
            )
            commit.append(
                _TABLE,
                df,
                replacing=target_file_counts,
                maxRecordsPerFile=rows_per_file,
            )
    if remaining_folders := warehouse.release_unused():
        log.warning(
            "%d replaced folders of earlier runs await the retention job",
            len(remaining_folders),
        )

    stats_records = [stats.asDict() for stats in initial_stats]
    initial_file_counts = create_literal_df(
        spark, stats_records, "label string, files_before bigint"
    )
    return (
        _read_with_file_metadata(warehouse.snapshot())
        .groupBy("label", month_of("transaction_date").alias("txn_month"))
        .agg(
            count("*").alias("row_count"),
            sum_money("amount").alias("total_volume"),
            flagged_count().alias("fraud_count"),
            count_distinct("file").alias("files_after"),
        )
        .join(initial_file_counts, "label", "left")
        .withColumn("files_before", zero_if_null("files_before"))
        .select(
            "txn_month",
            "row_count",
            "total_volume",
            "fraud_count",
            "files_before",
            "files_after",
        )
    )


def _read_with_file_metadata(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_uncorrected(_TABLE).withColumns(
        {"label": expr(PARTITION_BY_TRANSACTION_MONTH), "file": input_file_name()}
    )


def _collect_file_stats(snapshot: Snapshot) -> list:
    """Collect the row count, file count and maximum rows per file for each monthly partition."""
    file_row_counts = (
        _read_with_file_metadata(snapshot).groupBy("label", "file").count()
    )
    return (
        file_row_counts.groupBy("label")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("files_before"),
            F.max("count").alias("largest"),
        )
        .collect()
    )


def _repartition_by_month(df: DataFrame, bucket_counts: Mapping[str, int]) -> DataFrame:
    """Repartition each month into the given number of salt buckets.

    Each task writes at most one partially filled file per month.
    """
    label = expr(PARTITION_BY_TRANSACTION_MONTH)
    num_buckets = create_map(
        *[lit(item) for entry in bucket_counts.items() for item in entry]
    )[label]
    salt = pmod(F.hash(spark_partition_id(), TRANSACTIONS.key), num_buckets)
    return df.repartition(sum(bucket_counts.values()), label, salt)
