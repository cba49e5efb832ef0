"""Streaming ingestion of landing files and staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_date

from tallyhouse.operators import conform
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_all
from tallyhouse.operators.versions import deduplicate_by_key, get_latest_per_key
from tallyhouse.schema import ACCOUNTS, DATE, TRANSACTIONS, Entity
from tallyhouse.sources import landing
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import PendingCommit, TableStore
from tallyhouse.streaming.batches import StreamJob, filter_by_batch_keys

FIRST_ARRIVALS = "first_arrivals"
SEEN_IDS = "seen_ids"
ACCOUNT_VERSIONS = "account_versions"

_INITIAL, _UPDATED = "initial", "updated"
# Keep pages small: a point lookup by id reads one page from each sorted file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


def get_landed_table_name(entity: Entity) -> str:
    """Return the name of the table that ``build_landing_ingest_job`` loads."""
    return f"landed_{entity.name}"


def build_landing_ingest_job(
    archive_dir: str, store: TableStore, entity: Entity = TRANSACTIONS, **options: str
) -> StreamJob:
    """Build a job that casts records from new landing files and appends them to ``landed_<entity>``.

    Malformed records, null ids and values that violate the schema go to ``rejected_<entity>`` with their
    source file and reason. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """
    records = landing.stream_archive(store.spark, archive_dir, entity, **options)

    def build_outputs(batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df = conform.get_loadable_rows(
            landing.filter_well_formed_records(batch_df), entity
        )
        return {
            get_landed_table_name(entity): conform.cast_to_schema(valid_df, entity),
            entity.rejected_records_table: conform.get_rejected_records(
                batch_df, entity
            ),
        }

    def process_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        with cached(batch_df):
            for table, df in build_outputs(
                landing.deduplicate_batch_files(batch_df, archive_dir, entity)
            ).items():
                commit.append(table, df)

    with store.change() as commit:
        for table, df in build_outputs(records).items():
            commit.create(table, df.schema)
    return StreamJob(get_landed_table_name(entity), records, store, process_batch)


def build_transaction_dedup_job(
    staged_df: DataFrame, existing_df: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that appends one row per transaction id to ``first_arrivals``, skipping existing ids.

    Drops must arrive complete and oldest first; ties within a drop go to the greatest raw text.
    ``seen_ids`` is seeded from ``existing_df`` on the first run and extended with each appended id,
    so ids are tracked indefinitely without filling a state store. Each of its files is sorted.
    """
    key = TRANSACTIONS.key

    def sort_ids(df: DataFrame) -> DataFrame:
        return df.select(key).orderBy(key)

    def process_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        seen_ids = filter_by_batch_keys(
            commit.read(SEEN_IDS), batch_df, key, exact=False
        )
        earliest_df = deduplicate_by_key(batch_df, key, [-unix_date("drop_date")])
        new_df = conform.cast_to_schema(
            earliest_df.join(seen_ids, key, "left_anti"), TRANSACTIONS
        )
        appended_df = commit.append(FIRST_ARRIVALS, new_df)
        commit.append(SEEN_IDS, appended_df.select(key).sortWithinPartitions(key))

    with store.change() as commit:
        commit.create(FIRST_ARRIVALS, TRANSACTIONS.schema.add("drop_date", DATE))
        if SEEN_IDS not in commit.tables:
            ids = union_all(
                df.select(key) for df in (existing_df, commit.read(FIRST_ARRIVALS))
            )
            commit.append(
                SEEN_IDS, _sort_and_deduplicate(ids, key), **_SMALL_PAGE_OPTIONS
            )
    loadable_df = conform.get_loadable_rows(staged_df, TRANSACTIONS)
    return StreamJob(
        FIRST_ARRIVALS, loadable_df, store, process_batch, arrange={SEEN_IDS: sort_ids}
    )


def _sort_and_deduplicate(ids: DataFrame, key: str) -> DataFrame:
    """Return the distinct ids, sorted within each partition.

    Deduplication reuses the sort; ``distinct`` would also hold a hash table in the same task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        ids.withColumn("copy", row_number)
        .filter("copy = 1")
        .select(key)
        .sortWithinPartitions(key)
    )


def build_account_upsert_job(
    staged_df: DataFrame, initial_df: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that upserts accounts on top of ``initial_df``; see ``read_current_accounts``.

    Each batch appends its latest record per account to ``account_versions`` without reading the table.
    Versions carry their drop date and source text, so a late older record cannot override a newer one
    and the result is independent of arrival order. Compaction removes superseded versions.
    """

    def process_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        commit.append(ACCOUNT_VERSIONS, _get_latest_versions(batch_df))

    with store.change() as commit:
        if ACCOUNT_VERSIONS not in commit.tables:
            partition_expr = f"IF(updated_on IS NULL, '{_INITIAL}', '{_UPDATED}')"
            commit.create(
                ACCOUNT_VERSIONS, _get_latest_versions(staged_df).schema, partition_expr
            )
            commit.append(
                ACCOUNT_VERSIONS, union_all([commit.read(ACCOUNT_VERSIONS), initial_df])
            )
    loadable_df = conform.get_loadable_rows(staged_df, ACCOUNTS)
    return StreamJob(
        ACCOUNT_VERSIONS,
        loadable_df,
        store,
        process_batch,
        arrange={ACCOUNT_VERSIONS: _deduplicate_stored_versions},
    )


def read_current_accounts(store: TableStore) -> DataFrame:
    """Read the dimension maintained by ``build_account_upsert_job``; ``updated_on`` is each row's drop date."""
    snapshot = store.snapshot()
    join_keys = [ACCOUNTS.key]
    initial_df, updates_df = (
        snapshot.read(ACCOUNT_VERSIONS, [partition])
        for partition in (_INITIAL, _UPDATED)
    )
    unchanged_df = skew_join(
        initial_df, updates_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unchanged_df.unionByName(_deduplicate_stored_versions(updates_df)).drop(
        "source_text"
    )


def _get_latest_versions(records: DataFrame) -> DataFrame:
    latest_df = get_latest_per_key(records, ACCOUNTS.key)
    with_source_df = latest_df.withColumn("source_text", struct(*ACCOUNTS.columns))
    return conform.cast_to_schema(with_source_df, ACCOUNTS).withColumnRenamed(
        "drop_date", "updated_on"
    )


def _deduplicate_stored_versions(versions: DataFrame) -> DataFrame:
    return _get_latest_versions(
        versions.selectExpr("source_text.*", "updated_on AS drop_date")
    )
