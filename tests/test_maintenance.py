"""Tests for the output and idempotency of rebuilds, merges and derived tables."""

from collections import Counter
from datetime import date

import pytest

from tallyhouse.operators.conform import conform
from tallyhouse.plans import compaction, derived, merge, monthly_summary, rebuild
from tallyhouse.queries import loading
from tallyhouse.schema import ENTITIES, TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.tables import CatalogDatabase, ParquetFolder
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    create_df,
    july,
    collect_sorted_rows,
    make_staged_txn,
    transactions,
    make_txn,
    write_tables,
)


def staged(spark, rows):
    return create_df(spark, TRANSACTIONS.staging_schema, rows)


def inject_write_failure(monkeypatch, warehouse, failing_table):
    original_write = warehouse.write_folders

    def write_or_fail(table, *args):
        if table == failing_table:
            raise OSError("disk full")
        return original_write(table, *args)

    monkeypatch.setattr(warehouse, "write_folders", write_or_fail)


def test_rebuild_is_atomic_and_retry_is_idempotent(
    spark, warehouse, awkward_dir, monkeypatch
):
    def collect_totals():
        return collect_sorted_rows(
            rebuild.compute_table_totals(CatalogDatabase(spark, warehouse.name))
        )

    tables = ParquetFolder(spark, awkward_dir)
    warehouse.load({entity.table: tables.read(entity.table) for entity in ENTITIES})
    totals_before = collect_totals()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, warehouse, TRANSACTIONS.table)
        rebuild.rebuild(warehouse, tables)
    assert collect_totals() == totals_before
    rebuild.rebuild(warehouse, tables)
    totals_after = collect_totals()
    rebuild.rebuild(warehouse, tables)
    assert collect_totals() == totals_after
    assert not set(totals_after) & set(totals_before)


def test_every_staged_row_is_either_loaded_or_quarantined_unchanged(
    spark, warehouse, awkward_dir
):
    tables = ParquetFolder(spark, awkward_dir)
    for _ in range(2):
        rebuild.rebuild_with_valid_keys(warehouse, tables)
    ids = {}
    for entity in ENTITIES:
        loaded_rows = warehouse.read(entity.table).collect()
        ids[entity] = {row[0] for row in loaded_rows}
        assert len(ids[entity] - {None}) == len(loaded_rows)
        if entity.parent:
            assert {row[entity.parent.key] for row in loaded_rows} - {None} <= ids[
                entity.parent
            ]
        staged_rows = Counter(collect_sorted_rows(tables.staged(entity)))
        rejected_rows = Counter(
            collect_sorted_rows(warehouse.read(entity.quarantine_table).drop("reason"))
        )
        assert rejected_rows <= staged_rows
        assert sorted(
            row[0] for row in (staged_rows - rejected_rows).elements()
        ) == sorted(ids[entity])


def test_upsert_rewrites_nothing_and_merge_corrections_rewrites_only_affected_months(
    spark, warehouse
):
    timestamps = {"moved": "2024-01-05", "jan": "2024-01-06", "apr": "2024-04-01"}
    existing_rows = [make_txn(key, at=ts) for key, ts in timestamps.items()]
    warehouse.load({TRANSACTIONS.table: transactions(spark, existing_rows)})
    folders_before = warehouse.snapshot().tables[TRANSACTIONS.table].folders
    timestamps = {"moved": "2024-03-01", "new": "2024-02-02", None: "2024-02-03"}
    updates_df = staged(
        spark, [make_staged_txn(key, at=ts) for key, ts in timestamps.items()]
    )
    merged_df = merge.upsert(warehouse, TRANSACTIONS, updates_df)
    assert collect_sorted_rows(merged_df, "transaction_id", "merge_action") == [
        ("apr", "kept"),
        ("jan", "kept"),
        ("moved", "updated"),
        ("new", "inserted"),
    ]
    assert (
        folders_before.keys()
        <= warehouse.snapshot().tables[TRANSACTIONS.table].folders.keys()
    )
    expected = collect_sorted_rows(merged_df.drop("merge_action"))
    assert (
        collect_sorted_rows(spark.table(f"{warehouse.name}.{TRANSACTIONS.table}"))
        == expected
    )
    since_march_df = warehouse.transactions_since(date(2024, 3, 1))
    assert collect_sorted_rows(since_march_df, "transaction_id") == [
        ("apr",),
        ("moved",),
    ]

    merge.upsert(warehouse, TRANSACTIONS, updates_df)
    assert collect_sorted_rows(warehouse.transactions) == expected
    assert collect_sorted_rows(
        warehouse.read(TRANSACTIONS.quarantine_table), "reason"
    ) == [("null_key",)]

    with warehouse.change() as change:
        merge.merge_corrections(change, TRANSACTIONS)
    snapshot = warehouse.snapshot()
    assert (
        collect_sorted_rows(snapshot.read_uncorrected(TRANSACTIONS.table)) == expected
    )
    unchanged_folders = (
        folders_before.keys() & snapshot.tables[TRANSACTIONS.table].folders.keys()
    )
    assert [folders_before[folder] for folder in unchanged_folders] == ["2024-04"]


def test_full_load_clears_pending_corrections(spark, warehouse):
    warehouse.load(
        {TRANSACTIONS.table: transactions(spark, [make_txn("t1", amount=5)])}
    )
    merge.upsert(
        warehouse, TRANSACTIONS, staged(spark, [make_staged_txn("t1", amount="6")])
    )
    with pytest.raises(ValueError, match="corrections"), warehouse.change() as change:
        change.append(TRANSACTIONS.table, transactions(spark, [make_txn("t1")]))
    warehouse.load(
        {TRANSACTIONS.table: transactions(spark, [make_txn("t1", amount=7)])}
    )
    assert collect_sorted_rows(
        spark.table(f"{warehouse.name}.{TRANSACTIONS.table}"), "amount"
    ) == [(7,)]


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a warehouse with five small January files, one oversized null-date file and one March file."""
    with warehouse.change() as change:
        for rows in [[make_txn("copy")]] * 5 + [
            [make_txn("copy", at=None)] * 25 + [make_txn(1, at="2024-03-01")]
        ]:
            change.append(TRANSACTIONS.table, transactions(spark, rows))
    return warehouse


def test_compaction_rewrites_only_partitions_outside_file_limits(spark, fragmented):
    def get_folders():
        return fragmented.snapshot().tables[TRANSACTIONS.table].folders

    rows = collect_sorted_rows(fragmented.transactions)
    folders_before = get_folders()
    stats_df = compaction.compact_transactions(spark, fragmented.name, rows_per_file=10)
    undated, *dated = collect_sorted_rows(
        stats_df, "txn_month", "row_count", "files_before", "files_after"
    )
    assert undated[:3] == (None, 25, 1) and 3 <= undated[3] <= 6
    assert dated == [(date(2024, 1, 1), 5, 5, 1), (date(2024, 3, 1), 1, 1, 1)]
    assert (
        collect_sorted_rows(spark.table(f"{fragmented.name}.{TRANSACTIONS.table}"))
        == rows
    )
    assert [
        month for path, month in folders_before.items() if files.exists(spark, path)
    ] == ["2024-03"]
    assert (
        spark.sql(
            f"SHOW PARTITIONS {fragmented.name}.fact_transactions_folders"
        ).count()
        == 3
    )

    compacted_folders = get_folders()
    compaction.compact_transactions(spark, fragmented.name, rows_per_file=10)
    assert get_folders() == compacted_folders


def test_compaction_after_every_drop_preserves_monthly_row_counts(spark, awkward_dir):
    tables = ParquetFolder(spark, awkward_dir)
    appended_df = conform(tables.staged(TRANSACTIONS), TRANSACTIONS).dropna(
        subset="transaction_id"
    )
    timestamps = [
        row.transaction_date
        for row in tables.transactions.collect() + appended_df.collect()
    ]
    expected = Counter(ts and ts.date().replace(day=1) for ts in timestamps)
    monthly_stats = loading.compact_transactions(spark, awkward_dir).collect()
    assert {row.txn_month: row.row_count for row in monthly_stats} == expected
    assert all(row.files_after <= min(row.files_before, 2) for row in monthly_stats)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    rows = collect_sorted_rows(fragmented.transactions)
    monkeypatch.setattr(Warehouse, "commit", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_transactions(spark, fragmented.name, rows_per_file=10)
    assert collect_sorted_rows(fragmented.transactions) == rows


def test_compaction_does_not_delete_folders_from_previous_runs(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store._own_folders", set())
    compaction.compact_transactions(spark, fragmented.name)
    assert len(fragmented.unused_folders()) == 5


def test_failed_upsert_leaves_table_unchanged(spark, warehouse, monkeypatch):
    warehouse.load(
        {TRANSACTIONS.table: transactions(spark, [make_txn("t1", amount=5)])}
    )
    inject_write_failure(monkeypatch, warehouse, TRANSACTIONS.quarantine_table)
    with pytest.raises(OSError):
        merge.upsert(
            warehouse, TRANSACTIONS, staged(spark, [make_staged_txn("t1", amount="6")])
        )
    assert collect_sorted_rows(warehouse.transactions, "amount") == [(5,)]


def test_monthly_summary_applies_each_drop_exactly_once(spark, store):
    staged_df = staged(
        spark,
        [
            make_staged_txn("late", 1, amount="2", at="2024-01-31"),
            make_staged_txn("t", 2),
        ],
    )
    restatements = []
    for batch_df in (
        staged_df.filter("drop_date = '2024-07-01'"),
        staged_df,
        staged_df,
    ):
        monthly_summary.initialize_summary(
            store, transactions(spark, [make_txn("stored", amount=5)])
        )
        restatements.append(
            collect_sorted_rows(monthly_summary.catch_up(store, batch_df))
        )
    assert restatements == [
        [(july(1), date(2024, 1, 1), 1, 2, 2, 7)],
        [(july(2), date(2024, 6, 1), 1, 1, 1, 1)],
        [],
    ]
    summary_df = store.read(monthly_summary.MONTHLY_VOLUME)
    assert collect_sorted_rows(summary_df, "txn_count", "total_volume") == [
        (1, 1),
        (2, 7),
    ]


def test_repaired_and_removed_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    source = ParquetFolder(spark, awkward_dir)
    output = ParquetFolder(spark, str(tmp_path))
    repaired_df = derived.repair_transactions(source, output)
    row_counts = Counter(collect_sorted_rows(repaired_df, *TRANSACTIONS.columns))
    for *row, removed_count in output.read(derived.REMOVED_TRANSACTIONS).collect():
        row_counts[tuple(row)] += removed_count
    assert row_counts == Counter(collect_sorted_rows(source.transactions))


def test_conformed_and_quarantined_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    source = ParquetFolder(spark, awkward_dir)
    output = ParquetFolder(spark, str(tmp_path))
    conformed_df = derived.write_conformed(source, TRANSACTIONS, output)
    with pytest.raises(ValueError):
        derived.write_conformed(source, TRANSACTIONS, output, strict=True)
    quarantined_count = output.read(TRANSACTIONS.quarantine_table).count()
    assert (
        0
        < quarantined_count
        == source.staged(TRANSACTIONS).count() - conformed_df.count()
    )


def test_wide_table_rebuild_overwrites_only_target_month(spark, tmp_path):
    def make_source(name, txns):
        tables = {"dim_customers": [], "dim_accounts": [], "fact_transactions": txns}
        return ParquetFolder(spark, write_tables(tmp_path / name, tables))

    timestamps = ["2024-01-31T23:59:59", "2024-02-01", "2024-03-01", None]
    output = ParquetFolder(spark, str(tmp_path / "output"))
    derived.write_wide_transactions(
        make_source("old", [make_txn("old", at=ts) for ts in timestamps]), output
    )
    new_source = make_source(
        "new", [make_txn("new", at=ts) for ts in timestamps if ts != "2024-03-01"]
    )
    for month in (date(2024, 1, 15), date(2024, 3, 1), None):
        derived.rebuild_wide_month(new_source, output, month)
    assert collect_sorted_rows(
        output.read(derived.WIDE_TRANSACTIONS), "txn_month", "transaction_id"
    ) == [
        (None, "new"),
        (date(2024, 1, 1), "new"),
        (date(2024, 2, 1), "old"),
    ]
