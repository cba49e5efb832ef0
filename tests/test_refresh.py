"""Tests for the daily refresh and other landing file loads. Invalid records are synthetic."""

from decimal import Decimal

import pytest

from tallyhouse.plans import rebuild, refresh, staging
from tallyhouse.schema import ACCOUNTS, TRANSACTIONS
from tallyhouse.sources.landing import Drop
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.ledger import ACCOUNTS_CSV, TRANSACTIONS_CSV, TRANSACTIONS_HEADER, write_drop
from tests.support import july, collect_sorted_rows

FAILURE_CASES = {
    "no accounts": ("missing_file", {"accounts": None}),
    "short line": (
        "broken_record",
        {"transactions": TRANSACTIONS_CSV + "t7,a9,Fee,abc\n"},
    ),
    "bad amount": (
        "bad_value",
        {"transactions": TRANSACTIONS_CSV + "t1,a1,Fee,abc,,,\n"},
    ),
    "repeated id": ("bad_key", {"transactions": TRANSACTIONS_CSV + "t1,a1,Fee,1,,,\n"}),
    "null id": ("bad_key", {"transactions": TRANSACTIONS_CSV + ",a1,Fee,1,,,\n"}),
    "unknown owner": ("bad_key", {"accounts": ACCOUNTS_CSV + "a6,C1,,,,\n"}),
}


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    warehouse = create_scratch_warehouse(spark)
    drop = write_drop(tmp_path_factory.mktemp("drop"))
    refresh.daily_refresh(spark, drop, warehouse.name, july(1))
    return warehouse


@pytest.mark.parametrize("fault", FAILURE_CASES)
def test_invalid_drop_is_rejected_without_changing_dimensions_or_facts(
    spark, filled, tmp_path, fault
):
    expected_outcome, files = FAILURE_CASES[fault]
    tables_before = filled.snapshot().tables
    result = refresh.daily_refresh(
        spark, write_drop(tmp_path / "2024-07-02", **files), filled.name
    )
    assert (result.outcome, result.loaded) == (expected_outcome, False)
    snapshot_after = filled.snapshot()
    assert all(
        snapshot_after.tables[name] == tables_before[name]
        for name in tables_before
        if name[:3] in ("dim", "fac")
    )
    assert collect_sorted_rows(
        refresh.read_refresh_log(snapshot_after),
        "drop_date",
        "outcome",
        "detail",
        "total_volume",
    ) == [
        (july(1), "loaded", None, Decimal("725.75")),
        (july(2), expected_outcome, result.detail, Decimal("725.75")),
    ]


def test_daily_refresh_overwrites_warehouse_even_with_no_transactions(
    spark, warehouse, tmp_path
):
    null_account_drop = write_drop(
        tmp_path / "2024-07-01", transactions=TRANSACTIONS_CSV + "t7,,Fee,1,,,\n"
    )
    no_txns_drop = write_drop(tmp_path / "2024-07-02", transactions=TRANSACTIONS_HEADER)
    for drop in (null_account_drop, null_account_drop, no_txns_drop):
        assert refresh.daily_refresh(spark, drop, warehouse.name).loaded
    log_df = spark.table(f"{warehouse.name}.refresh_log")
    assert collect_sorted_rows(
        log_df, "drop_date", "staged_rows", "transaction_rows", "total_volume"
    ) == [
        (july(1), 17, 7, Decimal("726.75")),
        (july(2), 10, 0, None),
    ]


def test_zero_byte_file_loads_as_empty_table(spark, warehouse, tmp_path):
    drop = write_drop(tmp_path, transactions="")
    assert refresh.daily_refresh(spark, drop, warehouse.name).loaded
    assert (warehouse.accounts.count(), warehouse.transactions.count()) == (5, 0)


def test_bulk_refresh_appends_drops_until_blocked_by_invalid_staged_rows(
    spark, warehouse, tmp_path
):
    valid_drop = write_drop(tmp_path / "2024-07-01")
    drops = [
        valid_drop,
        valid_drop,
        write_drop(tmp_path / "2024-07-02", **FAILURE_CASES["short line"][1]),
        write_drop(tmp_path / "2024-07-03", **FAILURE_CASES["unknown owner"][1]),
        write_drop(tmp_path / "2024-07-04", **FAILURE_CASES["null id"][1]),
        write_drop(tmp_path / "2024-07-05"),
    ]
    for drop in drops:
        refresh.bulk_refresh(spark, drop, warehouse.name)
    log_df = warehouse.read(refresh.REFRESH_LOG)
    assert collect_sorted_rows(
        log_df, "drop_date", "outcome", "staged_rows", "transaction_rows"
    ) == [
        (july(1), "loaded", 16, 6),
        (july(2), "load_failed", 16, 6),
        (july(3), "loaded", 33, 12),
        (july(4), "transform_failed", 50, 12),
        (july(5), "transform_failed", 66, 12),
    ]

    staging.unstage_drop(warehouse, july(4))
    assert refresh.bulk_refresh(
        spark, write_drop(tmp_path / "2024-07-04"), warehouse.name
    ).loaded
    assert warehouse.transactions.count() == 24


def test_staging_is_idempotent_after_interrupted_commit(
    warehouse, tmp_path, monkeypatch
):
    def interrupt_commit(change):
        raise KeyboardInterrupt

    write_drop(
        tmp_path / "2024-07-01",
        customers=None,
        accounts=None,
        **FAILURE_CASES["short line"][1],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "commit", interrupt_commit)
        staging.append_new_files(warehouse, str(tmp_path))
    staging.append_new_files(warehouse, str(tmp_path))
    write_drop(tmp_path / "2024-07-02", customers=None, accounts=None)
    for _ in range(2):
        staging.append_new_files(warehouse, str(tmp_path))
    assert collect_sorted_rows(staging.summarize_staging(warehouse.snapshot())) == [
        ("transactions", july(1), 6, 6, 1),
        ("transactions", july(2), 6, 6, 0),
    ]
    assert warehouse.read(staging.BROKEN_LINES).collect() == [
        ("transactions", july(1), "transactions.csv", "t7,a9,Fee,abc")
    ]


def test_inferred_load_overwrites_rows_and_schema(spark, warehouse, tmp_path):
    staging.load_inferred(warehouse, Drop.at(write_drop(tmp_path / "first")))
    second_drop = write_drop(
        tmp_path / "second",
        customers=None,
        accounts='number,"open now"\n12,TRUE\nbroken\n',
        transactions=TRANSACTIONS_HEADER,
    )
    result = staging.load_inferred(warehouse, Drop.at(second_drop, july(2)))
    assert result.missing == ["customers"]
    assert collect_sorted_rows(
        result.columns, "entity", "column_name", "row_count", "stored_type"
    ) == [
        ("accounts", "number", 1, "bigint"),
        ("accounts", "open now", 1, "boolean"),
    ]
    assert spark.table(f"{warehouse.name}.stg_accounts").collect() == [
        (12, True, july(2))
    ]
    assert warehouse.read(ACCOUNTS.staging_table).columns == [
        "number",
        "open now",
        "drop_date",
    ]
    assert warehouse.staged(TRANSACTIONS).count() == 6


def test_warehouse_can_be_rebuilt_from_inferred_staging_tables(
    warehouse, filled, tmp_path
):
    staging.load_inferred(warehouse, Drop.at(write_drop(tmp_path)))
    rebuild.rebuild_with_valid_keys(warehouse)
    assert collect_sorted_rows(warehouse.transactions) == collect_sorted_rows(
        filled.transactions
    )
    assert collect_sorted_rows(warehouse.accounts) == collect_sorted_rows(
        filled.accounts
    )


def test_backfill_loads_latest_valid_records_and_quarantines_rejects(
    warehouse, tmp_path
):
    write_drop(tmp_path / "2024-07-01")
    corrections = 't1,a1,Fee,9,,,\nt2,a1,Fee,abc,,,\n,a1,Fee,1,,,\nt3,"cut\n'
    write_drop(tmp_path / "2024-07-02", transactions=TRANSACTIONS_HEADER + corrections)
    rebuild.backfill_transactions(warehouse, str(tmp_path))
    assert collect_sorted_rows(warehouse.transactions, "transaction_id", "amount")[
        :3
    ] == [
        ("t1", 9),
        ("t2", 100),
        ("t3", 50),
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected_transactions"), "file_name", "reason"
    ) == [
        ("transactions.csv", reason)
        for reason in ("bad_value", "broken_record", "null_key")
    ]


def test_drop_with_missing_file_still_overwrites_staging(
    spark, warehouse, tmp_path, monkeypatch
):
    refresh.daily_refresh(spark, write_drop(tmp_path / "2024-07-01"), warehouse.name)
    partial_drop = write_drop(tmp_path / "2024-07-02", accounts=None)
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot, "read", lambda *_: pytest.fail("logging must not scan a table")
        )
        result = refresh.daily_refresh(spark, partial_drop, warehouse.name)
    assert (result.figures["staged_rows"], result.figures["account_rows"]) == (11, 5)
    assert collect_sorted_rows(
        staging.summarize_staging(warehouse.snapshot()), "entity", "drop_date"
    ) == [
        ("customers", july(2)),
        ("transactions", july(2)),
    ]


def test_empty_drop_directory_is_rejected(spark, warehouse, tmp_path):
    assert (
        refresh.daily_refresh(spark, str(tmp_path), warehouse.name).outcome
        == "missing_file"
    )


def test_crlf_line_endings_preserve_fraud_flags(spark, warehouse, filled, tmp_path):
    drop = write_drop(tmp_path, transactions=TRANSACTIONS_CSV.replace("\n", "\r\n"))
    assert (
        refresh.daily_refresh(spark, drop, warehouse.name).figures["fraud_count"] == 2
    )
    assert collect_sorted_rows(warehouse.transactions) == collect_sorted_rows(
        filled.transactions
    )


def test_part_files_with_same_name_are_each_staged_once(warehouse, tmp_path):
    for export_ids in ([1, 2], [3], []):
        for export_id in export_ids:
            export_dir = tmp_path / "2024-07-01" / f"transactions_{export_id}.csv"
            export_dir.mkdir(parents=True)
            (export_dir / "part-0.csv").write_text(
                f"{TRANSACTIONS_HEADER}t{export_id},a,Fee,1,,,\n"
            )
        staging.append_new_files(warehouse, str(tmp_path))
    assert collect_sorted_rows(warehouse.staged(TRANSACTIONS), "transaction_id") == [
        ("t1",),
        ("t2",),
        ("t3",),
    ]


def test_inferred_load_maps_columns_by_each_file_header(warehouse, tmp_path):
    (tmp_path / "accounts_1.csv").write_text("account_id,balance\na1,5\n")
    (tmp_path / "accounts_2.csv").write_text(
        'balance,note,account_id\n7,"two\nlines",a2\n'
    )
    staging.load_inferred(warehouse, Drop.at(str(tmp_path), july(1)), line_breaks=True)
    assert collect_sorted_rows(warehouse.read(ACCOUNTS.staging_table)) == [
        ("a1", 5, None, july(1)),
        ("a2", 7, "two\nlines", july(1)),
    ]
    (tmp_path / "accounts_3.csv").write_text("balance,balance\n1,2\n")
    with pytest.raises(ValueError, match="repeated or reserved name: balance"):
        staging.load_inferred(warehouse, Drop.at(str(tmp_path)))


def test_bulk_refresh_succeeds_after_inferred_load(spark, warehouse, tmp_path):
    first_drop, second_drop = (
        write_drop(tmp_path / day) for day in ("2024-07-01", "2024-07-02")
    )
    staging.load_inferred(warehouse, Drop.at(first_drop))
    assert all(
        refresh.bulk_refresh(spark, drop, warehouse.name).loaded
        for drop in (first_drop, second_drop)
    )
    assert warehouse.transactions.count() == 12
    staging.unstage_drop(warehouse, july(1))
    assert (
        collect_sorted_rows(warehouse.staged(TRANSACTIONS), "drop_date")
        == [(july(2),)] * 6
    )


def test_inferred_schema_refresh_matches_daily_refresh(
    spark, warehouse, filled, tmp_path
):
    assert refresh.refresh_with_inferred_schema(
        spark, write_drop(tmp_path), warehouse.name
    ).loaded
    assert (
        dict(warehouse.read(TRANSACTIONS.staging_table).dtypes)["amount"]
        == "decimal(5,2)"
    )
    for table in ("dim_customers", "dim_accounts", "fact_transactions"):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            filled.read(table)
        )


def test_inferred_schema_refresh_preserves_ids_and_previously_staged_data(
    spark, warehouse, tmp_path
):
    def refresh_transactions(drop_name, records):
        files = {
            "customers": None,
            "accounts": None,
            "transactions": TRANSACTIONS_HEADER + records,
        }
        return refresh.refresh_with_inferred_schema(
            spark, write_drop(tmp_path / drop_name, **files), warehouse.name
        )

    refresh.refresh_with_inferred_schema(
        spark, write_drop(tmp_path / "whole"), warehouse.name
    )
    result = refresh_transactions(
        "numbers", "007,a1,Fee,0.00000001,,1.50,1\n7,a1,Fee,2.005,,TRUE,0\n"
    )
    assert (result.outcome, result.detail) == (
        "loaded",
        "no CSV file for customers, accounts",
    )
    assert (
        refresh_transactions("cut", 't1,a1,Fee,1,,"cut').detail
        == "transactions.csv: bad_quote"
    )
    assert warehouse.staged(TRANSACTIONS).count() == 2
    assert (
        refresh_transactions("dated", "t1,a1,Fee,1,20240101,,\n").outcome == "bad_value"
    )
    assert refresh_transactions("orphan", "t1,a9,Fee,1,,,\n").outcome == "bad_key"
    assert collect_sorted_rows(
        warehouse.transactions, "transaction_id", "amount", "merchant_name"
    ) == [
        ("007", 0, "1.50"),
        ("7", Decimal("2.01"), "TRUE"),
    ]


def test_corrections_unblock_bulk_refresh_one_drop_at_a_time(
    spark, warehouse, tmp_path
):
    def apply_correction(day, drop_name, **files):
        corrected_drop = write_drop(tmp_path / drop_name, **files)
        correction = refresh.correct_drop(
            spark, warehouse.name, july(day), corrected_drop
        )
        return (
            correction.result.outcome,
            correction.withdrawn_rows,
            correction.result.blocking,
        )

    for day in ("2024-07-01", "2024-07-02"):
        drop = write_drop(tmp_path / day, **FAILURE_CASES["null id"][1])
        refresh.bulk_refresh(spark, drop, warehouse.name)
    blocking_counts = {july(1): 1, july(2): 1}
    assert apply_correction(1, "broken", **FAILURE_CASES["short line"][1]) == (
        "load_failed",
        0,
        blocking_counts,
    )
    assert apply_correction(1, "first") == ("transform_failed", 17, {july(2): 1})
    assert apply_correction(2, "second") == ("loaded", 17, {})
    assert apply_correction(2, "second") == ("loaded", 16, {})
    assert warehouse.transactions.count() == 12
