from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col

from tallyhouse.plans.reports import account_velocity
from tallyhouse.schema import ACCOUNTS, CUSTOMERS
from tallyhouse.sources.store import TableStore, month_partition_expr
from tallyhouse.sources.warehouse import Warehouse, read_warehouse
from tests.support import create_df, collect_sorted_rows, transactions, make_txn


def test_failed_change_rolls_back_all_tables(spark, store):
    with store.change() as change:
        change.replace("one", spark.range(1))
        change.replace("two", spark.range(2))
    with pytest.raises(PySparkException), store.change() as change:
        change.replace("one", spark.range(10))
        assert (change.read("one").count(), store.read("one").count()) == (10, 1)
        change.append("two", spark.range(5).filter(assert_true(col("id") < 4).isNull()))
    assert (store.read("one").count(), store.read("two").count()) == (1, 2)


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshots = []
    for row_count in range(1, 7):
        with store.change() as change:
            change.replace("numbers", spark.range(row_count, numPartitions=1))
        snapshots.append(store.snapshot())
    assert [
        (snapshot.version, snapshot.read("numbers").count()) for snapshot in snapshots
    ] == [(row_count, row_count) for row_count in range(1, 7)]
    assert len(store.unused_folders()) == 5


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_change:
        stale_change.marks["writer"] = "slow"
        with TableStore(spark, store.location).change() as concurrent_change:
            concurrent_change.marks["writer"] = "fast"
    assert store.snapshot().marks == {"writer": "fast"}


def test_append_rejects_mismatched_column_types(spark, store):
    with pytest.raises(ValueError, match="has the columns"), store.change() as change:
        change.create("numbers", spark.range(1).schema)
        change.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_partitions_are_read_overwritten_and_compacted_by_partition_value(spark, store):
    initial_txns = [
        make_txn(1, at="2024-01-31"),
        make_txn(2, at="2024-02-01"),
        make_txn(3, at=None),
    ]
    new_txns = [make_txn(4, at="2024-01-01"), make_txn(5, at="2024-02-02")]
    with store.change() as change:
        change.replace(
            "facts",
            transactions(spark, initial_txns),
            month_partition_expr("transaction_date"),
        )
        change.append("facts", transactions(spark, new_txns), replacing=["2024-02"])
    assert [path.rsplit("/", 1)[1] for path in store.unused_folders()] == [
        "part=2024-02"
    ]
    store.compact("facts")
    snapshot = store.snapshot()
    assert sorted(snapshot.tables["facts"].folders.values()) == [
        "2024-01",
        "2024-02",
        "undated",
    ]
    assert collect_sorted_rows(snapshot.read("facts"), "transaction_id") == [
        ("1",),
        ("3",),
        ("4",),
        ("5",),
    ]
    assert collect_sorted_rows(snapshot.read("facts", ["undated"])) == [initial_txns[2]]


def test_new_warehouse_registers_six_empty_tables_in_catalog(spark, warehouse):
    tables = warehouse.snapshot().tables
    assert [spark.table(f"{warehouse.name}.{table}").count() for table in tables] == [
        0
    ] * 6


def test_catalog_readers_see_only_committed_data(spark, warehouse):
    def read_transaction_ids():
        return collect_sorted_rows(
            spark.sql(f"SELECT transaction_id FROM {warehouse.name}.fact_transactions")
        )

    warehouse.load({"fact_transactions": transactions(spark, [make_txn("old")])})
    with warehouse.change() as change:
        txns_df = transactions(spark, [make_txn("new")])
        change.replace(
            "fact_transactions", txns_df, month_partition_expr("transaction_date")
        )
        assert read_transaction_ids() == [("old",)]
    assert read_transaction_ids() == [("new",)]


def test_opening_warehouse_syncs_stale_or_new_catalog(spark, tmp_path):
    location = str(tmp_path / "it's a bank")
    Warehouse(spark, "lagging", location)
    with TableStore(spark, location).change() as change:
        change.replace("fact_transactions", transactions(spark, [make_txn(1)]))
    for database_name in ("lagging", "unseen") * 3:
        Warehouse(spark, database_name, location)
        assert spark.table(f"{database_name}.fact_transactions").count() == 1


def test_warehouse_rejects_invalid_names_and_conflicting_tables_or_locations(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.name, str(tmp_path))
    with pytest.raises(ValueError, match="valid database name"):
        Warehouse(spark, "two words")
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.dim_accounts")
    with pytest.raises(AnalysisException):
        Warehouse(spark, "occupied")
    assert spark.table("occupied.dim_accounts").count() == 3


def test_opening_warehouse_repairs_catalog_pointer_ahead_of_last_commit(
    spark, warehouse
):
    warehouse.load({"fact_transactions": transactions(spark, [make_txn(1)])})
    invalid_pointer_sql = "SELECT array('') AS folders, 99 AS version"
    spark.sql(f"ALTER VIEW {warehouse.name}.published AS {invalid_pointer_sql}")
    Warehouse(spark, warehouse.name)
    assert spark.table(f"{warehouse.name}.fact_transactions").count() == 1


def test_read_warehouse_does_not_modify_store_or_catalog(spark, warehouse):
    version = warehouse.snapshot().version
    assert (
        read_warehouse(spark, "elsewhere", warehouse.location).transactions.count() == 0
    )
    with pytest.raises(ValueError, match="no warehouse named mistyped"):
        read_warehouse(spark, "mistyped")
    assert not any(map(spark.catalog.databaseExists, ["elsewhere", "mistyped"]))
    assert warehouse.snapshot().version == version


def test_failed_attempt_rolls_back_to_savepoint(spark, store):
    with store.change() as change:
        change.replace("kept", spark.range(1))
        with pytest.raises(OSError), change.attempt():
            change.replace("kept", spark.range(5))
            change.replace("given_up", spark.range(5))
            raise OSError
    assert (list(store.snapshot().tables), store.read("kept").count()) == (["kept"], 1)


def test_velocity_report_prunes_month_partitions(spark, warehouse):
    days = [
        None,
        "2024-04-30",
        "2024-05-30",
        *["2024-05-31", "2024-06-30", "2031-01-01"] * 40,
    ]
    tables = {
        "dim_customers": create_df(spark, CUSTOMERS.schema, [("c",)]),
        "dim_accounts": create_df(spark, ACCOUNTS.schema, [("a", "c")]),
        "fact_transactions": transactions(spark, [make_txn(1, at=day) for day in days]),
    }
    warehouse.load(tables)
    report_df = account_velocity(
        read_warehouse(spark, warehouse.name), date(2024, 6, 30)
    )
    scanned_partitions = {
        path.split("/")[-2]
        for path in report_df.inputFiles()
        if "fact_transactions" in path
    }
    assert scanned_partitions == {"part=2024-05", "part=2024-06", "part=2031-01"}
    assert collect_sorted_rows(report_df, "txn_count_last_30_days") == [(120,)]
