from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyhouse.operators.conform import cast_to_schema
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity, Field
from tallyhouse.sources import files, landing
from tallyhouse.sources.delivery import read_delivery, write_delivery
from tallyhouse.sources.landing import Drop
from tests.ledger import ACCOUNTS_CSV, TRANSACTIONS_CSV, TRANSACTIONS_HEADER, write_drop
from tests.support import (
    create_df,
    sort_rows,
    july,
    get_physical_plan,
    collect_sorted_rows,
    transactions,
    make_txn,
)

XYZ_ENTITY = Entity("file", "files", (Field("x"), Field("y"), Field("z")))


def read_lines(spark, folder, lines, ending="\n"):
    (folder / "file.csv").write_bytes(
        "".join(line + ending for line in ["x,y,z", *lines]).encode()
    )
    return landing.read_records(spark, [Drop.at(str(folder))], XYZ_ENTITY)


def test_csv_field_values_are_preserved(spark, tmp_path):
    expected = {
        'a,"b,""c""", d ': ("a", 'b,"c"', " d "),
        ',"",NA': (None, None, "NA"),
        'back\\,"slash\\",""""': ("back\\", "slash\\", '"'),
        '#5" nail,é\r𝒜,","': ('#5" nail', "é\r𝒜", ","),
        "x,y,z": ("x", "y", "z"),
        '"' + '""' * 2500 + '",,': ('"' * 2500, None, None),
    }
    records_df = read_lines(spark, tmp_path, [*expected, ""])
    assert collect_sorted_rows(records_df, "x", "y", "z") == sort_rows(
        expected.values()
    )
    assert records_df.dropna(subset="broken_line").count() == 0
    assert get_physical_plan(records_df).count("FileScan") == 1


def test_malformed_lines_are_preserved_verbatim(spark, tmp_path):
    # These lines are intentionally malformed.
    lines = [
        "a,b",
        "a,b,c,d",
        "a,b,c,",
        'a,b,"cut off',
        'a,b,"c""',
        'a,"b,c',
        "  ",
        "\t",
    ]
    records_df = read_lines(spark, tmp_path, lines)
    assert collect_sorted_rows(records_df, "broken_line", "x") == sort_rows(
        (line, None) for line in lines
    )


def test_handles_crlf_line_endings(spark, tmp_path):
    records_df = read_lines(
        spark, tmp_path, ["a,b,True", "", 'a,b,"c"', "a,b,"], ending="\r\n"
    )
    assert collect_sorted_rows(records_df, "z", "broken_line") == [
        (None, None),
        ("True", None),
        ("c", None),
    ]


def test_skips_each_header_when_files_share_a_partition(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"file{i}.csv").write_text(f"any first line\n{i},b,c\n")
    records_df = landing.read_records(spark, [Drop.at(str(tmp_path))], XYZ_ENTITY)
    assert records_df.rdd.getNumPartitions() < 40
    assert sorted(int(row.x) for row in records_df.collect()) == list(range(40))


def test_skips_only_the_header_when_file_spans_partitions(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        records_df = read_lines(spark, tmp_path, [f"{i},b,c" for i in range(200)])
        assert records_df.rdd.getNumPartitions() > 5
        assert sorted(int(row.x) for row in records_df.collect()) == list(range(200))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_entity_from_files_and_directories(spark, tmp_path):
    included = [
        "accounts [1]+é%.csv",
        "accounts/part-1.csv",
        "accounts_2.csv/part-2.csv",
    ]
    ignored = [
        "accounts.csv.tmp",
        "Accounts.csv",
        "accounts.CSV",
        "accounts/_part.csv",
        "x.csv",
    ]
    for name in included + ignored:
        path = tmp_path / "2024-07-08" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(ACCOUNTS_CSV)
    records_df = landing.read_archive(spark, str(tmp_path), ACCOUNTS)
    assert collect_sorted_rows(
        records_df.groupBy("drop_date", "file_name").count()
    ) == [(july(8), name, 5) for name in included]


def test_manifest_lists_every_csv_file_with_size_in_bytes(spark, tmp_path):
    tmp_path /= "landing 100% é"
    drop_dir = tmp_path / "2024-07-08"
    drop_dir.mkdir(parents=True)
    for name, content in {
        "_a.csv": "é\n",
        "b.csv": "",
        "c.csv.tmp": "x",
        "d.log": "x",
    }.items():
        (drop_dir / name).write_bytes(content.encode())
    assert collect_sorted_rows(
        landing.build_landing_manifest(spark, str(tmp_path))
    ) == [
        (july(8), "_a.csv", 3),
        (july(8), "b.csv", 0),
    ]
    assert "b.csv" not in get_physical_plan(
        landing.build_landing_manifest(spark, str(tmp_path))
    )
    assert landing.build_landing_manifest(spark, str(tmp_path / "missing")).count() == 0


def test_delivery_matches_expected_csv_format(spark, tmp_path):
    rows = [
        make_txn(
            "t1",
            "",
            5,
            datetime(2024, 3, 10, 2, 30, 0, 7),
            merchant='A "B", C',
            fraud=True,
        )
    ]
    write_delivery(str(tmp_path), {TRANSACTIONS: transactions(spark, rows)})
    (part_file,) = tmp_path.glob("transactions.csv/part-*")
    assert part_file.read_text() == (
        TRANSACTIONS_HEADER
        + 't1,,Payment,5.00,2024-03-10T02:30:00.000007,"A ""B"", C",True\n'
    )


def test_delivery_round_trip_preserves_values(spark, tmp_path):
    names = [
        " padded ",
        " ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "NA",
        "#",
    ]
    rows = [
        make_txn(name, merchant=name, at="0001-01-01T00:00:00.000001") for name in names
    ]
    for batch in (rows[:1], rows):
        write_delivery(str(tmp_path), {TRANSACTIONS: transactions(spark, batch)})
    raw_df = read_delivery(spark, str(tmp_path), TRANSACTIONS)
    assert collect_sorted_rows(cast_to_schema(raw_df, TRANSACTIONS)) == sort_rows(rows)


def test_multiline_addresses_are_written_on_one_line(spark, tmp_path):
    customers_df = create_df(
        spark, CUSTOMERS.schema, [("c1", None, None, None, "1 Elm St\nOslo")]
    )
    write_delivery(str(tmp_path), {CUSTOMERS: customers_df})
    records_df = landing.read_records(spark, [Drop.at(str(tmp_path))], CUSTOMERS)
    assert collect_sorted_rows(records_df, "address", "broken_line") == [
        ("1 Elm St, Oslo", None)
    ]


def count_landing_records(spark, folder):
    drops = [Drop.at(str(folder))]
    return [landing.read_records(spark, drops, entity).count() for entity in ENTITIES]


@pytest.fixture
def earlier_delivery(tmp_path):
    write_drop(tmp_path / "2024-07-01")
    (tmp_path / "2024-07-01" / "transactions_0001.csv").write_text(TRANSACTIONS_CSV)
    return str(tmp_path / "2024-07-01")


@pytest.fixture
def one_row_each(spark):
    return {entity: create_df(spark, entity.schema, [("id",)]) for entity in ENTITIES}


def test_delivery_overwrite_removes_numbered_files(
    spark, tmp_path, earlier_delivery, one_row_each
):
    write_delivery(earlier_delivery, one_row_each)
    assert count_landing_records(spark, earlier_delivery) == [1, 1, 1]
    assert landing.build_landing_manifest(spark, str(tmp_path)).count() == 3


def test_failed_write_preserves_previous_delivery(
    spark, earlier_delivery, one_row_each
):
    failing_df = one_row_each[TRANSACTIONS].withColumn(
        "account_id", raise_error("x").cast("string")
    )
    with pytest.raises(PySparkException):
        write_delivery(earlier_delivery, one_row_each | {TRANSACTIONS: failing_df})
    assert count_landing_records(spark, earlier_delivery) == [5, 5, 12]


def test_failed_rename_rolls_back_delivery(
    spark, earlier_delivery, one_row_each, monkeypatch
):
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if "/_transactions-" in source:
            raise OSError("denied")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", rename_or_fail)
    with pytest.raises(OSError):
        write_delivery(earlier_delivery, one_row_each)
    assert count_landing_records(spark, earlier_delivery) == [5, 5, 12]
