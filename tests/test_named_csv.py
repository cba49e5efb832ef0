"""Tests for reading CSV columns by header name. All malformed input is synthetic."""

import random

import pytest

from tallyhouse.plans import staging
from tallyhouse.schema import ACCOUNTS
from tests.csv_by_hand import parse_records_by_header
from tests.support import configured, sort_rows, july, collect_sorted_rows

HEADER = ",".join(ACCOUNTS.columns)
FIELDS = [f"field_{position}" for position in range(1, 7)]


def stage_csv_exports(warehouse, archive_dir, csv_by_name):
    (archive_dir / "2024-07-01").mkdir(exist_ok=True)
    for name, content in csv_by_name.items():
        (archive_dir / "2024-07-01" / f"accounts_{name}.csv").write_bytes(
            content.encode()
        )
    return staging.append_exports(warehouse, str(archive_dir))


def test_line_endings_column_order_and_quoting_do_not_affect_values(
    warehouse, tmp_path
):
    csv_by_name = {
        "plain": f'{HEADER}\na,"two\r\n\nlines ""b""",5" nail,,NA, x \n',
        "windows": f"\ufeff\r\n{HEADER}\r\n \t\r\n"
        '"a","two\r\n\nlines ""b""",5" nail,"",NA," x "\r\n',
        "reordered": "status,note,open_date,balance,account_type,account_id,customer_id\n"
        ' x ,"\n",NA,,5" nail,a,"two\r\n\nlines ""b"""',
        "header": f"{HEADER}\n",
    }
    expected_record = ("a", 'two\r\n\nlines "b"', '5" nail', None, "NA", " x ")
    assert (
        collect_sorted_rows(
            stage_csv_exports(warehouse, tmp_path, csv_by_name), *FIELDS
        )
        == [expected_record] * 3
    )
    assert (
        collect_sorted_rows(warehouse.staged(ACCOUNTS))
        == [(*expected_record, july(1))] * 3
    )


def test_malformed_file_is_not_staged_until_corrected(warehouse, tmp_path):
    valid_csv = f"{HEADER}\na,,,,,\n"
    malformed_cases = {
        "open": (valid_csv + 'b,,,,,"cut\n', "bad_quote"),
        "trailing": (valid_csv + 'b,"c\nd"e,,,,\n', "bad_quote"),
        "short": (valid_csv + "b,,\n", "field_count"),
        "renamed": (valid_csv.replace("status", "Status"), "bad_header"),
        "twice": (f"{HEADER},status\n", "bad_header"),
        "blank": (" \n", "bad_header"),
    }
    csv_by_name = {name: content for name, (content, _) in malformed_cases.items()}
    result_df = stage_csv_exports(
        warehouse, tmp_path, csv_by_name | {"sound": valid_csv}
    )
    assert collect_sorted_rows(result_df, "malformed", "field_1") == [
        (False, "a"),
        *[(True, None)] * 6,
    ]
    assert collect_sorted_rows(
        warehouse.read(staging.MALFORMED_FILES), "file_name", "fault"
    ) == sorted(
        (f"accounts_{name}.csv", error_code)
        for name, (_, error_code) in malformed_cases.items()
    )
    stage_csv_exports(warehouse, tmp_path, dict.fromkeys(malformed_cases, valid_csv))
    assert warehouse.staged(ACCOUNTS).count() == 7
    assert warehouse.read(staging.MALFORMED_FILES).count() == 0


@pytest.mark.usefixtures("cluster_plans")
def test_files_split_across_partitions_match_reference_parser(
    spark, warehouse, tmp_path
):
    rng = random.Random(3)

    def generate_field():
        value = "".join(
            rng.choices(['""', ",", "\n", "\r\n", "x", " "], k=rng.randrange(4))
        )
        return rng.choice([f'"{value}"', f'"{value}"', "", "y", 'y"', 'y""z'])

    def generate_csv(corrupt):
        rows = [
            HEADER,
            *[",".join(generate_field() for _ in range(6)) for _ in range(12)],
        ]
        csv_text = "".join(row + rng.choice(["\n", "\r\n", "\n\n"]) for row in rows)
        offset = rng.randrange(len(HEADER), len(csv_text))
        return csv_text[:offset] + '"' + csv_text[offset:] if corrupt else csv_text

    csv_by_name = {
        file_index: generate_csv(corrupt=file_index % 2) for file_index in range(24)
    }
    expected = []
    for file_index, content in csv_by_name.items():
        records = parse_records_by_header(content, ACCOUNTS.columns)
        rows = (
            [(True, *[None] * 6)]
            if records is None
            else [(False, *row) for row in records]
        )
        expected += [(f"accounts_{file_index}.csv", *row) for row in rows]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        result_df = stage_csv_exports(warehouse, tmp_path, csv_by_name)
    assert collect_sorted_rows(
        result_df, "file_name", "malformed", *FIELDS
    ) == sort_rows(expected)
