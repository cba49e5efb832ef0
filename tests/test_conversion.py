from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import conform
from tallyhouse.operators.inference import apply_types, infer_columns
from tallyhouse.schema import TRANSACTIONS
from tallyhouse.sources.tables import create_literal_df
from tests.awkward import INVALID_MONEY_STRINGS, INVALID_TIMESTAMP_STRINGS
from tests.support import create_df, make_staged_txn


def convert_valid_values(spark, column, kwarg_name, raw_values):
    """Map each valid raw string to its typed value, omitting invalid inputs."""
    rows = [
        make_staged_txn(str(i), **{kwarg_name: raw_value})
        for i, raw_value in enumerate(raw_values)
    ]
    conformed_df = conform.conform(
        create_df(spark, TRANSACTIONS.staging_schema, rows), TRANSACTIONS
    )
    return {
        raw_values[int(row.transaction_id)]: row[column]
        for row in conformed_df.collect()
    }


def test_money_is_rounded_half_away_from_zero(spark):
    expected = {
        None: None,
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " +007 ": 7,
        "0." + "4" * 60: Decimal("0.44"),
        "0" * 60 + "1": 1,
        "9999999999999.994": Decimal("9999999999999.99"),
    }
    assert (
        convert_valid_values(
            spark, "amount", "amount", [*expected, *INVALID_MONEY_STRINGS, "9" * 60]
        )
        == expected
    )


def test_timestamps_are_parsed_without_time_zone_conversion(spark):
    expected = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-02-29 23:59:59.25": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "9999-12-31T23:59:59.999999": datetime.max,
    }
    invalid = [
        *INVALID_TIMESTAMP_STRINGS,
        "2023-02-29",
        "2024-01-01T00:00:60",
        "2024-01-01T00:00:00.1234567",
    ]
    assert (
        convert_valid_values(spark, "transaction_date", "at", [*expected, *invalid])
        == expected
    )


def test_only_unpadded_true_is_parsed_as_fraud(spark):
    flags = convert_valid_values(
        spark, "is_fraud", "fraud", ["tRUe", "True ", "true\n", "yes", "1", None]
    )
    assert [raw_value for raw_value, flag in flags.items() if flag is not False] == [
        "tRUe"
    ]


def test_strict_mode_reports_first_invalid_value(spark):
    rows = [make_staged_txn("good"), make_staged_txn("bad", amount="$9.5")]
    staged_df = create_df(spark, TRANSACTIONS.staging_schema, rows)
    with pytest.raises(ValueError, match="amount of row bad .* bad_number"):
        conform.conform(staged_df, TRANSACTIONS, strict=True)
    assert conform.conform(staged_df.limit(1), TRANSACTIONS, strict=True).count() == 1


def test_schema_inference_scans_all_values_and_introduces_no_nulls(spark):
    values = {
        "whole": ["1", " -20 ", None],
        "money": ["+1234.5", "0.125", " 7 "],
        "huge": ["9" * 50, "1", "2"],
        "flag": ["TRUE", "false", None],
        "padded_flag": ["True ", "False", "True"],
        "mixed": ["1", "NA", "2"],
        "nothing": [None, None, None],
    }
    rows = [dict(zip(values, row)) for row in zip(*values.values())]
    raw_df = create_literal_df(
        spark, rows, ", ".join(f"{name} string" for name in values)
    )
    columns = infer_columns(raw_df)
    assert [
        (column.value_kind, column.stored_type, column.null_count) for column in columns
    ] == [
        ("number", "bigint", 1),
        ("number", "decimal(7,3)", 0),
        ("number", "double", 0),
        ("boolean", "boolean", 1),
        ("other", "string", 0),
        ("other", "string", 0),
        ("other", "string", 3),
    ]
    typed_columns = zip(*apply_types(raw_df, columns).collect())
    assert [column.count(None) for column in typed_columns] == [
        column.null_count for column in columns
    ]
