import math
from collections import Counter
from datetime import date, datetime
from uuid import UUID

import pytest

from tallyhouse.operators import generate
from tallyhouse.queries import stand_ins
from tallyhouse.schema import ACCOUNT_TYPES, ACCOUNTS, TRANSACTION_TYPES, TRANSACTIONS
from tallyhouse.sources.tables import ParquetFolder
from tests.support import create_df, collect_sorted_rows

AS_OF = date(2024, 6, 30)
FIRST_DAY = date(2019, 6, 30)
SETTINGS = {"seed": 3, "as_of": AS_OF}


def assert_proportions(values, expected):
    counts = Counter(values)
    proportions = {value: count / len(values) for value, count in counts.items()}
    assert proportions == pytest.approx(expected, abs=3 / math.sqrt(len(values)))


def uniform_proportions(values):
    return dict.fromkeys(values, 1 / len(values))


def assert_uniform(values, min_value, max_value):
    normalized = sorted(
        float((value - min_value) / (max_value - min_value)) for value in values
    )
    assert 0 <= normalized[0] and normalized[-1] <= 1
    expected_quantiles = [rank / len(normalized) for rank in range(len(normalized))]
    assert normalized == pytest.approx(
        expected_quantiles, abs=3 / math.sqrt(len(normalized))
    )


def assert_distinct_uuids(ids):
    assert len(set(ids)) == len(ids)
    assert all(str(UUID(value)) == value and UUID(value).version == 4 for value in ids)


def test_generate_customers(spark):
    ids, *string_columns, join_dates = zip(
        *generate.generate_customers(spark, 5000, **SETTINGS).collect()
    )
    assert len(ids) == 5000
    assert_distinct_uuids(ids)
    assert all(len(set(column)) > 20 for column in string_columns)
    assert all(
        0 < len(value) <= 100 and "\n" not in value
        for column in string_columns
        for value in column
    )
    assert all(email.count("@") == 1 for email in string_columns[2])
    assert_uniform(join_dates, FIRST_DAY, AS_OF)


def test_generate_accounts(spark):
    customers_df = spark.range(10_000).selectExpr("string(id % 5000) AS customer_id")
    rows = generate.generate_accounts(customers_df, **SETTINGS).collect()
    ids, customer_ids, account_types, balances, open_dates, statuses = zip(*rows)
    assert_distinct_uuids(ids)
    assert len(set(customer_ids)) == 5000
    assert_proportions(
        list(Counter(customer_ids).values()), uniform_proportions([1, 2, 3])
    )
    assert_proportions(account_types, uniform_proportions(ACCOUNT_TYPES))
    assert_proportions(statuses, {"Active": 0.85, "Closed": 0.1, "Frozen": 0.05})
    assert_uniform(balances, 0, 100_000)
    assert_uniform(open_dates, FIRST_DAY, AS_OF)


def test_generate_transactions(spark):
    statuses = [("a", "Active")] * 5 + [
        ("b", "Active"),
        ("b", "Closed"),
        ("c", "active"),
    ]
    accounts_df = create_df(
        spark, ACCOUNTS.schema, [(key, *[None] * 4, status) for key, status in statuses]
    )
    rows = generate.generate_transactions(accounts_df, 40_000, **SETTINGS).collect()
    ids, account_ids, txn_types, amounts, timestamps, merchants, fraud_flags = zip(
        *rows
    )
    assert len(ids) == 40_000
    assert_distinct_uuids(ids)
    assert_proportions(
        list(zip(account_ids, txn_types)),
        uniform_proportions([(a, t) for a in "ab" for t in TRANSACTION_TYPES]),
    )
    assert_proportions(
        [name is None for name in merchants], uniform_proportions([True, False])
    )
    assert_proportions(fraud_flags, {True: 0.02, False: 0.98})
    assert_uniform(amounts, 1, 5000)
    assert_uniform(timestamps, datetime(2023, 7, 2), datetime(2024, 7, 1))


def test_generates_no_transactions_without_active_accounts(spark):
    result_df = generate.generate_transactions(
        create_df(spark, ACCOUNTS.schema, [("a",)]), **SETTINGS
    )
    assert (result_df.columns, result_df.count()) == (TRANSACTIONS.columns, 0)


def test_rows_depend_on_the_seed_but_not_on_partitioning(spark, cluster_plans):
    def generate_rows(num_partitions, seed):
        settings = {"seed": seed, "as_of": AS_OF}
        customers_df = generate.generate_customers(spark, 50, **settings).repartition(
            num_partitions
        )
        accounts_df = generate.generate_accounts(customers_df, **settings).repartition(
            num_partitions
        )
        return collect_sorted_rows(
            generate.generate_transactions(accounts_df, 300, **settings)
        )

    assert (
        generate_rows(1, seed=1) == generate_rows(7, seed=1) != generate_rows(7, seed=2)
    )


def test_synthetic_data_is_sized_from_source_tables(spark, awkward_dir):
    tables = ParquetFolder(spark, awkward_dir)
    assert (
        stand_ins.generate_customers(spark, awkward_dir).count()
        == tables.customers.count()
    )
    generated_df = stand_ins.generate_transactions(spark, awkward_dir)
    assert generated_df.count() == 5 * tables.accounts.count()
    customer_ids = collect_sorted_rows(
        stand_ins.generate_accounts(spark, awkward_dir), "customer_id"
    )
    assert set(customer_ids) == set(
        collect_sorted_rows(tables.customers, "customer_id")
    )
