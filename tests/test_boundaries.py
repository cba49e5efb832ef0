"""Boundary tests with hand-computed results for rows at and just past each rule's thresholds.

All customer and address data is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.cli import get_named_queries
from tests.support import (
    SCHEMAS,
    july,
    collect_sorted_rows,
    make_staged_txn,
    make_txn,
    write_tables,
)

# The session time zone skips an hour for daylight saving time the following night.
START = datetime(2024, 3, 9, 12)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        folder = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        return collect_sorted_rows(
            get_named_queries()[query_name](spark, folder), *columns
        )

    return run_query


def make_account(
    key, customer_id=None, kind=None, balance=None, status="Active", opened=None
):
    return (
        key,
        customer_id,
        kind,
        None if balance is None else Decimal(balance),
        opened,
        status,
    )


def make_staged_account(key, drop_day, status="Active", balance=None):
    return (key, None, None, balance, None, status, july(drop_day))


def customer(key, email=None, address=None, country=None, joined=None):
    return (key, None, None, email, address, None, country, joined)


def test_pass_through_requires_90_percent_outflow_within_24_hours(answer):
    cases = {
        "exact": (5000, 4500, DAY),
        "too little": (5000, "4499.99", DAY),
        "too late": (5000, 4500, DAY + TICK),
        "same instant": (5000, 4500, timedelta(0)),
        "small deposit": ("4999.99", 4999, TICK),
    }
    txns = []
    for key, (deposit, outflow, delay) in cases.items():
        txns += [make_txn(key, key, deposit, START, "Deposit")]
        txns += [make_txn("out", key, outflow, START + delay, "Transfer")] * 2
    actual = answer(
        "pass_through_alerts", "account_id", "outflow_count", fact_transactions=txns
    )
    assert actual == [("exact", 1)]


def test_double_charges_are_at_most_300_seconds_apart(answer):
    gap = timedelta(seconds=300)
    timestamps = {"b": START, "a": START, "c": START + gap, "d": START + 2 * gap + TICK}
    txns = [make_txn(key, at=ts, merchant="Shop") for key, ts in timestamps.items()] * 2
    txns += [
        make_txn("e", at=START),
        make_txn("f", at=START),
        make_txn("g", at=START, merchant="shop"),
    ]
    id_columns = ("transaction_id", "prev_transaction_id")
    assert answer("double_charges", *id_columns, fact_transactions=txns) == [
        ("b", "a"),
        ("c", "b"),
    ]


def test_structuring_flags_deposits_just_below_threshold_within_7_days(answer):
    cases = {
        "hit": (6, "9999.99"),
        "slow": (7, 9000),
        "limit": (6, 10000),
        "low": (6, "8999.99"),
    }
    txns = [
        make_txn(txn_id, key, amount, START + days * DAY, "Deposit")
        for key, last_deposit in cases.items()
        for txn_id, (days, amount) in enumerate([(0, 9000), (3, 9000), last_deposit])
    ]
    assert answer("structuring_alerts", fact_transactions=txns * 2) == [
        ("hit", date(2024, 3, 15), 3, Decimal("27999.99"), START)
    ]


def test_velocity_windows_include_lower_bound(answer):
    offsets = [30 * DAY + TICK, 30 * DAY, DAY + TICK, DAY, timedelta(0)]
    txns = [
        make_txn("older", amount=10**power, at=START - offset)
        for power, offset in enumerate(offsets)
    ]
    rows = answer(
        "transaction_velocity", fact_transactions=[*txns, make_txn("last", at=START)]
    )
    assert rows[0] == ("last", "a", START, 1, 1000, 3, 1110, START - DAY)


def test_peak_velocity_window_spans_31_calendar_days(answer):
    txns = [make_txn(1, key, at=START) for key in ("within", "beyond")] * 100
    txns += [
        make_txn(2, "within", at=START + 30 * DAY),
        make_txn(2, "beyond", at=START + 31 * DAY),
    ]
    assert answer("peak_account_velocity", fact_transactions=txns) == [
        ("within", 1, date(2024, 4, 8), date(2024, 4, 8), 101, 101)
    ]


def test_common_purchase_points_count_fraud_at_other_merchants_within_720_hours(answer):
    visits = {"Shop": 11, "Small": 10}
    txns = [
        make_txn(1, str(n), at=START, merchant=name)
        for name in visits
        for n in range(visits[name])
    ]
    fraud_cases = [
        (30 * DAY, "X"),
        (TICK, None),
        (30 * DAY + TICK, "X"),
        (0 * DAY, "X"),
        (DAY, "Shop"),
    ]
    for i, (delay, merchant) in enumerate(fraud_cases):
        txns.append(
            make_txn(2, str(i), at=START + delay, merchant=merchant, fraud=True)
        )
    actual = answer("common_purchase_points", fact_transactions=txns)
    assert actual == [("Shop", 11, 2, pytest.approx(200 / 11))]


def test_outliers_must_exceed_iqr_fence_in_groups_of_at_least_20_rows(answer):
    amounts = [10] * 5 + [20] * 13 + [50, "50.01"]
    txns = [make_txn(amount, amount=amount, kind=None) for amount in amounts]
    txns += [make_txn("few", amount=amount) for amount in [10] * 18 + [9999]]
    actual = answer("amount_outliers", fact_transactions=txns)
    assert actual == [("50.01", "a", None, Decimal("50.01"), 10, 20)]


def test_customer_linking_is_transitive_and_ignores_blank_values(answer):
    customers = [
        customer("a", " X@example.com"),
        customer("b", "x@example.com "),
        customer("b", None, "1 Elm St"),
        customer("c", " ", "1 ELM ST"),
        customer("d", " ", "1  Elm St"),
        customer("e", None, "x@example.com"),
    ]
    assert answer("linked_customers", dim_customers=customers) == [
        *[(key, "a", 3) for key in "abc"],
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_fraud_rings_require_same_merchant_and_month(answer):
    fraud_cases = [
        ("a", "X", "2024-01-01"),
        ("b", "X", "2024-01-31T23:59:59.999999"),
        ("b", "Y", "2024-05-01"),
        ("c", "Y", "2024-05-02"),
    ]
    txns = [
        make_txn(1, key, 2, ts, merchant=name, fraud=True)
        for key, name, ts in fraud_cases
    ]
    txns += [
        make_txn(1, "d", None, "2024-02-01", merchant="X", fraud=True),
        make_txn(1, "e", merchant="X"),
    ]
    assert answer("fraud_rings", fact_transactions=txns) == [
        *[(key, "a", 3, 2, 8) for key in "abc"],
        ("d", "d", 1, 1, None),
    ]


def test_risk_propagation_weights_own_and_neighbour_risk_equally(answer):
    txns = [
        make_txn(1, "a", merchant="X", fraud=True),
        make_txn(2, "b", merchant="X", fraud=None),
        make_txn(3),
    ]
    actual = answer(
        "fraud_risk_propagation", "node_name", "risk", fact_transactions=txns
    )
    assert actual == [("X", 0.5), ("a", 0.75), ("b", 0.25)]


def test_cohort_retention_uses_calendar_months_and_includes_inactive_customers(answer):
    join_dates = {"c": date(2024, 1, 31), "idle": date(2024, 1, 1), "undated": None}
    timestamps = ["2023-12-31T23:59:59", "2024-01-01", "2024-02-01", "2024-02-29", None]
    assert answer(
        "cohort_retention",
        dim_customers=[
            customer(key, joined=join_date) for key, join_date in join_dates.items()
        ],
        dim_accounts=[make_account("a", "c")],
        fact_transactions=[make_txn(1, at=ts) for ts in timestamps],
    ) == [(date(2024, 1, 1), month_offset, 2, 1, 50.0) for month_offset in (0, 1)]


def test_customer_counts_as_returning_after_inactive_month(answer):
    txns = [make_txn(1, at=f"2024-0{month}-01") for month in (1, 2, 4)] + [
        make_txn(2, "unknown")
    ]
    accounts = [make_account("a", "c")]
    actual = answer(
        "monthly_active_customers", dim_accounts=accounts, fact_transactions=txns
    )
    assert [row[1:] for row in actual] == [
        (2, 1, 1, 0, 0),
        (1, 1, 0, 1, 0),
        (1, 1, 0, 0, 1),
    ]


def test_account_history_deduplicates_only_consecutive_versions(answer):
    updates = [
        (1, "Active"),
        (2, "Closed"),
        (2, "Frozen"),
        (3, None),
        (4, None),
        (5, "Active"),
    ]
    assert answer(
        "account_history",
        *("version_no", "status", "valid_from", "valid_to", "is_current"),
        dim_accounts=[make_account("a")],
        stg_accounts=[
            make_staged_account("a", drop_day, status) for drop_day, status in updates
        ],
    ) == [
        (1, "Active", None, july(2), False),
        (2, "Frozen", july(2), july(3), False),
        (3, None, july(3), july(5), False),
        (4, "Active", july(5), None, True),
    ]


def test_staged_status_is_effective_from_start_of_drop_date(answer):
    timestamps = ["2024-07-01T23:59:59.999999", "2024-07-02", "2024-07-04", "never"]
    staged_txns = [make_staged_txn(str(i), at=ts) for i, ts in enumerate(timestamps)]
    assert answer(
        "status_at_transaction",
        *("transaction_id", "status", "status_source"),
        dim_accounts=[make_account("a")],
        stg_accounts=[
            make_staged_account("a", *update)
            for update in [(2, "B"), (2, "C"), (4, None)]
        ],
        stg_transactions=[*staged_txns, make_staged_txn("9", account=None)],
    ) == [
        ("0", "Active", "stored"),
        ("1", "C", "staged"),
        ("2", None, "staged"),
        ("9", None, "unknown"),
    ]


def test_reconciliation_compares_balances_numerically_and_is_null_safe(answer):
    assert answer(
        "reconcile_accounts",
        dim_accounts=[
            make_account(key, balance=5) for key in ("same", "changed", "absent")
        ],
        stg_accounts=[
            make_staged_account("same", 1, balance=" 5.004"),
            make_staged_account("changed", 1, status=None),
            make_staged_account("absent", 1, balance="five"),
            make_staged_account("added", 1, balance="10"),
            make_staged_account("added", 1, balance="9"),
        ],
    ) == [
        ("absent", "absent", None, 5, None, -5),
        ("added", "added", None, None, 9, 9),
        ("changed", "changed", "balance,status", 5, None, -5),
        ("same", "same", None, 5, 5, 0),
    ]


def test_volume_cube_distinguishes_null_dimensions_from_totals(answer):
    txns = [
        make_txn(1, None, None, None, None, fraud=True),
        make_txn(2, amount=3, fraud=True),
    ]
    accounts = [make_account("a", kind="S")] * 2
    actual = answer("volume_cube", dim_accounts=accounts, fact_transactions=txns)
    assert len(actual) == 15
    assert actual[:2] == [
        (0, None, None, None, 1, 1, None, 0),
        (0, date(2024, 1, 1), "S", "Payment", 1, 1, 3, 3),
    ]
    assert actual[-1] == (7, None, None, None, 2, 2, 3, 3)


def test_segment_thresholds_are_exclusive(answer):
    cases = {
        "at both": (1000, 50),
        "rich": ("50000.01", 0),
        "busy": (1, 51),
        "both": (1000, 51),
    }
    assert answer(
        "segment_distribution",
        dim_customers=[customer(key) for key in (*cases, "no account")],
        dim_accounts=[
            make_account(key, key, balance=balance)
            for key, (balance, _) in cases.items()
        ],
        fact_transactions=[
            make_txn(n, key)
            for key, (_, txn_count) in cases.items()
            for n in range(txn_count)
        ],
    ) == [
        ("Active User", 1),
        ("High Value - Active", 1),
        ("High Value - Inactive", 1),
        ("Standard User", 1),
    ]


def test_dormancy_starts_on_the_91st_day(answer):
    timestamps = {
        "90": "2024-04-01",
        "91": "2024-03-31T23:59:59",
        "future": "2024-07-01",
    }
    assert answer(
        "dormant_accounts",
        *("account_id", "idle_days"),
        dim_accounts=[
            *[make_account(key, opened=date(2024, 3, 1)) for key in timestamps],
            make_account("new"),
        ],
        fact_transactions=[make_txn(1, key, at=ts) for key, ts in timestamps.items()],
    ) == [("91", 91), ("future", 121)]


def test_late_arrival_buckets_split_at_1_and_30_days(answer):
    txn_dates = [(july(1) - delay * DAY).isoformat() for delay in (-1, 0, 1, 2, 30, 31)]
    staged_txns = [make_staged_txn("t", at=ts) for ts in [*txn_dates, None, "soon"]]
    columns = ("lateness", "txn_count", "max_delay_days")
    assert answer("late_arrivals", *columns, stg_transactions=staged_txns) == [
        ("future", 1, -1),
        ("late", 2, 30),
        ("on_time", 2, 1),
        ("undated", 2, None),
        ("very_late", 1, 31),
    ]


def test_rolling_window_spans_30_calendar_days(answer):
    txns = [
        make_txn(1, amount=10**n, at=START + days * DAY)
        for n, days in enumerate([0, 29, 30])
    ]
    actual = answer("rolling_30_day_volume", "volume_30d", fact_transactions=txns)
    assert actual == [(1,), (11,), (110,)]


def test_country_ranking_breaks_ties_by_lowest_id_and_includes_null_country(answer):
    keys = "kjihgfedcba"
    assert answer(
        "top_customers_by_country",
        *("country", "country_rank", "customer_id"),
        dim_customers=list(map(customer, keys)),
        dim_accounts=[make_account(key, key) for key in keys],
        fact_transactions=[make_txn(1, key) for key in keys],
    ) == [(None, rank, key) for rank, key in enumerate("abcdefghij", 1)]
