"""Check that sketch estimates are within their documented error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators import sketches
from tallyhouse.sources.tables import ParquetFolder


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def facts(spark, request):
    return ParquetFolder(spark, request.getfixturevalue(request.param)).transactions


def assert_heavy_hitters_within_bounds(txns_df):
    rows = txns_df.select("account_id", "merchant_name").collect()
    exact_counts = Counter(
        key for row in rows for key in zip(("account", "merchant"), row)
    )
    estimates = {
        (key_type, key): n
        for key_type, key, n in sketches.approx_heavy_hitters(txns_df).collect()
    }
    heavy_hitters = {
        key
        for key, n in exact_counts.items()
        if key[1] is not None and n >= len(rows) / 200
    }
    assert estimates.keys() >= heavy_hitters
    for key, estimate in estimates.items():
        assert key[1] is not None and exact_counts[key] >= 0.004 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(rows)


def test_active_accounts(facts):
    accounts_by_day = defaultdict(list)
    for account_id, ts in (
        facts.select("account_id", "transaction_date").dropna().collect()
    ):
        accounts_by_day[ts.date()].append(account_id)
    result = sketches.approx_active_accounts(facts).collect()
    assert {row.txn_day: row.txn_count for row in result} == {
        d: len(ids) for d, ids in accounts_by_day.items()
    }
    for day, _, daily_estimate, rolling_30d_estimate in result:
        window_accounts = set().union(
            *[
                accounts_by_day[txn_day]
                for txn_day in accounts_by_day
                if 0 <= (day - txn_day).days < 30
            ]
        )
        assert daily_estimate == pytest.approx(
            len(set(accounts_by_day[day])), rel=0.05, abs=2
        )
        assert rolling_30d_estimate == pytest.approx(
            len(window_accounts), rel=0.05, abs=2
        )


def test_amount_quantiles(facts):
    amounts_by_group = defaultdict(list)
    for row in facts.filter("amount IS NOT NULL").orderBy("amount").collect():
        amounts_by_group[row.transaction_type, bool(row.is_fraud)].append(row.amount)
    result = sketches.approx_amount_quantiles(facts.repartition(7)).collect()
    assert len(result) == len(amounts_by_group)
    for txn_type, is_fraud, count, min_amount, *estimates, max_amount in result:
        amounts = amounts_by_group[txn_type, is_fraud]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters(facts):
    assert_heavy_hitters_within_bounds(facts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    assert_heavy_hitters_within_bounds(
        spark.range(200_000, numPartitions=3).selectExpr(
            "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 251 = 1 THEN 'out' ELSE string(id) END "
            "AS account_id",
            "CASE WHEN id < 1000 THEN '' WHEN id % 2 = 0 THEN string(id) END AS merchant_name",
        )
    )
