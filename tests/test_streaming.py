"""Each input batch is processed by a new job instance, so the tests also cover restart from a checkpoint."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.store import month_partition_expr
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.streaming import alerts, bursts, ingest, matching, totals, velocity
from tallyhouse.streaming.batches import (
    MAX_FOLDERS,
    StreamJob,
    filter_by_batch_keys,
    read_parquet_stream,
)
from tests.ledger import TRANSACTIONS_HEADER, write_drop
from tests.support import (
    configured,
    create_df,
    july,
    rows_moved,
    collect_sorted_rows,
    make_staged_txn,
    transactions,
    make_txn,
    write_parquet,
)


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, rows):
        write_parquet(self.folder / f"{uuid4().hex}.parquet", self.schema, rows)


@pytest.fixture
def facts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "facts", TRANSACTIONS.schema)


@pytest.fixture
def staged(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "staged", TRANSACTIONS.staging_schema)


@pytest.fixture
def staged_accounts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "accounts", ACCOUNTS.staging_schema)


def make_staged_account(account_id, drop_day, balance="1"):
    return (account_id, "c", None, balance, None, "Active", july(drop_day))


@pytest.mark.parametrize("dies_after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_failure(
    facts, store, monkeypatch, dies_after_commit
):
    original_commit = store.commit

    def failing_commit(change):
        if dies_after_commit:
            original_commit(change)
        raise OSError("lost")

    job = totals.build_headline_kpis_job(facts.stream, store)
    assert store.read(totals.HEADLINE_KPIS).collect() == [(0, None, 0)]
    facts.deliver([make_txn(1, amount=5, fraud=True)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "commit", failing_commit)
        job.catch_up()
    facts.deliver([make_txn(2, amount=None, fraud=None)])
    totals.build_headline_kpis_job(facts.stream, store).catch_up()
    assert store.read(totals.HEADLINE_KPIS).collect() == [(2, 5, 1)]


def test_lost_checkpoint_fails_job_instead_of_skipping_rows(facts, store):
    with store.change() as change:
        change.marks["copy_batch"] = 5
    facts.deliver([make_txn(1)])
    job = StreamJob(
        "copy",
        facts.stream,
        store,
        lambda change, batch_df: change.append("copy", batch_df),
    )
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        job.catch_up()


def test_running_job_updates_daily_volume_for_late_rows(facts, store):
    facts.deliver(
        [
            make_txn(1, at="2024-01-01"),
            make_txn(2, at="2024-01-02"),
            make_txn(3, at=None),
        ]
    )
    facts.deliver([make_txn(4, at="2999-01-01")])
    totals.build_daily_volume_job(facts.stream, store).catch_up()
    facts.deliver([make_txn(5, at="2024-01-01", fraud=True), make_txn(6, at=None)])
    query = totals.build_daily_volume_job(facts.stream, store).start(
        every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(store.read(totals.DAILY_VOLUME)) == [
        (None, 2, 0, 2),
        (date(2024, 1, 1), 2, 1, 2),
        (date(2024, 1, 2), 1, 0, 1),
        (date(2999, 1, 1), 1, 0, 1),
    ]


def test_merchant_fraud_rate_includes_all_rows_once_above_threshold(facts, store):
    results = []
    for rows in ([make_txn(1, fraud=True), make_txn(2, merchant="")], [make_txn(3)]):
        facts.deliver(rows)
        totals.merchant_fraud(facts.stream, store).catch_up()
        results.append(totals.read_merchant_rates(store, txns_over=1).collect())
    assert results == [[], [(None, 2, 1, 50.0)]]


def test_late_row_creates_and_updates_later_velocity_alerts(facts, store):
    initial_rows = [
        make_txn(1, at="2024-03-01"),
        make_txn(2, at="2024-03-01"),
        make_txn(3, at="2024-03-02"),
    ]
    results = []
    for rows in (
        initial_rows,
        [make_txn(4, at="2024-01-31", amount=10)],
        [make_txn(5, at="2024-02-01")],
    ):
        facts.deliver(rows)
        velocity.build_velocity_alerts_job(facts.stream, store, txns_over=2).catch_up()
        alert_rows = collect_sorted_rows(store.read(velocity.VELOCITY_ALERTS))
        results.append(
            [(day.day, count, amount) for _, day, count, amount in alert_rows]
        )
    assert results == [[(2, 3, 3)], [(1, 3, 12), (2, 3, 3)], [(1, 4, 13), (2, 4, 4)]]


@pytest.mark.usefixtures("cluster_plans")
def test_velocity_counts_are_read_and_regrouped_once_per_batch(spark, facts, store):
    num_accounts = 2000
    for day in ("2023-06-01", "2024-01-01", "2024-01-02"):
        facts.deliver(
            [make_txn(1, account=str(key), at=day) for key in range(num_accounts)]
        )
        with rows_moved(spark) as metrics:
            velocity.build_velocity_alerts_job(
                facts.stream, store, txns_over=1
            ).catch_up()
    assert (
        collect_sorted_rows(store.read(velocity.VELOCITY_ALERTS), "txn_count")
        == [(2,)] * num_accounts
    )
    # Expected reads: the batch, its counts and the previous day's counts.
    assert metrics["read"] < 3.1 * num_accounts
    # Expected shuffles: aggregating, writing the counts, regrouping both days and writing the alerts.
    assert metrics["shuffled"] < 5.1 * num_accounts


def test_small_batch_shuffles_counts_only_for_affected_accounts(spark, facts, store):
    for num_accounts in (2000, 5):
        facts.deliver([make_txn(1, account=str(key)) for key in range(num_accounts)])
        with rows_moved(spark) as metrics:
            velocity.build_velocity_alerts_job(
                facts.stream, store, txns_over=1
            ).catch_up()
    assert store.read(velocity.VELOCITY_ALERTS).count() == 5
    assert metrics["shuffled"] <= 50


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_velocity_alerts_handle_nulls_duplicates_and_extreme_dates(
    spark, facts, store, limit
):
    def make_far_future_txn(timestamp):
        return ("1", "far", None, None, timestamp)

    batches = [
        [
            *[make_txn(1, at="2023-01-30")] * 2,
            make_txn(2, "", None, "0001-01-01"),
            make_txn(3, "A"),
        ],
        [],
        [*[make_txn(4, account=None)] * 2, *[make_txn(5, at=None)] * 2],
        [
            make_txn(6, at="2023-03-01"),
            make_txn(2, "", None, "0001-01-01"),
            make_far_future_txn("9999-12-31T00:00:00"),
        ],
        [make_far_future_txn("+10000-01-01T00:00:00")],
    ]
    job = velocity.build_velocity_alerts_job(facts.stream, store, txns_over=1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for batch_id, rows in enumerate(batches):
            job.process(transactions(spark, rows), batch_id)
    alerts_df = store.read(velocity.VELOCITY_ALERTS)
    assert collect_sorted_rows(
        alerts_df.withColumn("alert_day", alerts_df.alert_day.cast("string"))
    ) == [
        ("", "0001-01-01", 2, None),
        ("a", "2023-01-30", 2, 2),
        ("a", "2023-03-01", 3, 3),
        ("far", "+10000-01-01", 2, None),
    ]


def test_bursts_span_batches_and_split_when_gap_is_exceeded(facts, store):
    start = datetime(2024, 3, 10, 1, 45)
    gap = timedelta(minutes=10)
    times = [start + step * gap for step in range(4)]
    times[3] += timedelta(microseconds=1)
    for batch in (times[:2], [times[2], *[times[3]] * 3], [start]):
        facts.deliver([make_txn(1, at=time) for time in batch])
        bursts.build_burst_detection_job(facts.stream, store, min_count=3).catch_up()
    assert collect_sorted_rows(bursts.read_bursts(store)) == [
        ("a", times[0], times[2], 4, 0, 4),
        ("a", times[3], times[3], 3, 0, 3),
    ]


def test_late_row_merges_two_runs_across_month_boundary(facts, store):
    for batch in (
        ["2024-01-31T23:50", "2024-02-01T00:10"],
        ["2024-06-01"],
        ["2024-02-01T00:00"],
    ):
        facts.deliver([make_txn(1, at=time) for time in batch])
        bursts.build_burst_detection_job(facts.stream, store, min_count=3).catch_up()
    assert collect_sorted_rows(bursts.read_bursts(store), "txn_count") == [(3,)]


def test_future_dated_row_does_not_suppress_bursts(facts, store):
    for batch in (["2031-01-01"], [f"2024-01-01T00:0{minute}" for minute in range(6)]):
        facts.deliver([make_txn(1, at=time) for time in batch])
        bursts.build_burst_detection_job(facts.stream, store).catch_up()
    assert collect_sorted_rows(bursts.read_bursts(store), "txn_count") == [(6,)]


def test_bursts_are_independent_of_arrival_order(spark, facts, store, monkeypatch):
    monkeypatch.setattr("tallyhouse.streaming.batches.MAX_FOLDERS", 2)
    rng = random.Random(5)
    start = datetime(2024, 1, 31, 20)
    times = [start + timedelta(minutes=rng.randrange(500)) for _ in range(90)]
    job = bursts.build_burst_detection_job(facts.stream, store)
    for batch_id in range(6):
        job.process(
            transactions(spark, [make_txn(1, at=time) for time in times[batch_id::6]]),
            batch_id,
        )
    expected_runs = []
    for time in sorted(times):
        if not expected_runs or time - expected_runs[-1][-1] > timedelta(minutes=10):
            expected_runs.append([])
        expected_runs[-1].append(time)
    assert collect_sorted_rows(
        bursts.read_bursts(store), "started_at", "ended_at", "txn_count"
    ) == [(run[0], run[-1], len(run)) for run in expected_runs if len(run) >= 5]


@pytest.mark.usefixtures("cluster_plans")
def test_batch_shuffles_time_ranges_once_and_skips_earlier_runs(spark, facts, store):
    num_accounts = 2000
    for times in (["2024-01-01", "2024-01-02"], ["2024-01-02T00:10"]):
        facts.deliver(
            [
                make_txn(1, account=str(key), at=time)
                for key in range(num_accounts)
                for time in times
            ]
        )
        with rows_moved(spark) as metrics:
            bursts.build_burst_detection_job(
                facts.stream, store, min_count=2
            ).catch_up()
    assert (
        collect_sorted_rows(bursts.read_bursts(store), "txn_count")
        == [(2,)] * num_accounts
    )
    # Expected shuffles: time buckets, time ranges, the second day's runs, new and stored partial runs, merged runs.
    assert metrics["shuffled"] < 6.1 * num_accounts


@pytest.mark.usefixtures("cluster_plans")
def test_large_late_batch_merges_with_stored_runs_in_one_shuffle(spark, facts, store):
    num_accounts = 2000
    for times in (["2024-01-01T00:10", "2024-01-02"], ["2024-01-01"]):
        facts.deliver(
            [
                make_txn(1, account=str(key), at=time)
                for key in range(num_accounts)
                for time in times
            ]
        )
        with rows_moved(spark) as metrics:
            bursts.build_burst_detection_job(
                facts.stream, store, min_count=2
            ).catch_up()
    assert (
        collect_sorted_rows(bursts.read_bursts(store), "txn_count")
        == [(2,)] * num_accounts
    )
    # Expected shuffles: time buckets, the new partial runs with both days' runs, and the merged runs.
    assert (
        metrics["shuffled"] < 5.1 * num_accounts and metrics["written"] == num_accounts
    )


def test_small_batch_shuffles_runs_only_for_affected_accounts(spark, facts, store):
    for num_accounts in (2000, 5):
        facts.deliver([make_txn(1, account=str(key)) for key in range(num_accounts)])
        with rows_moved(spark) as metrics:
            bursts.build_burst_detection_job(
                facts.stream, store, min_count=2
            ).catch_up()
    assert bursts.read_bursts(store).count() == 5
    assert metrics["shuffled"] <= 50


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_superseded_runs_are_excluded_with_null_and_duplicate_input(
    spark, facts, store, limit
):
    rng = random.Random(3)
    start = datetime(2024, 1, 31, 20)
    times = [None, *(start + timedelta(minutes=5 * step) for step in range(100))]
    rows = [
        (rng.choice([None, "", "a", "A"]), rng.choice(times)) for _ in range(200)
    ] * 2
    rng.shuffle(rows)
    job = bursts.build_burst_detection_job(facts.stream, store, min_count=1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for batch_id, batch in enumerate(
            [rows[::4], [], rows[1::4], rows[2::4], rows[3::4]]
        ):
            batch_df = transactions(
                spark, [make_txn(1, key, None, time) for key, time in batch]
            )
            job.process(filter_with_account_and_time(batch_df), batch_id)
    expected_runs = []
    for key, time in sorted(row for row in rows if None not in row):
        if (
            not expected_runs
            or key != expected_runs[-1][0]
            or time - expected_runs[-1][1][-1] > timedelta(minutes=10)
        ):
            expected_runs.append((key, []))
        expected_runs[-1][1].append(time)
    assert collect_sorted_rows(bursts.read_bursts(store)) == [
        (key, run[0], run[-1], len(run), 0, None) for key, run in expected_runs
    ]


def test_read_bursts_prunes_short_runs(spark, facts, store, tmp_path):
    facts.deliver(
        [*(make_txn(1, account=str(key)) for key in range(2000)), *[make_txn(1)] * 5]
    )
    bursts.build_burst_detection_job(facts.stream, store).catch_up()
    with rows_moved(spark) as metrics:
        assert collect_sorted_rows(
            bursts.read_bursts(store), "account_id", "txn_count"
        ) == [("a", 5)]
    assert metrics["read"] == 1
    parquet_copy = ParquetFolder(spark, str(tmp_path / "copy"))
    parquet_copy.write(bursts.TRANSACTION_RUNS, store.read(bursts.TRANSACTION_RUNS))
    assert collect_sorted_rows(bursts.read_bursts(parquet_copy)) == collect_sorted_rows(
        bursts.read_bursts(store.snapshot())
    )


def test_burst_detection_resumes_on_store_partitioned_by_month_only(
    facts, store, monkeypatch
):
    facts.deliver(
        [*[make_txn(1)] * 5, *[make_txn(2, account="b")] * 4, make_txn(3, account="c")]
    )
    with monkeypatch.context() as patch:
        patch.setattr(bursts, "_BY_MONTH_AND_LENGTH", month_partition_expr("ended_at"))
        bursts.build_burst_detection_job(facts.stream, store).catch_up()
    facts.deliver([make_txn(2, account="b")])
    bursts.build_burst_detection_job(facts.stream, store).catch_up()
    assert collect_sorted_rows(
        bursts.read_bursts(store), "account_id", "txn_count"
    ) == [("a", 5), ("b", 5)]


def test_bursts_handle_nulls_duplicates_and_extreme_dates(spark, facts, store):
    min_date_txn = make_txn(1, "", None, "0001-01-01", fraud=None)
    far_future_txn = ("2", "far", None, 1, "+10000-01-01")
    incomplete_txns = [make_txn(3, account=None), make_txn(4, at=None)] * 2
    batches = [
        [min_date_txn, far_future_txn, make_txn(5, "A")],
        [],
        incomplete_txns,
        [min_date_txn, far_future_txn, make_txn(5)],
    ]
    job = bursts.build_burst_detection_job(facts.stream, store, min_count=2)
    for batch_id, rows in enumerate(batches):
        job.process(filter_with_account_and_time(transactions(spark, rows)), batch_id)
    bursts_df = bursts.read_bursts(store)
    assert collect_sorted_rows(
        bursts_df, "account_id", "txn_count", "fraud_count", "total_amount"
    ) == [
        ("", 2, 0, None),
        ("far", 2, 0, 2),
    ]


def test_blocked_accounts_alert_exactly_once_despite_invalid_values(
    spark, staged, store, monkeypatch
):
    # The email address is fictitious.
    customers_df = create_df(
        spark, CUSTOMERS.schema, [("c", None, None, "c@example.com")]
    )
    statuses = {"a": "Frozen", "b": "Active"}
    rows = [(key, "c", None, None, None, status) for key, status in statuses.items()]
    accounts_df = create_df(spark, ACCOUNTS.schema, rows)
    job = alerts.build_blocked_account_alerts_job(
        staged.stream, customers_df, accounts_df, store
    )
    original_commit = store.commit

    def commit_then_fail(change):
        original_commit(change)
        raise OSError("lost")

    staged.deliver(
        [make_staged_txn("t1", amount="void"), make_staged_txn("t2", account="b")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "commit", commit_then_fail)
        job.catch_up()
    job.catch_up()
    alerts_df = store.read(alerts.BLOCKED_ACCOUNT_ALERTS)
    assert collect_sorted_rows(alerts_df, "transaction_id", "amount", "email") == [
        ("t1", None, "c@example.com")
    ]


def test_landing_files_are_ingested_only_when_complete(store, tmp_path):
    archive = tmp_path / "archive"
    write_drop(archive / "2024-07-01")
    folder = archive / "2024-07-02" / "transactions"
    folder.mkdir(parents=True)
    # The last two records are intentionally malformed.
    temp_file = folder / "part.csv.tmp"
    temp_file.write_text(TRANSACTIONS_HEADER + "t7,a1,Fee,1,,,\nt8,a1,Fee,abc,,,\n \n")
    ingest.build_landing_ingest_job(str(archive), store).catch_up()
    assert store.read("landed_transactions").count() == 6
    temp_file.rename(folder / "part [1].csv")
    ingest.build_landing_ingest_job(str(archive), store).catch_up()
    counts_df = store.read("landed_transactions").groupBy("drop_date").count()
    assert collect_sorted_rows(counts_df) == [(july(1), 6), (july(2), 1)]
    assert collect_sorted_rows(
        store.read("rejected_transactions"), "file_name", "reason"
    ) == [
        ("transactions/part [1].csv", "bad_value"),
        ("transactions/part [1].csv", "broken_record"),
    ]


def test_dedup_keeps_first_valid_record_per_id(spark, staged, store):
    first_batch = [
        make_staged_txn("t", amount="10"),
        make_staged_txn("t", amount="9"),
        make_staged_txn("stored"),
    ]
    first_batch.append(make_staged_txn("mended", amount="void"))
    for rows in (
        first_batch,
        [make_staged_txn("t", 9, amount="99"), make_staged_txn("mended", 9, at=None)],
    ):
        staged.deliver(rows)
        ingest.build_transaction_dedup_job(
            staged.stream, transactions(spark, [make_txn("stored")]), store
        ).catch_up()
    assert collect_sorted_rows(
        store.read(ingest.FIRST_ARRIVALS), "transaction_id", "amount", "drop_date"
    ) == [
        ("mended", 1, july(9)),
        ("t", 9, july(1)),
    ]


def test_stored_ids_are_read_and_shuffled_once(spark, staged, store):
    with rows_moved(spark) as metrics:
        ingest.build_transaction_dedup_job(
            staged.stream, make_large_table(spark, TRANSACTIONS), store
        )
    assert (
        metrics["read"] < 50_100 and metrics["shuffled"] == metrics["written"] == 50_000
    )


def test_stored_ids_are_deduplicated_before_shuffle(spark, staged, store):
    stored_df = spark.range(50_000, numPartitions=4).selectExpr(
        "string(id % 2) AS transaction_id"
    )
    with rows_moved(spark) as metrics:
        ingest.build_transaction_dedup_job(staged.stream, stored_df, store)
    assert collect_sorted_rows(store.read(ingest.SEEN_IDS)) == [("0",), ("1",)]
    assert metrics["shuffled"] <= 10


@pytest.mark.usefixtures("cluster_plans")
def test_dedup_reads_large_batch_twice_and_new_records_once(spark, staged, store):
    num_rows = 30_000
    job = ingest.build_transaction_dedup_job(
        staged.stream, transactions(spark, [make_txn(7)]), store
    )
    staged.deliver([make_staged_txn(str(key)) for key in range(num_rows)])
    with rows_moved(spark) as metrics:
        job.catch_up()
    assert metrics["read"] < 3.2 * num_rows and metrics["shuffled"] < 2.1 * num_rows
    assert store.read(ingest.SEEN_IDS).count() == num_rows


def test_single_row_batch_avoids_full_scan_of_seen_ids(spark, staged, store):
    job = ingest.build_transaction_dedup_job(
        staged.stream, make_large_table(spark, TRANSACTIONS), store
    )
    staged.deliver([make_staged_txn("25000")])
    with rows_moved(spark) as metrics:
        job.catch_up()
    assert metrics["read"] < 10_000 and metrics["written"] == 0


@pytest.mark.parametrize("others", [0, 2000])
@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_dedup_handles_null_duplicate_and_edge_case_ids(
    spark, staged, store, monkeypatch, limit, others
):
    # Undersize the Bloom filter so that every seen ID passes it.
    monkeypatch.setattr("tallyhouse.streaming.batches._FILTER_BLOCKS", 1)
    stored_df = transactions(
        spark, [(key,) for key in (None, "held", "held", "A", "a ")]
    )
    filler_keys = [str(key) for key in range(others)]
    batches = [
        [None, "", "a", "a", "held", *filler_keys],
        [],
        [None],
        ["", "a", "b", "b", *filler_keys],
    ]
    job = ingest.build_transaction_dedup_job(staged.stream, stored_df, store)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for drop_day, keys in enumerate(batches, 1):
            staged.deliver(
                [make_staged_txn(key, drop_day, None, None, None, None) for key in keys]
            )
            job.catch_up()
    assert collect_sorted_rows(
        store.read(ingest.FIRST_ARRIVALS), "transaction_id", "drop_date"
    ) == sorted([("b", july(4)), *((key, july(1)) for key in ["", "a", *filler_keys])])


def test_seen_ids_persist_when_output_is_compacted_or_cleared(
    spark, staged, store, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.batches.MAX_FOLDERS", 2)
    for keys in ("a", "ab", "abc", "abcd", "abcde"):
        if len(keys) > 3:
            with store.change() as change:
                change.clear(ingest.FIRST_ARRIVALS)
        store.release_unused()
        staged.deliver([make_staged_txn(key) for key in keys])
        ingest.build_transaction_dedup_job(
            staged.stream, transactions(spark, []), store
        ).catch_up()
    assert collect_sorted_rows(store.read(ingest.FIRST_ARRIVALS), "transaction_id") == [
        ("e",)
    ]
    assert collect_sorted_rows(store.read(ingest.SEEN_IDS)) == [
        (key,) for key in "abcde"
    ]


def test_upsert_does_not_overwrite_newer_account_record(spark, staged_accounts, store):
    initial_df = create_df(spark, ACCOUNTS.schema, [("a",), ("a",), ("b",), ("b",)])
    for rows in (
        [make_staged_account("a", 5, "9")],
        [make_staged_account("a", 5, "10"), make_staged_account("a", 4, "99")],
    ):
        staged_accounts.deliver(rows)
        ingest.build_account_upsert_job(
            staged_accounts.stream, initial_df, store
        ).catch_up()
    assert collect_sorted_rows(
        ingest.read_current_accounts(store), "account_id", "balance", "updated_on"
    ) == [
        ("a", Decimal(9), july(5)),
        ("b", None, None),
        ("b", None, None),
    ]


def test_transactions_stay_pending_while_account_stream_lags(
    spark, staged, staged_accounts, store
):
    def run_and_collect_matches():
        stored_df = create_df(spark, ACCOUNTS.schema, [("stored",)])
        matching.build_account_matching_job(
            staged.stream, staged_accounts.stream, stored_df, store
        ).catch_up()
        return collect_sorted_rows(
            matching.read_finalized_matches(store),
            "account_id",
            "match_state",
            "waited_days",
        )

    drop_day_by_account = {None: 1, "stored": 1, "soon": 1, "too late": 1, "never": 9}
    staged.deliver(
        [
            make_staged_txn("t", drop_day, key)
            for key, drop_day in drop_day_by_account.items()
        ]
    )
    assert run_and_collect_matches() == [
        (None, "no_account", None),
        ("stored", "known", 0),
    ]
    staged_accounts.deliver(
        [
            make_staged_account("soon", 3),
            make_staged_account("soon", 3),
            make_staged_account("too late", 4),
        ]
    )
    assert run_and_collect_matches()[1:] == [
        ("soon", "waited", 2),
        ("stored", "known", 0),
        ("too late", "orphan", None),
    ]
    matching.finalize_matching(store)
    assert run_and_collect_matches()[1] == ("never", "orphan", None)
    assert store.read(matching.ACCOUNT_MATCHES).count() == len(drop_day_by_account)


def make_large_table(spark, entity):
    """Return a 50,000-row DataFrame with sequential IDs starting at 0."""
    ids_df = spark.range(50_000).selectExpr(f"string(id) AS {entity.key}")
    return create_df(spark, entity.schema, []).unionByName(
        ids_df, allowMissingColumns=True
    )


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("kind", ["upsert", "deduplicate", "match"])
def test_small_batch_on_large_table_writes_and_shuffles_few_rows(
    spark, staged, staged_accounts, store, kind
):
    def build_job():
        accounts_df = make_large_table(spark, ACCOUNTS)
        if kind == "upsert":
            return ingest.build_account_upsert_job(
                staged_accounts.stream, accounts_df, store
            )
        if kind == "deduplicate":
            return ingest.build_transaction_dedup_job(
                staged.stream, make_large_table(spark, TRANSACTIONS), store
            )
        return matching.build_account_matching_job(
            staged.stream, staged_accounts.stream, accounts_df, store
        )

    build_job()
    keys = list(map(str, range(49_990, 50_010)))
    staged.deliver([make_staged_txn(key, account=key) for key in keys])
    staged_accounts.deliver([make_staged_account(key, 1) for key in keys])
    with rows_moved(spark) as metrics:
        build_job().catch_up()
    assert 20 <= metrics["written"] <= 30 and metrics["shuffled"] <= 200


@pytest.mark.parametrize("limit", ["-1", "16k"])
def test_large_batch_does_not_shuffle_seen_ids(spark, staged, store, limit):
    """With a 16k threshold, Spark plans to broadcast the batch keys but finds them too large at runtime."""
    job = ingest.build_transaction_dedup_job(
        staged.stream, make_large_table(spark, TRANSACTIONS), store
    )
    keys = list(map(str, range(49_000, 51_000)))
    staged.deliver([make_staged_txn(key) for key in keys])
    spark_conf = {"spark.sql.autoBroadcastJoinThreshold": limit}
    with configured(spark, spark_conf), rows_moved(spark) as metrics:
        job.catch_up()
    new_ids = collect_sorted_rows(store.read(ingest.FIRST_ARRIVALS), "transaction_id")
    assert new_ids == [(key,) for key in keys[1000:]]
    assert metrics["shuffled"] <= 10 * len(keys)


@pytest.mark.usefixtures("cluster_plans")
def test_large_batch_does_not_shuffle_known_accounts(
    spark, staged, staged_accounts, store
):
    accounts_df = make_large_table(spark, ACCOUNTS)
    job = matching.build_account_matching_job(
        staged.stream, staged_accounts.stream, accounts_df, store
    )
    keys = list(map(str, range(49_000, 51_000)))
    staged.deliver([make_staged_txn(key, account=key) for key in keys])
    with rows_moved(spark) as metrics:
        job.catch_up()
    finalized_matches = collect_sorted_rows(
        matching.read_finalized_matches(store), "account_id", "match_state"
    )
    assert finalized_matches == [(key, "known") for key in keys[:1000]]
    assert metrics["shuffled"] <= 10 * len(keys)


@pytest.mark.usefixtures("cluster_plans")
def test_filter_by_batch_keys_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.streaming.batches._FILTER_BLOCKS", 1)
    batch_keys = [None, "", "a", "a", *map(str, range(2000))]
    batch_df = create_df(spark, ACCOUNTS.schema, [(key,) for key in batch_keys])
    stored_keys = [None, "", "A", "a ", "a", "7", "7", "2000"]
    stored_df = create_df(spark, ACCOUNTS.schema, [(key, "c") for key in stored_keys])
    matched_df = filter_by_batch_keys(stored_df, batch_df, "account_id")
    assert matched_df.columns == stored_df.columns
    assert collect_sorted_rows(matched_df, "account_id") == [
        ("",),
        ("7",),
        ("7",),
        ("a",),
    ]


def test_only_changed_merchants_are_written(spark, facts, store):
    for num_merchants in (5000, 20):
        facts.deliver(
            [make_txn(1, merchant=str(name)) for name in range(num_merchants)]
        )
        with rows_moved(spark) as metrics:
            totals.merchant_fraud(facts.stream, store).catch_up()
        assert metrics["written"] == num_merchants
    assert totals.read_merchant_rates(store, txns_over=0).count() == 5000


def test_compaction_bounds_folder_count_over_many_batches(spark, facts, store):
    job = StreamJob(
        "copy",
        facts.stream,
        store,
        lambda change, batch_df: change.append("copy", batch_df),
    )
    job.process(spark.range(-500_000, 0), 0)
    (large_folder,) = store.snapshot().tables["copy"].folders
    for batch_id in range(1, 101):
        job.process(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(store.snapshot().tables["copy"].folders) <= MAX_FOLDERS
    assert large_folder in store.snapshot().tables["copy"].folders
    assert collect_sorted_rows(store.read("copy").filter("id >= 0")) == [
        (batch_id,) for batch_id in range(1, 101)
    ]
