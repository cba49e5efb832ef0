"""Detect bursts of rapid transactions on an account, a sign of card testing fraud.

Each batch is pre-aggregated into time buckets to mitigate skew, so no single task has to process
every row of a hot account.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lead,
    lit,
    pmod,
    when,
)

from tallyhouse.functions.measures import flagged_count, sum_money
from tallyhouse.functions.times import (
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.operators.skew import is_broadcastable
from tallyhouse.operators.stack import union_all
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import (
    PendingCommit,
    Snapshot,
    TableStore,
    month_partition_expr,
    repartition_for_write,
)
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.batches import StreamJob

TRANSACTION_RUNS = "transaction_runs"

# Most runs are too short to be bursts. Separate monthly partitions let readers prune them.
_SHORT_SUFFIX = "-short"
_BY_MONTH_AND_LENGTH = (
    f"concat({month_partition_expr('ended_at')}, IF(is_burst, '', '{_SHORT_SUFFIX}'))"
)


def build_burst_detection_job(
    transactions: DataFrame,
    store: TableStore,
    max_gap: timedelta = timedelta(minutes=10),
    min_count: int = 5,
) -> StreamJob:
    """Build a job that sessionizes each account's transactions into runs.

    Consecutive transactions in a run are at most ``max_gap`` apart. Rows may arrive out of order
    and with any date. Each batch is merged with overlapping or adjacent stored runs, and the
    results are appended to ``transaction_runs``. Runs only grow, so a superseded run is identified
    by being contained in a newer one, and no rows need to be rewritten.

    Spark's session windows would drop rows behind the watermark and delay each burst until the
    watermark passed it.
    """
    gap_micros = duration_to_micros(max_gap)
    is_burst = col("txn_count") >= min_count

    def apply_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        new_runs = _aggregate_runs_by_time_bucket(batch_df, gap_micros)
        with cached(new_runs) if pending.labels(TRANSACTION_RUNS) else nullcontext():
            run_dfs = [
                new_runs.withColumn("is_new", lit(True)),
                _read_candidate_runs(pending, new_runs, max_gap),
            ]
            merged_runs = _merge_adjacent_runs(
                union_all(run_dfs), gap_micros
            ).withColumn("is_burst", is_burst)
            pending.append(
                TRANSACTION_RUNS,
                repartition_for_write(pending, TRANSACTION_RUNS, merged_runs),
            )

    with store.change() as pending:
        schema = (
            _aggregate_runs_by_time_bucket(transactions, gap_micros)
            .withColumn("is_burst", is_burst)
            .schema
        )
        pending.create(TRANSACTION_RUNS, schema, _BY_MONTH_AND_LENGTH)
    transforms = {TRANSACTION_RUNS: _filter_current_runs}
    return StreamJob(
        TRANSACTION_RUNS,
        filter_with_account_and_time(transactions),
        store,
        apply_batch,
        arrange=transforms,
    )


def read_bursts(tables: Tables) -> DataFrame:
    """Read the bursts found by ``build_burst_detection_job``, including any that may still grow."""
    if isinstance(tables, TableStore):
        snapshot = tables.snapshot()
        labels = [
            label
            for label in snapshot.labels(TRANSACTION_RUNS)
            if not label.endswith(_SHORT_SUFFIX)
        ]
        runs = snapshot.read(TRANSACTION_RUNS, labels)
    else:
        runs = tables.read(TRANSACTION_RUNS)
    return _filter_current_runs(runs.filter("is_burst")).drop("is_burst")


def _filter_current_runs(runs: DataFrame) -> DataFrame:
    """Filter out runs that have been superseded by a larger run."""
    is_current = _ends_after_preceding_runs(col("ended_at"))
    return (
        runs.withColumn("is_current", is_current)
        .filter("is_current")
        .drop("is_current")
    )


def _run_order_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("started_at", desc("txn_count"))


def _max_preceding_end(end: Column) -> Column:
    return F.max(end).over(
        _run_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _ends_after_preceding_runs(end: Column) -> Column:
    """Check whether a run ends after all preceding runs.

    A null ``end`` always passes and never supersedes another run.
    """
    return coalesce(end > _max_preceding_end(end), lit(True))


def _read_candidate_runs(
    tables: Snapshot, new_runs: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read stored runs, including superseded ones, that end late enough to merge with the batch.

    If the batch's per-account time ranges can be broadcast, they prune the runs before the shuffle.
    Otherwise that join is skipped, since it would shuffle both sides a second time.
    """
    if not tables.labels(TRANSACTION_RUNS):
        return new_runs.limit(0)
    since = (F.min("started_at") - lit(max_gap)).alias("since")
    until = (F.max("ended_at") + lit(max_gap)).alias("until")
    since_month, since_micros = (
        new_runs.agg(since)
        .select(expr(month_partition_expr("since")), epoch_micros("since"))
        .first()
    )
    # Labels with signed years, such as +10000, do not sort chronologically.
    months = [
        month
        for month in tables.labels(TRANSACTION_RUNS)
        if since_month and (month >= since_month or not month[0].isdigit())
    ]
    candidate_runs = tables.read(TRANSACTION_RUNS, months).filter(
        col("ended_at") >= from_epoch_micros(lit(since_micros))
    )
    time_ranges = new_runs.groupBy("account_id").agg(since, until)
    if is_broadcastable(time_ranges):
        candidate_runs = candidate_runs.join(time_ranges, "account_id").filter(
            "ended_at >= since AND started_at <= until"
        )
    return candidate_runs.select(new_runs.columns)


def _aggregate_runs_by_time_bucket(
    transactions: DataFrame, gap_micros: int
) -> DataFrame:
    """Aggregate transactions into one run per account and time bucket.

    Buckets are ``gap_micros`` wide, so an account's rows in a bucket all belong to the same run.
    """
    event_micros = epoch_micros("transaction_date")
    return (
        transactions.groupBy(
            "account_id",
            (event_micros - pmod(event_micros, lit(gap_micros))).alias("slot"),
        )
        .agg(
            F.min("transaction_date").alias("started_at"),
            F.max("transaction_date").alias("ended_at"),
            count("*").alias("txn_count"),
            flagged_count().alias("fraud_count"),
            sum_money("amount").alias("total_amount"),
        )
        .drop("slot")
    )


def _merge_adjacent_runs(runs: DataFrame, gap_micros: int) -> DataFrame:
    """Merge runs that are at most ``gap_micros`` apart and return those containing new data.

    Superseded and isolated stored runs are filtered out using the same sort. The number of new
    input runs per account is bounded by the number of time buckets.
    """
    window = _run_order_window()
    stored_end = when(isnull("is_new"), col("ended_at"))
    preceding_end = _max_preceding_end(col("ended_at"))
    is_run_start = isnull("reached") | (
        epoch_micros("started_at") - epoch_micros("reached") > gap_micros
    )
    is_isolated = col("breaks") & lead("breaks", default=True).over(window)
    return (
        runs.withColumns(
            {
                "reached": preceding_end,
                "is_current": _ends_after_preceding_runs(stored_end),
            }
        )
        .filter("is_current")
        .withColumn("breaks", is_run_start)
        .withColumns({"run": count_if("breaks").over(window), "is_alone": is_isolated})
        .filter("is_new OR NOT is_alone")
        .groupBy("account_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("fraud_count").alias("fraud_count"),
            sum_money("total_amount").alias("total_amount"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("run", "is_new")
    )
