"""Streaming referential integrity check of transactions against known accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lit, when
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_with_label, union_all
from tallyhouse.schema import DATE
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import PendingCommit, TableStore
from tallyhouse.streaming.batches import StreamJob, filter_by_batch_keys

ACCOUNT_MATCHES = "account_matches"
KNOWN_ACCOUNTS = "known_accounts"

_WAITING, _DECIDED = "waiting", "decided"
_LATEST_ACCOUNT_DROP = "latest_account_drop"
_TRANSACTION_COLUMNS = ["transaction_id", "account_id", "drop_date"]
_MATCHES_SCHEMA = "transaction_id string, account_id string, drop_date date, match_state string, waited_days int"


def build_account_matching_job(
    transactions: DataFrame,
    accounts: DataFrame,
    stored_accounts: DataFrame,
    store: TableStore,
    max_wait_days: int = 2,
) -> StreamJob:
    """Build a job that matches staged transactions to accounts, allowing for late-arriving accounts.

    ``match_state`` is ``no_account`` for a null account id, ``known`` if the account was stored or
    staged by the transaction's drop date, ``waited`` if it arrived within ``max_wait_days``, and
    ``orphan`` otherwise. Accounts must arrive in drop order, but either stream may run ahead: a
    transaction only becomes an orphan once the account stream has advanced past its deadline.

    A stream-stream join would duplicate a transaction for every version of its account and send
    the hottest account to a single task. Instead, only unresolved transactions are buffered, in the
    ``waiting`` partition of ``account_matches``, and each final result is written once.
    ``known_accounts`` is kept sorted, and each batch reads only the ids it needs.
    """
    combined_df = union_with_label(
        "kind",
        {
            "transaction": transactions.select(*_TRANSACTION_COLUMNS),
            "account": accounts.select("account_id", "drop_date"),
        },
    )

    def process_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        _update_known_accounts(commit, batch_df.filter(col("kind") == "account"))
        new_transactions = batch_df.filter(col("kind") == "transaction")
        pending_df = union_all(
            [commit.read(ACCOUNT_MATCHES, [_WAITING]), new_transactions]
        )
        pending_df = pending_df.select(*_TRANSACTION_COLUMNS)
        wait_days = datediff("first_seen", "drop_date")
        account_watermark = lit(commit.marks.get(_LATEST_ACCOUNT_DROP)).cast(DATE)
        match_state = (
            when(col("account_id").isNull(), "no_account")
            .when(wait_days <= 0, "known")
            .when(wait_days <= max_wait_days, "waited")
            .when(datediff(account_watermark, "drop_date") > max_wait_days, "orphan")
        )
        with cached(
            filter_by_batch_keys(commit.read(KNOWN_ACCOUNTS), pending_df, "account_id")
        ) as first_seen_df:
            # Materialize the cache so the join strategy is chosen from the actual size.
            first_seen_df.count()
            matches = skew_join(pending_df, first_seen_df, ["account_id"]).select(
                *_TRANSACTION_COLUMNS,
                match_state.alias("match_state"),
                when(wait_days <= max_wait_days, greatest(wait_days, lit(0))).alias(
                    "waited_days"
                ),
            )
            commit.append(ACCOUNT_MATCHES, matches, replacing=[_WAITING])

    with store.change() as commit:
        partition_expr = f"IF(match_state IS NULL, '{_WAITING}', '{_DECIDED}')"
        commit.create(
            ACCOUNT_MATCHES, StructType.fromDDL(_MATCHES_SCHEMA), partition_expr
        )
        if KNOWN_ACCOUNTS not in commit.tables:
            min_date = expr("DATE '0001-01-01'").alias("first_seen")
            known_accounts = stored_accounts.select("account_id", min_date).distinct()
            commit.replace(KNOWN_ACCOUNTS, _sort_by_account_id(known_accounts))
    return StreamJob(
        ACCOUNT_MATCHES,
        combined_df,
        store,
        process_batch,
        arrange={KNOWN_ACCOUNTS: _sort_by_account_id},
    )


def _sort_by_account_id(accounts: DataFrame) -> DataFrame:
    return accounts.orderBy("account_id")


def _update_known_accounts(commit: PendingCommit, staged_df: DataFrame) -> None:
    """Record the first drop date of each new account id and advance the account watermark."""
    if latest_drop_date := staged_df.agg(F.max("drop_date")).first()[0]:
        first_seen_df = (
            staged_df.groupBy("account_id")
            .agg(F.min("drop_date").alias("first_seen"))
            .dropna()
        )
        known_accounts = filter_by_batch_keys(
            commit.read(KNOWN_ACCOUNTS), staged_df, "account_id"
        )
        new_accounts = first_seen_df.join(known_accounts, "account_id", "left_anti")
        commit.append(KNOWN_ACCOUNTS, new_accounts.sortWithinPartitions("account_id"))
        commit.marks[_LATEST_ACCOUNT_DROP] = latest_drop_date.isoformat()


def finalize_matching(store: TableStore) -> None:
    """Mark all waiting transactions as orphans. Call only after both streams have permanently ended."""
    with store.change() as commit:
        orphans = commit.read(ACCOUNT_MATCHES, [_WAITING]).fillna(
            {"match_state": "orphan"}
        )
        commit.append(ACCOUNT_MATCHES, orphans, replacing=[_WAITING])


def read_finalized_matches(store: TableStore) -> DataFrame:
    """Read the transactions whose match state is final."""
    return store.snapshot().read(ACCOUNT_MATCHES, [_DECIDED])
