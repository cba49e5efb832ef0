"""Streaming jobs for per-transaction alerts and fraud scoring on staged data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.conversion import cast_columns
from tallyhouse.models.fraud import FraudModel
from tallyhouse.operators import conform
from tallyhouse.operators.accounts import join_account_owners
from tallyhouse.operators.skew import skew_join
from tallyhouse.schema import TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.streaming.batches import StreamJob

BLOCKED_ACCOUNT_ALERTS = "blocked_account_alerts"
FRAUD_SCORES = "fraud_scores"


def build_blocked_account_alerts_job(
    staged_df: DataFrame, customers: DataFrame, accounts: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that alerts on staged transactions against closed or frozen accounts.

    Alerts are appended to ``blocked_account_alerts``. A malformed amount or timestamp becomes null
    and does not suppress the alert. Dimension tables are read once, when the job is created.
    """
    blocked_df = materialize(
        join_account_owners(customers, accounts, "email")
        .filter(col("status").isin("Closed", "Frozen"))
        .select("account_id", "status", "customer_id", "email"),
        "blocked-accounts",
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        return skew_join(batch_df, blocked_df, ["account_id"], "inner").select(
            "transaction_id",
            "account_id",
            "drop_date",
            *cast_columns(TRANSACTIONS, "amount", "transaction_date"),
            "status",
            "customer_id",
            "email",
        )

    return _build_append_job(BLOCKED_ACCOUNT_ALERTS, staged_df, store, build_alerts)


def build_fraud_scoring_job(
    staged_df: DataFrame, model_location: str, store: TableStore
) -> StreamJob:
    """Build a job that scores loadable transactions with a saved model into ``fraud_scores``."""
    model = FraudModel.load(store.spark, model_location)
    transactions = conform.cast_to_schema(
        conform.get_loadable_rows(staged_df, TRANSACTIONS), TRANSACTIONS
    )
    columns = ["transaction_id", "drop_date", "amount", "is_fraud", "fraud_score"]
    return _build_append_job(
        FRAUD_SCORES,
        transactions,
        store,
        lambda batch_df: model.score(batch_df).select(*columns),
    )


def _build_append_job(
    table: str,
    stream: DataFrame,
    store: TableStore,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    with store.change() as pending:
        pending.create(
            table, transform(create_literal_df(store.spark, [], stream.schema)).schema
        )
    return StreamJob(
        table,
        stream,
        store,
        lambda pending, batch_df: pending.append(table, transform(batch_df)),
    )
