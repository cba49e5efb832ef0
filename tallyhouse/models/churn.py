"""Predict which active customers will stop transacting in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    lit,
    months_between,
    sequence,
    when,
)

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.models.logistic import LogisticModel
from tallyhouse.operators.customers import aggregate_monthly_customer_activity
from tallyhouse.sources.scratch import materialize

_MONTHS_PER_QUARTER = 3
_FEATURES = (
    "log1p(quarter_txn_count)",
    "log1p(last_month)",
    "log1p(month_before)",
    "idle_days / 90",
    # Interaction term: inactivity is a stronger signal for customers who usually transact often.
    "log1p(quarter_txn_count * idle_days / 90)",
)


def churn_scores(
    accounts: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Score the customers active in the three months before ``cutoff``, the first of a month.

    ``churn_score`` is the probability of no transaction in the three months starting at the cutoff.
    Training uses only account ownership and pre-cutoff transactions: customer snapshots as of the
    start of each earlier month whose following quarter had ended by the cutoff. The returned
    ``churned`` label is the outcome observed in the available data, and is for evaluation only.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")
    snapshots = materialize(
        _build_customer_snapshots(accounts, transactions, cutoff), "churn-standings"
    )
    train_df = snapshots.filter(col("lag") > 0)
    model = LogisticModel.fit(train_df, _FEATURES, col("churned"), lit(1))
    score = model.probability().alias("churn_score")
    current_df = snapshots.filter(col("lag") == 0)
    return current_df.select("customer_id", "quarter_txn_count", "churned", score)


def _build_customer_snapshots(
    accounts: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Build each active customer's features and label at the cutoff and ``lag`` months earlier."""
    as_of_date = add_months(lit(cutoff), -col("lag"))
    months_ago = months_between(as_of_date, "txn_month")
    txn_lag = months_between(lit(cutoff), "txn_month").cast("int")

    def count_txns_between(min_months: int, max_months: int) -> Column:
        return zero_if_null(
            F.sum(when(months_ago.between(min_months, max_months), col("txn_count")))
        )

    return (
        aggregate_monthly_customer_activity(accounts, transactions)
        .filter(col("customer_id").isNotNull())
        .withColumn(
            "lag",
            explode(
                sequence(
                    txn_lag - _MONTHS_PER_QUARTER, txn_lag + _MONTHS_PER_QUARTER - 1
                )
            ),
        )
        .filter((col("lag") == 0) | (col("lag") >= _MONTHS_PER_QUARTER))
        .groupBy("customer_id", "lag")
        .agg(
            count_txns_between(1, _MONTHS_PER_QUARTER).alias("quarter_txn_count"),
            count_txns_between(1, 1).alias("last_month"),
            count_txns_between(2, 2).alias("month_before"),
            F.min(when(months_ago >= 1, datediff(as_of_date, "last_day"))).alias(
                "idle_days"
            ),
            (count_txns_between(1 - _MONTHS_PER_QUARTER, 0) == 0).alias("churned"),
        )
        .filter(col("quarter_txn_count") > 0)
    )
