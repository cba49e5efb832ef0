"""Peer-group anomaly detection to flag accounts for anti-money-laundering (AML) investigation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.functions.measures import zero_if_null, sum_money
from tallyhouse.functions.times import day_of
from tallyhouse.operators.running import rank_in_group
from tallyhouse.operators.versions import deduplicate_accounts
from tallyhouse.schema import ACCOUNT_TYPES
from tallyhouse.sources.scratch import materialize

_NIGHT_ENDS_AT_HOUR = 6
# Added to the transaction count in ratio denominators, so a single outlier has little effect.
_SMOOTHING_COUNT = 10
_SCORE_SCALE = 10**6


def account_anomaly_scores(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rank every account that has transactions by anomaly score, without using fraud labels.

    Each feature is converted to a z-score within the account's type; unknown accounts and types
    share one peer group. ``anomaly_score`` is the L2 norm of the positive z-scores, and
    ``main_reason`` is the feature with the largest one. ``anomaly_rank`` starts at 1 for the most
    anomalous account, and ties share a rank.
    """
    account_type = col("account_type")
    features = _build_features()
    profiles = materialize(
        _aggregate_account_behaviour(transactions)
        .join(
            deduplicate_accounts(accounts, "customer_id", "account_type"),
            "account_id",
            "left",
        )
        .withColumn(
            "peer_group",
            when(account_type.isin(*ACCOUNT_TYPES), account_type).otherwise("Other"),
        )
        .withColumns(features),
        "account-profiles",
    )
    # Safe to broadcast: one row per known account type, plus one for all others.
    peer_stats = profiles.groupBy("peer_group").agg(
        *[avg(name).alias(f"{name}_mean") for name in features],
        *[stddev_pop(name).alias(f"{name}_spread") for name in features],
    )
    z_scores = {f"{name}_z": _z_score(name) for name in features}
    clipped_z_scores = [greatest(col(name), lit(0.0)) for name in z_scores]
    top_feature = greatest(
        *[
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in features
        ]
    )
    scored_df = (
        profiles.join(broadcast(peer_stats), "peer_group")
        .withColumns(z_scores)
        .select(
            "account_id",
            "customer_id",
            "peer_group",
            "txn_count",
            "total_amount",
            *z_scores,
            F.round(sqrt(sum(z * z for z in clipped_z_scores)), 6).alias(
                "anomaly_score"
            ),
            when(top_feature["z"] > 0, top_feature["name"]).alias("main_reason"),
        )
    )
    sort_key = F.round(-col("anomaly_score") * _SCORE_SCALE).cast("long")
    keyed_df = materialize(scored_df, "scores").withColumns(
        {"everyone": lit(0), "place": sort_key}
    )
    return rank_in_group(keyed_df, ["everyone"], "place").select(
        *scored_df.columns, (col("rows_below") + 1).alias("anomaly_rank")
    )


def _aggregate_account_behaviour(transactions: DataFrame) -> DataFrame:
    """Compute raw metrics per account from daily aggregates and distinct merchant counts."""
    valid_txns = transactions.filter(col("account_id").isNotNull())
    abs_amount = F.abs("amount")
    daily_stats = valid_txns.groupBy(
        "account_id", day_of("transaction_date").alias("day")
    ).agg(
        count("*").alias("txn_count"),
        sum_money("amount").alias("total_amount"),
        F.sum(abs_amount).alias("turnover"),
        F.max(abs_amount).alias("largest"),
        count_if(hour("transaction_date") < _NIGHT_ENDS_AT_HOUR).alias("at_night"),
    )
    merchant_counts = valid_txns.groupBy("account_id").agg(
        count_distinct("merchant_name").alias("merchants")
    )
    return (
        daily_stats.groupBy("account_id")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            sum_money("total_amount").alias("total_amount"),
            F.sum("turnover").alias("turnover"),
            F.max("largest").alias("largest"),
            F.sum("at_night").alias("at_night"),
            F.max(when(col("day").isNotNull(), col("txn_count"))).alias("busiest_day"),
        )
        .join(merchant_counts, "account_id")
    )


def _build_features() -> dict[str, Column]:
    smoothed_count = col("txn_count") + _SMOOTHING_COUNT
    return {
        "velocity": log1p("txn_count"),
        "daily_peak": log1p(zero_if_null("busiest_day")),
        "typical_amount": log1p(
            zero_if_null("turnover").cast("double") / smoothed_count
        ),
        "largest_amount": log1p(zero_if_null("largest")),
        "night_share": col("at_night") / smoothed_count,
        "merchant_variety": col("merchants") / smoothed_count,
    }


def _z_score(feature: str) -> Column:
    """Return a feature's z-score within its peer group, or 0 if the variance is near zero."""
    stddev = col(f"{feature}_spread")
    deviation = col(feature) - col(f"{feature}_mean")
    return F.round(when(stddev > 1e-9, deviation / stddev).otherwise(0.0), 6)
