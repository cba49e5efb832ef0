"""Evaluate model scores on held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.models.anomalies import account_anomaly_scores
from tallyhouse.models.churn import churn_scores
from tallyhouse.models.clusters import customer_clusters
from tallyhouse.models.forecast import daily_volume_forecast
from tallyhouse.models.fraud import FraudModel
from tallyhouse.operators import conform
from tallyhouse.queries import fraud
from tallyhouse.schema import ACCOUNTS, TRANSACTIONS
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.streaming import alerts
from tallyhouse.streaming.batches import read_parquet_stream
from tests.support import (
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    transactions,
    make_txn,
)

APRIL, JUNE = date(2024, 4, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return ParquetFolder(spark, sample_dir)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels, dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_fraud_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    scores, labels = zip(
        *collect_sorted_rows(
            fraud.fraud_scores(spark, sample_dir), "fraud_score", "is_fraud"
        )
    )
    labels = [bool(label) for label in labels]
    holdout_count_sql = (
        "SELECT count(*) FROM fact_transactions WHERE transaction_date >= '2024-04-01'"
    )
    assert (len(scores),) == connect_duckdb(sample_dir).execute(
        holdout_count_sql
    ).fetchone()
    assert area_under_roc(scores, labels) >= 0.7
    assert 0.5 <= np.mean(scores) / np.mean(labels) <= 2


def test_streaming_scores_match_batch_scores_and_ignore_labels(
    spark, awkward_dir, store, tmp_path
):
    tables = ParquetFolder(spark, awkward_dir)
    model_path = str(tmp_path / "model")
    model = FraudModel.train(tables.transactions)
    model.save(model_path)
    staged_df = tables.staged(TRANSACTIONS)
    staged_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), staged_df.schema, maxFilesPerTrigger="1"
    )
    alerts.build_fraud_scoring_job(stream, model_path, store).catch_up()

    typed_df = conform.cast_to_schema(
        conform.get_loadable_rows(staged_df, TRANSACTIONS), TRANSACTIONS
    )
    flipped_label_scores_df = model.score(
        typed_df.withColumn("is_fraud", ~col("is_fraud"))
    )
    streaming_scores = collect_sorted_rows(
        store.read(alerts.FRAUD_SCORES), "transaction_id", "fraud_score"
    )
    assert streaming_scores == collect_sorted_rows(
        flipped_label_scores_df, "transaction_id", "fraud_score"
    )
    assert all(0 < score < 1 for _, score in streaming_scores)


@pytest.mark.parametrize("history", [[], [make_txn(txn_id) for txn_id in range(50)]])
def test_fraud_model_trains_without_positive_labels(spark, history):
    model = FraudModel.train(transactions(spark, history))
    (score,) = (
        model.score(transactions(spark, [("blank",)])).select("fraud_score").first()
    )
    assert 0 < score <= 0.5


def test_churn_scores_meet_auc_threshold_without_data_leakage(sample):
    result_df = churn_scores(sample.accounts, sample.transactions, APRIL)
    _, scores, churned = zip(
        *collect_sorted_rows(result_df, "customer_id", "churn_score", "churned")
    )
    assert area_under_roc(scores, churned) >= 0.7

    history_df = sample.transactions.where(
        "transaction_date < TIMESTAMP_NTZ '2024-04-01'"
    )
    ownership_df = sample.accounts.select("account_id", "customer_id")
    history_only_scores = collect_sorted_rows(
        churn_scores(ownership_df, history_df, APRIL), "customer_id", "churn_score"
    )
    assert [score for _, score in history_only_scores] == pytest.approx(
        scores, abs=1e-6
    )


def test_churn_windows_cover_full_quarters(spark):
    accounts_df = create_df(
        spark, ACCOUNTS.schema, [("a", "stays"), ("b", "leaves"), ("c", None)]
    )
    timestamps = {
        "a": ["2024-01-01", "2024-01-01", "2024-06-30T23:59:59"],
        "b": ["2023-12-31T23:59:59", "2024-03-31T23:59:59", "2024-07-01", None],
        "c": ["2024-02-01"],
    }
    txns_df = transactions(
        spark,
        [
            make_txn(1, account_id, at=ts)
            for account_id in timestamps
            for ts in timestamps[account_id]
        ],
    )
    result_df = churn_scores(accounts_df, txns_df, APRIL).where(
        "churn_score BETWEEN 0 AND 1"
    )
    assert collect_sorted_rows(result_df.drop("churn_score")) == [
        ("leaves", 1, True),
        ("stays", 2, False),
    ]


def test_churn_model_trains_on_full_history(spark):
    def get_churn_score(months):
        accounts_df = create_df(
            spark, ACCOUNTS.schema, [(str(key), str(key)) for key in range(41)]
        )
        historical_txns = [
            make_txn(1, str(key), at=f"2019-{month:02}-15")
            for key in range(40)
            for month in months
        ]
        txns_df = transactions(
            spark, [*historical_txns, make_txn(1, "40", at="2024-03-15")]
        )
        return churn_scores(accounts_df, txns_df, APRIL).first().churn_score

    assert get_churn_score(months=[3]) > 0.5 > get_churn_score(months=range(1, 13))


def test_clusters_are_compact_and_stable(sample):
    rows = np.array(
        collect_sorted_rows(customer_clusters(sample.accounts, sample.transactions))
    )
    points, cluster_ids = np.log1p(np.maximum(rows[:, 1:4].astype(float), 0)), rows[
        :, 4
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("balances", [[], [5, 5], [-1, 0, 7], [0] * 200 + [1, 2, 3]])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(spark, balances):
    rows = [(str(key), str(key), None, balance) for key, balance in enumerate(balances)]
    result_df = customer_clusters(
        create_df(spark, ACCOUNTS.schema, rows), transactions(spark, [])
    )
    assignments = {
        (max(row.total_balance, 0), row.cluster_id) for row in result_df.collect()
    }
    distinct_count = len({max(balance, 0) for balance in balances})
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(distinct_count)
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(sample):
    rows = collect_sorted_rows(daily_volume_forecast(sample.transactions, JUNE))
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert len(rows) == 150
    assert np.abs(forecast - actual).mean() < np.abs(baseline - actual).mean()

    history_df = sample.transactions.where(
        "transaction_date < TIMESTAMP_NTZ '2024-06-01'"
    )
    assert [
        row[4] for row in collect_sorted_rows(daily_volume_forecast(history_df, JUNE))
    ] == pytest.approx(forecast)


def test_forecast_reproduces_weekly_seasonality_and_is_zero_without_history(spark):
    days = [JUNE + timedelta(offset) for offset in range(-70, 30)]
    txns = [make_txn(1, amount=10 + day.weekday(), at=day.isoformat()) for day in days]
    for txn_type, day, actual, baseline, forecast in collect_sorted_rows(
        daily_volume_forecast(transactions(spark, txns), JUNE)
    ):
        assert (
            actual == baseline == (10 + day.weekday() if txn_type == "Payment" else 0)
        )
        assert forecast == pytest.approx(float(actual))


def test_forecast_trains_on_full_history(spark):
    days = [JUNE - timedelta(days_ago) for days_ago in range(400, 765)]
    txns_df = transactions(
        spark, [make_txn(1, amount=100, at=day.isoformat()) for day in days]
    )
    result_df = daily_volume_forecast(txns_df, JUNE).where(
        "transaction_type = 'Payment'"
    )
    assert (
        collect_sorted_rows(result_df, "forecast_volume")
        == [(pytest.approx(100),)] * 30
    )


def test_forecast_adapts_to_level_shift(spark):
    amount_by_day = {
        JUNE - timedelta(days_ago): 150 if days_ago <= 35 else 100
        for days_ago in range(1, 200)
    }
    txns = [
        make_txn(1, amount=amount, at=day.isoformat())
        for day, amount in amount_by_day.items()
    ]
    result_df = daily_volume_forecast(transactions(spark, txns), JUNE)
    forecasts = collect_sorted_rows(
        result_df.where("transaction_type = 'Payment'"), "forecast_volume"
    )
    assert forecasts == [(pytest.approx(150, rel=0.02),)] * 30


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    def make_daily_txns(account_id, hour=12, amount=20):
        timestamps = [f"2024-01-{day:02}T{hour:02}:00" for day in range(1, 11)]
        return [
            make_txn(1, account_id, amount, ts, merchant="Shop") for ts in timestamps
        ]

    txns = [
        row
        for key in range(60)
        for row in make_daily_txns(str(key), amount=15 + key % 10)
    ]
    txns += (
        make_daily_txns("owl", hour=3)
        + make_daily_txns("whale", amount=50_000)
        + [make_txn(1, None)]
    )
    accounts_df = create_df(spark, ACCOUNTS.schema, [])
    result_df = account_anomaly_scores(
        accounts_df, transactions(spark, txns).drop("is_fraud")
    )
    ranked_rows = collect_sorted_rows(
        result_df, "anomaly_rank", "account_id", "main_reason"
    )
    assert len(ranked_rows) == 62
    assert ranked_rows[0][:2] == (1, "whale") and ranked_rows[0][2].endswith("amount")
    assert ranked_rows[1] == (2, "owl", "night_share")


def test_anomaly_ranks_match_score_order_on_edge_case_data(
    spark, awkward_dir, cluster_plans
):
    result_df = fraud.account_anomaly_scores(spark, awkward_dir)
    ranked_rows = collect_sorted_rows(result_df, "anomaly_score", "anomaly_rank")
    assert all(math.isfinite(score) for score, _ in ranked_rows)
    assert all(
        rank == 1 + sum(other_score > score for other_score, _ in ranked_rows)
        for score, rank in ranked_rows
    )
