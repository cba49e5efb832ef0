"""Fraud probability model based on a transaction's merchant, type, hour and amount."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, pmod, unix_date, when

from tallyhouse.functions.measures import flagged_count, zero_if_null
from tallyhouse.functions.times import day_of
from tallyhouse.models.logistic import LogisticModel
from tallyhouse.operators.skew import skew_join
from tallyhouse.schema import TRANSACTION_TYPES
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

_FOLDS = 5
# Smooth each merchant's fraud rate with this many pseudo-observations at the overall rate.
_PRIOR_TRANSACTIONS = 50
# Low-cardinality feature buckets: known transaction type, three-hour time band, log2 of the
# amount, and whether a merchant is present.
_BUCKET_EXPRESSIONS = {
    "_kind": f"IF(transaction_type IN {TRANSACTION_TYPES}, transaction_type, NULL)",
    "_hours": "hour(transaction_date) DIV 3",
    "_size": "least(floor(log2(greatest(amount, 1))), 16)",
    "_has_merchant": "merchant_name IS NOT NULL",
}
_FEATURES = (
    "greatest(merchant_risk, 0)",
    "least(merchant_risk, 0)",
    "_has_merchant",
    *[f"_kind = '{txn_type}'" for txn_type in TRANSACTION_TYPES],
    *[f"_hours = {bucket}" for bucket in range(8)],
    # Use piecewise linear terms for the amount, since both tiny and large amounts are suspicious.
    *[f"greatest(_size - {knot}, 0) / 2" for knot in (0, 2, 4, 7, 10)],
)


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model and its merchant risk lookup table.

    The table has a row for every merchant seen in training, so it is joined rather than collected.
    """

    regression: LogisticModel
    merchant_risks: DataFrame

    @classmethod
    def train(cls, transactions: DataFrame) -> FraudModel:
        """Train on typed transactions, treating a null fraud flag as not fraud.

        One pass aggregates them to counts per merchant and feature bucket. The regression is fit on
        those counts, so its cost per iteration is independent of the number of transactions.
        Merchant risk is target-encoded out of fold, with folds assigned by day, so that a row's own
        label cannot leak into its features.
        """
        fold = pmod(unix_date(day_of("transaction_date")), lit(_FOLDS)).alias("fold")
        bucket_counts = materialize(
            _with_buckets(transactions)
            .groupBy("merchant_name", fold, *_BUCKET_EXPRESSIONS)
            .agg(count("*").alias("rows"), flagged_count().alias("flagged")),
            "fraud-cells",
        )
        fraud_count, txn_count = bucket_counts.agg(
            zero_if_null(F.sum("flagged")), zero_if_null(F.sum("rows"))
        ).first()
        base_rate = (fraud_count + 0.5) / (txn_count + 1)

        merchant_window = Window.partitionBy("merchant_name")
        fold_window = Window.partitionBy("merchant_name", "fold")
        out_of_fold_counts = [
            F.sum(name).over(merchant_window) - F.sum(name).over(fold_window)
            for name in ("flagged", "rows")
        ]
        training_data = (
            bucket_counts.withColumn(
                "merchant_risk",
                F.round(_merchant_risk(*out_of_fold_counts, base_rate), 1),
            )
            .groupBy("merchant_risk", *_BUCKET_EXPRESSIONS)
            .agg(F.sum("rows").alias("rows"), F.sum("flagged").alias("flagged"))
        )
        merchant_risks = (
            bucket_counts.filter(col("merchant_name").isNotNull())
            .groupBy("merchant_name")
            .agg(
                _merchant_risk(F.sum("flagged"), F.sum("rows"), base_rate).alias(
                    "merchant_risk"
                )
            )
        )
        return cls(
            LogisticModel.fit(training_data, _FEATURES, col("flagged"), col("rows")),
            merchant_risks,
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a non-null ``fraud_score`` that is independent of fraud flags and other input rows."""
        enriched = _with_buckets(
            skew_join(transactions, self.merchant_risks, ["merchant_name"])
        )
        score = self.regression.probability().alias("fraud_score")
        return enriched.select(*transactions.columns, score)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain one."""
        spark = self.merchant_risks.sparkSession
        self.merchant_risks.write.parquet(f"{path}/merchant_risks")
        files.create_text_file(
            spark, f"{path}/regression.json", json.dumps(asdict(self.regression))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a saved model from ``path``."""
        return cls(
            LogisticModel(
                **json.loads(files.read_text(spark, f"{path}/regression.json"))
            ),
            spark.read.parquet(f"{path}/merchant_risks"),
        )


def _merchant_risk(fraud_count: Column, txn_count: Column, base_rate: float) -> Column:
    """Return the merchant's smoothed log-odds of fraud minus the overall log-odds."""
    smoothed_rate = (fraud_count + _PRIOR_TRANSACTIONS * base_rate) / (
        txn_count + _PRIOR_TRANSACTIONS
    )
    log_odds_ratio = log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    return when(col("merchant_name").isNotNull(), log_odds_ratio)


def _with_buckets(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {name: F.expr(expr) for name, expr in _BUCKET_EXPRESSIONS.items()}
    )
