"""Single-pass approximate transaction aggregates that use bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.times import day_of, trailing_days_window
from tallyhouse.operators.activity import filter_with_account_and_time

_MERGE_GROUPS = 512


def approx_active_accounts(transactions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct accounts per day and over a trailing 30-day window.

    Builds one HyperLogLog sketch per day with ``2 ** precision`` registers, giving a standard error
    of 0.8% by default. The trailing estimate merges daily sketches to avoid rescanning the rows.
    """
    trailing_sketch = hll_union_agg("accounts").over(
        trailing_days_window("txn_day", 29)
    )
    return (
        filter_with_account_and_time(transactions)
        .groupBy(day_of("transaction_date").alias("txn_day"))
        .agg(
            count("*").alias("txn_count"),
            # Hash the ids first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("account_id"), precision).alias("accounts"),
        )
        .select(
            "txn_day",
            "txn_count",
            hll_sketch_estimate("accounts").alias("accounts_day"),
            hll_sketch_estimate(trailing_sketch).alias("accounts_30d"),
        )
    )


def approx_amount_quantiles(
    transactions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate amount quantiles per transaction type and fraud flag, for setting alert thresholds.

    Each quantile is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.filter(col("amount").isNotNull())
        .groupBy("transaction_type", col("is_fraud").eqNullSafe(True).alias("is_fraud"))
        .agg(
            count("*").alias("txn_count"),
            F.min("amount").alias("min_amount"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("amount").alias("max_amount"),
        )
    )


def approx_heavy_hitters(
    transactions: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find accounts and merchants that appear in at least a ``support`` fraction of transactions.

    There are no false negatives, no value with a frequency below ``support - error`` is returned,
    and counts are accurate to within ``error`` times the row count. A frequent-items sketch that
    tracks m values has a maximum error of 2.7 / m times the row count; m is chosen to keep this
    below half the allowed error. Sketches are merged in two stages so that no single task receives
    one from every input split.
    """
    max_items_tracked = math.ceil(6 / error)
    top_k = lit(math.ceil(1 / (support - error)) + 1)
    key_cols = {"account": "account_id", "merchant": "merchant_name"}
    partial_sketches = (
        transactions.select(*key_cols.values())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            *[
                expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                    key_type
                )
                for key_type, column in key_cols.items()
            ],
        )
    )
    return (
        partial_sketches.unpivot("rows", list(key_cols), "key_type", "sketch")
        .groupBy("key_type")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select(
            "key_type",
            "rows",
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
        )
        .filter(
            col("item").isNotNull()
            & (col("count") >= col("rows") * (support - error / 2))
        )
        .select(
            "key_type",
            col("item").alias("key_value"),
            col("count").alias("estimated_count"),
        )
    )
