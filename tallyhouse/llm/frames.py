"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

# Clean up shuffle files after each step, and cap Arrow batches sent to Python at a few megabytes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
MAX_LOOKUP_ROWS = "spark.tallyhouse.llm.maxLookupRows"


def sanitize_text(column: str = "text") -> Column:
    """Fill nulls with empty strings and replace invalid UTF-8, keeping the column name."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_join_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(doc_id(), xxhash64(sanitize_text()).alias("text_hash")).alias(
        "identity"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and read it back."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in _STEP_SETTINGS.items():
            if (previous := conf.get(key)) != value:
                stack.callback(conf.set, key, previous)
                conf.set(key, value)
        return materialize(df, label)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a materialized lookup table of a few numeric columns for a join with documents.

    The table is broadcast if its row count is within ``spark.tallyhouse.llm.maxLookupRows``, to
    avoid shuffling the text; the default of a million rows takes under 100 MB. If the table is
    larger, or the session has disabled broadcasts, it falls back to a shuffle join.
    """
    spark = df.sparkSession
    can_broadcast = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() >= 0
    )
    if can_broadcast and df.count() <= int(spark.conf.get(MAX_LOOKUP_ROWS, "1000000")):
        return broadcast(df)
    return df


def with_preceding_total(
    df: DataFrame, group_col: str, hash_col: str, value: Column
) -> DataFrame:
    """Add ``total_before``, the exclusive running sum of ``value`` per group in ``hash_col`` order.

    ``hash_col`` is a 64-bit hash, so its leading bits split even the largest group into balanced
    buckets. Each bucket is sorted independently and offset by the totals of the preceding buckets.
    Ties are ordered arbitrarily. ``group_col`` must not be null, and ``df`` is scanned twice.
    """
    bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumns(
        {"_piece": shiftright(hash_col, 64 - bits), "_value": value}
    )

    def sum_preceding(column: str, keys: list[str], order: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    bucket_offsets = (
        bucketed.groupBy(group_col, "_piece")
        .agg(F.sum("_value").alias("_total"))
        .select(
            group_col,
            "_piece",
            sum_preceding("_total", [group_col], "_piece").alias("_carried"),
        )
    )
    total = col("_carried") + sum_preceding("_value", [group_col, "_piece"], hash_col)
    return bucketed.join(bucket_offsets, [group_col, "_piece"]).select(
        *df.columns, total.alias("total_before")
    )
