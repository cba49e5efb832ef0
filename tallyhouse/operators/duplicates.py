"""Deduplication of tables in which the same records were loaded more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class DeduplicationResult:
    """The input, split into kept and removed rows.

    ``kept`` has the greatest row for each key, with its number of ``copies`` and of distinct
    ``variants``; more than one variant indicates conflicting records rather than exact duplicates.
    ``removed`` has each distinct row that was dropped, with the number of ``removed_copies``.
    """

    kept: DataFrame
    removed: DataFrame


def deduplicate(df: DataFrame, key: str) -> DeduplicationResult:
    """Deduplicate a table to one row per non-null key.

    Duplicate keys are found by scanning only the key column, and only their rows are compared. All
    other rows pass through.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    variants = materialize(
        skew_join(df, duplicate_keys, [key], "left_semi").groupBy(*df.columns).count(),
        "variants",
    )
    row_struct = struct(*df.columns)
    deduplicated = variants.groupBy(key).agg(
        F.max(row_struct).alias("chosen"),
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
    )
    non_duplicates = skew_join(df, duplicate_keys, [key], "left_anti").withColumns(
        {"copies": lit(1), "variants": lit(1)}
    )
    removed_copies = col("count") - (row_struct == col("chosen")).cast("int")
    removed = (
        skew_join(variants, deduplicated, [key], "inner")
        .select(*df.columns, removed_copies.alias("removed_copies"))
        .filter(col("removed_copies") > 0)
    )
    return DeduplicationResult(
        deduplicated.select("chosen.*", "copies", "variants").unionByName(
            non_duplicates
        ),
        removed,
    )
