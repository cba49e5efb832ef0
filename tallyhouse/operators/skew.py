"""Skew-aware joins using hot key detection and salting.

Most reports avoid skew by aggregating before they join. Jobs that need row-level output use
``skew_join``. Adaptive query execution (AQE) is not sufficient: it does not optimize a skewed join
when the other side is an aggregate on the join key, which is the usual case here.

Hot key detection is skipped for inputs no larger than the session setting
``spark.tallyhouse.skew.minInputBytes`` (64 KiB by default). This setting never affects results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyhouse.functions.sql_text import quoted_name
from tallyhouse.sources.scratch import cached

MIN_INPUT_BYTES = "spark.tallyhouse.skew.minInputBytes"

# Any key outside the top 1,000 accounts for under 0.1% of the rows and is shuffled normally.
_MAX_HOT_KEYS = 1000
_MAX_BOUNDARIES = 20_000
# A few hundred sampled rows per shuffle partition are enough to detect keys that would fill one.
_SAMPLE_BYTES_PER_PARTITION = 16 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLED_ROWS = 10
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` that are frequent enough to overload a task, identified by hash.

    ``ways`` is the number of salt buckets per hot key. ``cuts`` are ordering values sampled from
    hot key rows, used as range boundaries to split ordered groups. ``varied`` is a salt column
    that distributed every hot key well in the sample.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    ways: int = 1
    cuts: Sequence = ()
    varied: str | None = None

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.hashes))

    def scatter(self, df: DataFrame) -> Column:
        """Return a salt bucket for each row that is deterministic across task retries.

        The salt depends on a single column, so all others can still be pruned. Unless that column
        is known to be well distributed, the input partition id is hashed too. This also spreads
        duplicate rows, but prevents predicate pushdown of downstream filters.
        """
        if self.varied in df.columns:
            return pmod(F.hash(quoted_name(self.varied)), lit(self.ways))
        salt_cols = map(quoted_name, _select_salt_column(df, self.keys))
        return pmod(F.hash(spark_partition_id(), *salt_cols), lit(self.ways))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform ``left.join(right, join_keys, how)``, mitigating key skew in ``left``.

    ``right`` is broadcast if it is within the session's broadcast threshold. Otherwise, left rows
    with a hot key are salted and the matching right rows are replicated to every salt bucket. All
    other rows are shuffled once, as in a regular join.

    Hot keys are sampled from ``left`` unless ``hot`` is provided. If ``left`` is expensive to
    compute, pass the stored table its keys come from as ``skewed_like`` to sample that instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows of the right side")
    if is_broadcastable(right):
        return left.join(broadcast(right), list(join_keys), how)
    hot = hot or find_hot_keys(left if skewed_like is None else skewed_like, join_keys)
    if not hot.hashes:
        return left.join(right, list(join_keys), how)
    salt = when(hot.matches(), hot.scatter(left)).otherwise(0)
    salt_values = sequence(lit(0), when(hot.matches(), hot.ways - 1).otherwise(0))
    return (
        left.withColumn(_SALT, salt)
        .join(right.withColumn(_SALT, explode(salt_values)), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> HotKeys:
    """Sample ``df`` for keys, including null, that would fill over half a shuffle partition.

    If ``order_col`` is given, range boundaries are drawn from the same sample. Sampling only
    affects partitioning; every row is still processed.
    """
    conf = df.sparkSession.conf
    size_bytes = _estimate_size_bytes(df)
    if size_bytes <= int(conf.get(MIN_INPUT_BYTES, str(64 * 1024))):
        return HotKeys(keys)
    num_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            num_partitions * _SAMPLE_BYTES_PER_PARTITION / size_bytes,
        ),
    )
    order_cols = [order_col] if order_col else []
    salt_cols = _select_salt_column(df, keys)
    bucket = pmod(
        F.hash(lit(0), *map(quoted_name, salt_cols)), lit(4 * num_partitions)
    ).alias("_share")
    key_hash = xxhash64(*keys).alias("_hash")
    sample = df.sample(fraction, seed=0).select(key_hash, bucket, *order_cols)
    with cached(sample) if order_col else nullcontext():
        counts, is_balanced = _count_hot_keys(sample, num_partitions)
        boundaries = (
            _sample_boundaries(sample, counts, min(8 * num_partitions, _MAX_BOUNDARIES))
            if order_col
            else []
        )
    balanced_salt_col = salt_cols[0] if salt_cols and is_balanced else None
    return HotKeys(
        keys, sorted(counts), 4 * num_partitions, boundaries, balanced_salt_col
    )


def _select_salt_column(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return a list containing the first atomic non-key column (usually the row id), if any."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return [name for name in atomic_cols if name not in keys][:1]


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _count_hot_keys(
    sample: DataFrame, num_partitions: int
) -> tuple[dict[int, int], bool]:
    """Return sampled row counts by hot key hash, and whether salting leaves no hot buckets."""
    top_counts = (
        sample.rollup("_hash", "_share")
        .count()
        .filter(col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .limit(2 * _MAX_HOT_KEYS + 1)
        .collect()
    )
    hot_groups = [
        (key_hash, bucket, count)
        for key_hash, bucket, count in top_counts
        if key_hash is not None and 2 * count * num_partitions > top_counts[0]["count"]
    ]
    counts = {
        key_hash: count for key_hash, bucket, count in hot_groups if bucket is None
    }
    return counts, len(counts) == len(hot_groups)


def _sample_boundaries(
    sample: DataFrame, counts: Mapping[int, int], max_boundaries: int
) -> list:
    """Sample up to ``max_boundaries`` ordering values from hot key rows, in random order."""
    if not counts:
        return []
    boundary_rows = (
        sample.filter(col("_hash").isin(list(counts)))
        .sample(min(1.0, 2 * max_boundaries / sum(counts.values())), seed=1)
        .orderBy(rand(seed=2))
        .limit(max_boundaries)
    )
    return [boundary for *_, boundary in boundary_rows.collect()]
