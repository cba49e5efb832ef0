"""Skew-tolerant running totals, trailing totals and lag values within groups.

A window function sorts each group in a single task. Here each hot key is first split into range
buckets at sampled boundaries. The window runs within each bucket, and a small lookup table supplies
the prefix totals of earlier buckets. Results are exact for any choice of boundaries, and unskewed
groups need only the same single shuffle as a plain window.

Group keys and ordering values must not be null; wrap a nullable key in a struct.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.skew import HotKeys, find_hot_keys, skew_join
from tallyhouse.sources.scratch import materialize

# Limit on hot keys times boundaries. Each boundary adds two buckets, so there are at most about a
# million prefix totals.
_MAX_KEY_BOUNDARIES = 500_000


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate over preceding rows that can be computed per range bucket.

    ``whole_piece`` aggregates ``value`` over a bucket and also merges those partial aggregates.
    ``result`` takes the ordered window of a row's bucket and the aggregate of all earlier buckets.
    """

    value: Column
    whole_piece: Callable[[Column | str], Column]
    result: Callable[[WindowSpec, Column], Column]


def _preceding_range_frame(window: WindowSpec, distance: int = 0) -> WindowSpec:
    """Return a frame of rows whose ordering value is more than ``distance`` below the current one."""
    return window.rangeBetween(Window.unboundedPreceding, -distance - 1)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_sum(value: Column) -> _RunningAggregate:
    def evaluate(window: WindowSpec, prefix_sum: Column) -> Column:
        return zero_if_null(
            F.sum(value).over(_preceding_range_frame(window))
        ) + zero_if_null(prefix_sum)

    return _RunningAggregate(value, F.sum, evaluate)


def _trailing_sum(value: Column, lookback: int, is_hot: Column) -> _RunningAggregate:
    def evaluate(window: WindowSpec, prefix_sum: Column) -> Column:
        expired_sum = when(
            ~is_hot, F.sum(value).over(_preceding_range_frame(window, lookback))
        )
        return _running_sum(value).result(window, prefix_sum) - zero_if_null(
            expired_sum
        )

    return _RunningAggregate(value, F.sum, evaluate)


def _running_max(
    value: Column, frame: Callable[[WindowSpec], WindowSpec] = _preceding_range_frame
) -> _RunningAggregate:
    def evaluate(window: WindowSpec, prefix_max: Column) -> Column:
        return greatest(F.max(value).over(frame(window)), prefix_max)

    return _RunningAggregate(value, F.max, evaluate)


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``group_size`` and ``rows_below``, the count of group rows with a lower ``order_col``.

    Ties are not counted. ``order_col`` must be an integer column.
    """
    hot_keys = hot_keys or find_hot_keys(df, keys, order_col)
    return _add_running_aggregates(
        df, order_col, {"rows_below": _running_sum(lit(1))}, hot_keys
    )


def add_previous_position(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``order_col`` value as ``output_col``; null for a group's first row.

    ``order_col`` must hold numbers, strings or structs of those, and be unique within a group.
    """
    aggregates = {output_col: _running_max(col(order_col), _preceding_rows_frame)}
    return _add_running_aggregates(
        df, order_col, aggregates, find_hot_keys(df, keys, order_col)
    ).drop("group_size")


def add_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sums: Mapping[str, tuple[Column, int]],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows in the same group that have a strictly lower ``order_col``.

    ``order_col`` must be an integer column. Each sum is specified as a value and a positive,
    inclusive lookback; it is 0 if there are no values. Maxima have an unbounded lookback.

    A sliding frame would be re-aggregated for every row. A trailing sum is instead computed as the
    difference of two running sums, which takes linear time regardless of frame size. For a hot key
    the second running sum may fall in another bucket, so each value is instead cancelled by a
    retraction row offset by the lookback.
    """
    lookbacks = sorted({lookback for _, lookback in sums.values()})
    hot_keys = find_hot_keys(df, keys, order_col)
    hot_keys = replace(
        hot_keys,
        cuts=[
            boundary + shift for boundary in hot_keys.cuts for shift in (0, *lookbacks)
        ],
    )

    delay = col("_delay")
    is_original = delay == 0
    delays = when(hot_keys.matches(), lit([0, *lookbacks])).otherwise(lit([0]))
    payload_columns = [name for name in df.columns if name not in (*keys, order_col)]
    events = (
        df.withColumn("_delay", explode(delays))
        .select(
            *keys,
            delay,
            (col(order_col) + delay).alias(order_col),
            *[when(is_original, col(name)).alias(name) for name in payload_columns],
            *[
                when(is_original, value).when(delay == lookback, -value).alias(name)
                for name, (value, lookback) in sums.items()
            ],
        )
        .filter(greatest(is_original, *[isnotnull(name) for name in sums]))
    )
    aggregates = {
        name: _trailing_sum(col(name), lookback, hot_keys.matches())
        for name, (_, lookback) in sums.items()
    }
    aggregates |= {
        name: _running_max(when(is_original, value))
        for name, value in (maxima or {}).items()
    }
    return (
        _add_running_aggregates(events, order_col, aggregates, hot_keys)
        .filter(is_original)
        .drop("_delay", "group_size")
    )


def _add_running_aggregates(
    df: DataFrame,
    order_col: str,
    aggregates: Mapping[str, _RunningAggregate],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a column for each running aggregate, plus ``group_size``."""
    if hot_keys.hashes:
        bucket_keys = [*hot_keys.keys, "_piece"]
        bucketed_df = df.withColumn("_piece", _range_bucket_id(df, order_col, hot_keys))
        # Rows on a boundary are tied and fall outside each other's frames, so salting them is safe.
        salt = when(col("_piece") % 2 == 1, hot_keys.scatter(df)).otherwise(0)
        prefix_totals = _compute_bucket_prefix_totals(
            bucketed_df.filter(hot_keys.matches()), hot_keys.keys, aggregates
        )
        source_df = skew_join(
            bucketed_df, materialize(prefix_totals, "carried"), bucket_keys
        ).withColumn("_salt", salt)
        window = Window.partitionBy(*bucket_keys, "_salt")
        prefix_columns = {
            name: col(f"_carried_{name}") for name in (*aggregates, "group_size")
        }
    else:
        source_df, window = df, Window.partitionBy(*hot_keys.keys)
        prefix_columns = dict.fromkeys((*aggregates, "group_size"), lit(None))

    results = {
        name: aggregate.result(window.orderBy(order_col), prefix_columns[name])
        for name, aggregate in aggregates.items()
    }
    results["group_size"] = coalesce(
        prefix_columns["group_size"], count("*").over(window)
    )
    return source_df.select(
        *[name for name in df.columns if name not in results],
        *[value.alias(name) for name, value in results.items()],
    )


def _range_bucket_id(df: DataFrame, order_col: str, hot_keys: HotKeys) -> Column:
    """Return the ordered bucket id for hot-key rows: even between boundaries, odd on a boundary."""
    boundaries = sorted(
        set(hot_keys.cuts[: _MAX_KEY_BOUNDARIES // len(hot_keys.hashes)])
    )
    boundaries_json = json.dumps(
        [
            boundary.asDict() if isinstance(boundary, Row) else boundary
            for boundary in boundaries
        ]
    )
    boundary_array = from_json(
        lit(boundaries_json), ArrayType(df.schema[order_col].dataType)
    )
    value = col(order_col)

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    def to_bucket_id(index: Column) -> Column:
        return 2 * index + get(boundary_array, index).eqNullSafe(value).cast("int")

    # Binary search for the number of boundaries below the value.
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return when(
        hot_keys.matches(), F.aggregate(strides, lit(0), advance, to_bucket_id)
    ).otherwise(0)


def _compute_bucket_prefix_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """For each bucket of a hot key, compute the group size and the totals of all earlier buckets."""
    group_window = Window.partitionBy(*keys)
    prefix_window = _preceding_rows_frame(group_window.orderBy("_piece"))
    bucket_totals = bucketed_df.groupBy(*keys, "_piece").agg(
        count("*").alias("_rows"),
        *[
            aggregate.whole_piece(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )
    return bucket_totals.select(
        *keys,
        "_piece",
        F.sum("_rows").over(group_window).alias("_carried_group_size"),
        *[
            aggregate.whole_piece(name).over(prefix_window).alias(f"_carried_{name}")
            for name, aggregate in aggregates.items()
        ],
    )
