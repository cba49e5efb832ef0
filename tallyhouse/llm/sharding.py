"""Size-balanced sharding that co-locates identical texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import doc_id, stored, sanitize_text, with_preceding_total

_FIRST_BITS = 12
_FURTHER_BITS = 8


class _KeyRange(NamedTuple):
    """A range of group keys that differ only in the low ``free_bits`` bits, and its total size."""

    first_key: int
    last_key: int
    size: int
    free_bits: int

    @property
    def is_one_group(self) -> bool:
        return self.first_key == self.last_key


def assign_shards(
    docs: DataFrame, num_shards: int, *, row_overhead: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``group_key``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length plus ``row_overhead``. Identical texts form a group
    that is never split. Groups are sorted by a seeded hash, ``group_key``, and range-partitioned
    to minimize the largest shard for that order. A group larger than the target shard size gets
    its own shard, and the rest are balanced without it. No shard is empty unless there are fewer
    groups than shards.

    ``slot`` is the zero-based row number within a shard, in a seeded order. Duplicate rows each get
    a slot, and rows with a missing id or text are assigned like any other.
    """
    rows = _compute_row_sizes(docs, row_overhead, seed)
    sharded_df = _with_shard_assignment(rows, _find_shard_boundaries(rows, num_shards))
    return with_preceding_total(sharded_df, "shard", "lot", lit(1)).select(
        *rows.columns, "shard", col("total_before").alias("slot")
    )


def write_shards(
    docs: DataFrame,
    location: str,
    num_shards: int,
    *,
    row_overhead: int = 16,
    seed: int = 0,
) -> None:
    """Write documents to a new location as Parquet, partitioned by ``shard``.

    Shards match those of ``assign_shards``. Multiple tasks may write to a shard; reading its files
    in filename order yields its rows in slot order. An existing ``shard`` column is replaced.
    """
    boundaries = _find_shard_boundaries(
        _compute_row_sizes(docs, row_overhead, seed), num_shards
    )
    rows = docs.drop("shard").select(
        doc_id(), _group_key(seed), struct("*").alias("row")
    )
    sorted_df = _with_shard_assignment(rows, boundaries).orderBy("shard", "lot")
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(location)


def _group_key(seed: int) -> Column:
    return xxhash64(lit(seed), sanitize_text()).alias("group_key")


def _compute_row_sizes(docs: DataFrame, row_overhead: int, seed: int) -> DataFrame:
    if row_overhead < 1:
        raise ValueError("row_overhead must be positive")
    rows = docs.select(
        doc_id(),
        (octet_length(sanitize_text()).cast("long") + row_overhead).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        _group_key(seed),
    )
    return stored(rows, "sizes")


def _with_shard_assignment(rows: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add the ``shard`` column and ``lot``, the sort key within a shard."""
    sort_key = xxhash64("group_key", "doc_id")
    return rows.withColumns({"shard": _shard_number(boundaries), "lot": sort_key})


def _find_shard_boundaries(rows: DataFrame, num_shards: int) -> list[int]:
    """Return the start key of every shard after the first.

    Collects a bounded number of key range totals per shard rather than every group. The search
    optimistically assumes that a multi-group range can be cut anywhere, then uses Spark to split
    the ranges around such cuts. Once every cut falls between ranges, that optimum is feasible.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    ranges = _aggregate_key_ranges(rows, lit(64 - _FIRST_BITS))
    while ranges:
        offsets = [0, *accumulate(r.size for r in ranges)]
        cuts = _find_minimax_cuts(ranges, offsets, num_shards)
        cut_indices = [bisect_right(offsets, cut) - 1 for cut in cuts]
        unaligned_indices = [
            i for i, cut in zip(cut_indices, cuts) if offsets[i] != cut
        ]
        nearby = {r for i in unaligned_indices for r in ranges[max(i - 2, 0) : i + 3]}
        to_split = {
            r
            for r in (ranges if len(ranges) < num_shards else nearby)
            if not r.is_one_group
        }
        if not to_split:
            starts = _split_largest_shards([0, *cut_indices], offsets, num_shards)
            return [ranges[start].first_key for start in starts[1:-1]]
        ranges = sorted({*ranges, *_split_key_ranges(rows, to_split)} - to_split)
    return []


def _aggregate_key_ranges(rows: DataFrame, free_bits: Column) -> list[_KeyRange]:
    """Aggregate rows into sorted key ranges, skipping rows where ``free_bits`` is null."""
    totals = (
        rows.withColumn("free_bits", free_bits)
        .dropna(subset="free_bits")
        .groupBy("free_bits", expr("shiftright(group_key, free_bits)"))
        .agg(
            F.min("group_key").alias("first_key"),
            F.max("group_key").alias("last_key"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _KeyRange(*row) for row in totals.select(*_KeyRange._fields).collect()
    )


def _split_key_ranges(rows: DataFrame, ranges: set[_KeyRange]) -> list[_KeyRange]:
    prefixes_by_bits = defaultdict(list)
    for key_range in ranges:
        prefixes_by_bits[key_range.free_bits].append(
            key_range.first_key >> key_range.free_bits
        )
    free_bits_cases = [
        when(shiftright("group_key", bits).isin(prefixes), max(bits - _FURTHER_BITS, 0))
        for bits, prefixes in prefixes_by_bits.items()
    ]
    return _aggregate_key_ranges(rows, coalesce(*free_bits_cases))


def _find_minimax_cuts(
    ranges: Sequence[_KeyRange], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Return each shard's end offset at the smallest shard capacity that fits all the data."""
    total = offsets[-1]

    def pack(capacity: int) -> list[int]:
        cuts = [0]
        while cuts[-1] < total and len(cuts) <= num_shards:
            end = min(cuts[-1] + capacity, total)
            index = bisect_right(offsets, end) - 1
            if end < total and ranges[index].is_one_group:
                end = (
                    offsets[index] if offsets[index] > cuts[-1] else offsets[index + 1]
                )
            cuts.append(end)
        return cuts[1:]

    return pack(
        bisect_left(range(total), True, 1, key=lambda size: pack(size)[-1] == total)
    )


def _split_largest_shards(
    starts: list[int], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Halve the largest splittable shard until there are ``num_shards`` or none can be split."""
    while len(starts) <= min(num_shards, len(offsets) - 1):
        size, start, end = max(
            (offsets[end] - offsets[start], start, end)
            for start, end in pairwise(starts)
            if end - start > 1
        )
        middle = bisect_left(offsets, offsets[start] + size // 2, start + 1, end - 1)
        starts = sorted([*starts, middle])
    return starts


def _shard_number(boundaries: Sequence[int], first_shard: int = 0) -> Column:
    """Map ``group_key`` to its shard with a binary search built from nested ``when`` clauses."""
    if not boundaries:
        return lit(first_shard)
    middle = len(boundaries) // 2
    return when(
        col("group_key") < boundaries[middle],
        _shard_number(boundaries[:middle], first_shard),
    ).otherwise(_shard_number(boundaries[middle + 1 :], first_shard + middle + 1))
