"""Exactly-once micro-batch writes from a stream to a table store."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import get_broadcast_threshold
from tallyhouse.sources import files
from tallyhouse.sources.store import PendingCommit, TableStore

MAX_FOLDERS = 16
_MAX_IN_FILTER_KEYS = 1000
_ROW_OVERHEAD_BYTES = 24
# A batch's Bloom filter uses at most 32 MiB, split into blocks of 64-bit words.
_FILTER_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder recursively. ``options`` are passed to the reader."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(location)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str, exact: bool = True
) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    A small key set is pushed down as an IN filter, which skips most of a table sorted by that key.
    Larger key sets are broadcast if they fit; their size is measured because Spark's estimate can
    be far too low. Otherwise, a Bloom filter prunes the table before the shuffle.

    Callers that join the result to the batch anyway can pass ``exact=False``. This allows a few
    false positives but saves a join and two passes over a large batch.
    """
    if not exact and _head_exceeds_key_limit(batch_df, key):
        return _apply_bloom_filter(stored_df, batch_df, key)
    keys_df = batch_df.select(key).dropna().distinct()
    key_count, size_bytes = keys_df.agg(
        count(key), F.sum(octet_length(key) + _ROW_OVERHEAD_BYTES)
    ).first()
    if key_count <= _MAX_IN_FILTER_KEYS:
        return stored_df.filter(
            col(key).isin([value for (value,) in keys_df.collect()])
        )
    if size_bytes <= get_broadcast_threshold(stored_df.sparkSession):
        return stored_df.join(broadcast(keys_df), key, "left_semi")
    return _apply_bloom_filter(stored_df, batch_df, key).join(keys_df, key, "left_semi")


def _head_exceeds_key_limit(batch_df: DataFrame, key: str) -> bool:
    """Check whether the first rows exceed the IN filter key limit, avoiding a full count."""
    return (
        len(set(batch_df.select(key).take(3 * _MAX_IN_FILTER_KEYS)))
        > _MAX_IN_FILTER_KEYS
    )


def _apply_bloom_filter(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Prune stored rows with a Bloom filter of the batch's keys. All matching rows are retained.

    Each key sets one bit in every word of its block, and non-empty blocks are broadcast. The
    expected false positive rate is below 1% for batches of up to 25 million keys.
    """
    key_str = col(key).cast("string")
    block_id = pmod(F.hash(key_str), lit(_FILTER_BLOCKS))
    bit_positions = {
        f"_word_{i}": shiftright(xxhash64(key_str), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = [
        bit_or(call_function("shiftleft", lit(1).cast("long"), position)).alias(word)
        for word, position in bit_positions.items()
    ]
    blocks_df = batch_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    bit_checks = [
        getbit(word, position) == 1 for word, position in bit_positions.items()
    ]
    return stored_df.join(
        broadcast(blocks_df), [block_id == col("_block"), *bit_checks], "left_semi"
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to the tables of a store.

    Spark replays the last batch after a failure. Each batch ID is committed atomically with the
    batch's writes, so an already committed batch is detected and skipped. The checkpoint is kept
    in the store alongside its tables. A store supports a single writer at a time, so concurrent
    jobs need separate stores.

    Batches append, so the job compacts small folders to keep each partition within ``MAX_FOLDERS``.
    ``arrange`` maps table names to a transform that sorts or filters rows during compaction.
    """

    name: str
    stream: DataFrame
    store: TableStore
    apply: Callable[[PendingCommit, DataFrame], None]
    output_mode: str = "append"
    arrange: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option(
                "checkpointLocation", f"{self.store.location}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping it if already committed."""
        mark_key = f"{self.name}_batch"
        with self.store.change() as pending:
            last_batch_id = pending.marks.get(mark_key, -1)
            if batch_id > last_batch_id:
                previous = dict(pending.tables)
                self.apply(pending, batch_df)
                for table in [
                    name for name in previous if pending.tables[name] != previous[name]
                ]:
                    self._merge_small_folders(pending, table)
                pending.marks[mark_key] = batch_id
            elif batch_id == last_batch_id:
                # Spark only saves streaming state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is older than its tables"
                )

    def _merge_small_folders(self, pending: PendingCommit, table: str) -> None:
        """Run size-tiered compaction on partitions that exceed ``MAX_FOLDERS``.

        To limit write amplification, a merge extends beyond the two smallest folders only if its
        largest folder is no bigger than the others combined.
        """
        paths_by_partition = defaultdict(list)
        for path, label in pending.tables[table].folders.items():
            paths_by_partition[label].append(path)
        transform = self.arrange.get(table, lambda df: df.hint("rebalance"))
        for paths in paths_by_partition.values():
            if len(paths) > MAX_FOLDERS:
                sizes, paths = zip(
                    *sorted((files.get_total_size(pending.spark, p), p) for p in paths)
                )
                cumulative_sizes = list(accumulate(sizes))
                cutoff = max(
                    i
                    for i, size in enumerate(sizes)
                    if i < 2 or 2 * size <= cumulative_sizes[i]
                )
                pending.merge_folders(table, paths[: cutoff + 1], transform)
