"""Convert documents to sets of word shingles, sorted by ascending frequency."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.words import chunk_batches, sizes_to_offsets, split_words

_NUM_SLICES = 256


@dataclass(frozen=True)
class SimilarityRule:
    """Match threshold and candidate pruning settings for the similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. The other fields only affect performance: a candidate pair may be
    required to share up to ``max_matches`` prefix shingles, and frequencies are tracked in
    ``2 ** counter_bits`` hash buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 16
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.max_matches) < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words, percent or max_matches is out of range")
        if not 8 <= self.counter_bits <= 28:
            raise ValueError("counter_bits must lie between 8 and 28")

    def slack(self, size: int) -> int:
        """Return how many of a set's shingles can be missing from a matching set."""
        return size * (100 - self.percent) // 100

    def reached(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold, for scalars, arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def estimate_shingle_frequencies(texts: DataFrame, rule: SimilarityRule) -> np.ndarray:
    """Estimate the log-scaled document frequency of the shingles in each hash bucket.

    The array has a fixed size. Hash collisions make the frequency order approximate, but results
    stay exact because every task uses the same order.
    """
    schema = "slice long, counts binary"
    slices = (
        texts.select("text")
        .mapInArrow(partial(_count_shingles, rule), schema)
        .groupBy("slice")
        .applyInArrow(_merge_counts, schema)
    )
    log_counts = np.zeros(
        (_NUM_SLICES, (1 << rule.counter_bits) // _NUM_SLICES), np.uint16
    )
    for slice_id, counts in slices.collect():
        log_counts[slice_id] = np.frombuffer(counts, np.uint16)
    return log_counts.ravel()


def build_ordered_sets(
    texts: DataFrame,
    rule: SimilarityRule,
    frequencies: np.ndarray,
    *,
    prefix_only: bool,
) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``slack``, ``digest`` and ordered ``shingles``."""
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = (
        f"{passthrough_ddl}, size long, slack long, digest binary, shingles array<long>"
    )
    return texts.mapInArrow(
        partial(_order_set_batches, rule, frequencies, prefix_only), schema
    )


def _sets(texts: pa.Array, rule: SimilarityRule) -> list[np.ndarray]:
    sets = []
    for shingles in split_words(pc.ascii_lower(texts)).shingles(rule.shingle_words):
        ordered = np.sort(shingles)
        sets.append(
            np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
        )
    return sets


def _count_shingles(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << rule.counter_bits, np.uint32)
    for chunk in chunk_batches(batches):
        shingles = np.concatenate(_sets(chunk["text"], rule))
        np.add.at(counts, shingles & (len(counts) - 1), np.uint32(1))
    for slice_id, slice_counts in enumerate(np.split(counts, _NUM_SLICES)):
        if slice_counts.any():
            yield pa.record_batch(
                {"slice": [slice_id], "counts": [slice_counts.tobytes()]}
            )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally sum one slice's partial counts, then subtract the minimum and log-scale."""
    total = np.int64(0)
    for batch in batches:
        for counts in batch["counts"]:
            total = total + np.frombuffer(counts.as_buffer(), np.uint32).astype(
                np.int64
            )
    log_counts = (1024 * np.log2(1 + total - total.min())).astype(np.uint16)
    yield pa.record_batch(
        {"slice": batch["slice"].slice(0, 1), "counts": [log_counts.tobytes()]}
    )


def _order_set_batches(
    rule: SimilarityRule,
    frequencies: np.ndarray,
    prefix_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        sets = _sets(chunk["text"], rule)
        ordered_sets = []
        for shingles in sets:
            order = np.argsort(
                frequencies[shingles & (len(frequencies) - 1)], kind="stable"
            )
            prefix_length = (
                rule.slack(len(shingles)) + rule.max_matches if prefix_only else None
            )
            ordered_sets.append(shingles[order[:prefix_length]])
        offsets = sizes_to_offsets(list(map(len, ordered_sets))).astype(np.int32)
        passthrough = chunk.drop_columns("text")
        yield pa.record_batch(
            {
                **dict(zip(passthrough.schema.names, passthrough.columns)),
                "size": [len(shingles) for shingles in sets],
                "slack": [rule.slack(len(shingles)) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "shingles": pa.ListArray.from_arrays(
                    offsets, np.concatenate(ordered_sets)
                ),
            }
        )
