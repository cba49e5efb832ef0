"""Words and word windows of a batch of texts as flat arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 4 << 20
# The odd 64-bit multiplier closest to the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into a few megabytes of text, which bounds a task's memory."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        parts = round(starts[-1] / _CHUNK_BYTES)
        numbers = starts[:-1] * parts // (starts[-1] + 1)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(numbers)) + 1, len(batch)]
        ):
            if end > start:
                yield batch.slice(start, end - start)
    # The worker outlives the task, and would sit on these buffers while the JVM needs the memory.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit values that are not negative in stable order, and where each of them came from.

    Values that leave room carry their place in their low bits, since a plain sort is much faster.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    placed = values.view(np.int64) << bits
    placed |= np.arange(len(values))
    placed.sort()
    return (placed >> bits).view(values.dtype), placed & ((1 << bits) - 1)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum_per_text(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Add up, over each text's words, a whole number that is given per vocabulary entry."""
        return np.diff(sizes_to_offsets(np.asarray(values)[self.codes])[self.offsets])

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """For each text, the hashes of its windows of ``width`` words, in order.

        A shorter text is one window, and a text without words has none.
        """
        hashes = self.vocabulary_hashes()[self.codes]
        windows = _hash_windows(hashes, width)
        for start, end in pairwise(self.offsets.tolist()):
            if end - start >= width:
                yield windows[start : end - width + 1]
            else:
                yield _hash_windows(hashes[start:end], max(end - start, 1))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at runs of ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(pa.array(is_word)).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(pieces.value_lengths().to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for shift in range(width):
        mixed += hashes[shift : shift + count]
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)
