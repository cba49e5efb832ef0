"""Compute corpus-wide counts for the keys in each block, with bounded task size.

Shuffling one row per block and key would move several times the corpus size, so counts are sent as
compressed arrays. They are summed over multiple ``groupBy`` levels, like a tree aggregation in
which each level also partitions the keys (butterfly all-reduce; Zhao and Canny, ICPP 2014), and
totals return along the same path. Each *node* aggregates about one block's worth of keys from
about ``fan`` senders, regardless of corpus size and even if every block contains the same key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.words import sizes_to_offsets, sort_with_indices

MESSAGE_SCHEMA = "sender long, node long, n_keys long, numbers binary"
# Above this fan-out, a block's messages would be too small to compress well.
_MAX_FAN = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_integers(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, omitting all-zero high-order planes."""
    numbers = numbers.astype("<u8")
    width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = numbers.reshape(-1, 1).view(np.uint8).T[:width]
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_integers`` into a flat array of unsigned integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<u8").ravel()


@dataclass(frozen=True)
class DistributedCounter:
    """Sums counts over a butterfly network whose node ids have ``levels`` digits in base ``fan``.

    Each level replaces one digit of the sender id with the same digit of the key's hash, so all
    counts for a key reach one node at the last level. Block ids must be unique and evenly spread.
    """

    fan: int
    levels: int

    @classmethod
    def for_blocks(cls, n_blocks: int) -> DistributedCounter:
        """Create a counter with about one node per block and as few levels as possible."""
        levels = 1
        while _MAX_FAN**levels < n_blocks:
            levels += 1
        return cls(max(math.ceil(n_blocks ** (1 / levels)), 1), levels)

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Build a sender's requests as ``MESSAGE_SCHEMA`` rows, one per destination node.

        ``keys`` must be non-empty and unsigned, and ``counts`` has one column per key. Keys are
        delta-encoded, so they compress best when sorted.
        """
        order, digits = self._by_digit(keys, level)
        digits, offsets = np.unique(digits, return_index=True)
        table = np.vstack([keys, counts.astype(np.uint64)])
        parts = np.split(table.take(order, axis=1), offsets[1:], axis=1)
        for part in parts:
            part[0, 1:] = np.diff(part[0])
        node_id = sender % self.fan**self.levels
        stride = self.fan**level
        return pa.table(
            {
                "sender": [sender] * len(parts),
                "node": node_id
                + (digits.astype(np.int64) - node_id // stride % self.fan) * stride,
                "n_keys": [part.shape[1] for part in parts],
                "numbers": [pack_integers(part.ravel()) for part in parts],
            }
        )

    def answers(self, requests: DataFrame, level: int = 1) -> GroupedData:
        """Aggregate the counts and return one response per request, grouped by sender."""
        by_node = requests.groupBy("node")

        def reply_with_totals(messages: pa.Table) -> pa.Table:
            batch = _NodeRequests(messages)
            return batch.replies(batch.sums())

        def forward_partial_sums(messages: pa.Table) -> pa.Table:
            batch = _NodeRequests(messages)
            return self.requests(
                messages["node"][0].as_py(), batch.keys, batch.sums(), level
            )

        def relay_totals(messages: pa.Table, responses: pa.Table) -> pa.Table:
            batch = _NodeRequests(messages)
            return batch.replies(self.totals(batch.keys, responses, level))

        if level == self.levels:
            return by_node.applyInArrow(reply_with_totals, MESSAGE_SCHEMA).groupBy(
                "sender"
            )
        next_level_responses = self.answers(
            by_node.applyInArrow(forward_partial_sums, MESSAGE_SCHEMA), level + 1
        )
        return (
            by_node.cogroup(next_level_responses)
            .applyInArrow(relay_totals, MESSAGE_SCHEMA)
            .groupBy("sender")
        )

    def totals(
        self, keys: np.ndarray, responses: pa.Table, level: int = 0
    ) -> np.ndarray:
        """Decode a sender's responses into totals shaped like the counts it sent for ``keys``."""
        order, _ = self._by_digit(keys, level)
        decoded = np.hstack(_tables(responses.sort_by("node")))
        totals = np.empty(decoded.shape, np.int64)
        for total, row in zip(totals, decoded.view(np.int64)):
            total[order] = row
        return totals

    def _by_digit(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort keys by hash digit (send order), and the sorted digits."""
        hashes = (keys * _HASH_MULTIPLIER) >> np.uint64(32)
        digits = (hashes // self.fan**level % self.fan).astype(
            np.min_scalar_type(self.fan)
        )
        order = np.argsort(digits, kind="stable")
        return order, digits[order]


class _NodeRequests:
    """A node's decoded requests. ``keys`` is distinct and sorted, regardless of request order."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests
        self._tables = _tables(requests)
        requested_keys = np.concatenate([np.cumsum(table[0]) for table in self._tables])
        requested_keys, order = sort_with_indices(requested_keys)
        is_first = np.concatenate(([True], requested_keys[1:] != requested_keys[:-1]))
        self.keys = requested_keys[is_first]
        self._which = np.empty_like(order)
        self._which[order] = np.cumsum(is_first) - 1

    def sums(self) -> np.ndarray:
        return np.array(
            [np.bincount(self._which, row) for row in np.hstack(self._tables)[1:]]
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        bounds = pairwise(sizes_to_offsets(self._requests["n_keys"].to_numpy()))
        requested_totals = totals.take(self._which, axis=1)
        numbers = [
            pack_integers(requested_totals[:, start:end].ravel())
            for start, end in bounds
        ]
        return self._requests.drop_columns("numbers").append_column(
            "numbers", pa.array(numbers)
        )


def _tables(messages: pa.Table) -> list[np.ndarray]:
    payloads = zip(messages["numbers"].to_pylist(), messages["n_keys"].to_pylist())
    return [
        unpack_integers(numbers).reshape(-1, n_keys) for numbers, n_keys in payloads
    ]
