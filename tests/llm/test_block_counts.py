from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.block_counts import (
    DistributedCounter,
    pack_integers,
    unpack_integers,
)
from tallyhouse.llm.words import sort_with_indices


@pytest.mark.parametrize("numbers", [[], [0], [1, 2**64 - 1, 2**32, 255]])
def test_pack_unpack_round_trip(numbers):
    assert (
        unpack_integers(pack_integers(np.array(numbers, np.uint64))).tolist() == numbers
    )


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**60, 2**64 - 1])
def test_sort_is_stable_with_and_without_spare_index_bits(largest):
    values, indices = sort_with_indices(
        np.array([largest, 3, largest, 0, 3], np.uint64)
    )
    assert values.tolist() == [0, 3, 3, largest, largest] and indices.tolist() == [
        3,
        1,
        4,
        0,
        2,
    ]


@pytest.mark.parametrize(
    "blocks, levels", [(0, 1), (1024, 1), (1025, 2), (25_000_000, 3)]
)
def test_tree_depth_grows_with_blocks_while_fan_in_stays_bounded(blocks, levels):
    counter = DistributedCounter.for_blocks(blocks)
    assert (
        counter.levels == levels
        and counter.fan <= 1024
        and counter.fan**levels >= blocks
    )


def test_hot_key_aggregates_to_one_node_with_bounded_fan_in():
    counter, senders = DistributedCounter(fan=10, levels=3), range(-500, 500)
    key = np.array([42], np.uint64)
    count = np.array([[1]])
    for level in range(counter.levels):
        requests_per_node = Counter(
            node
            for sender in senders
            for node in counter.requests(sender, key, count, level)["node"].to_pylist()
        )
        assert max(requests_per_node.values()) == counter.fan
        senders = list(requests_per_node)
    assert len(senders) == 1
