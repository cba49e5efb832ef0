import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, sharding
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import find_min_shard_capacity
from tests.support import configured, collect_sorted_rows


def get_shard_and_group_sizes(rows):
    """Validate slots and contiguity, then return sizes by shard and group sizes in key order."""
    shard_sizes = Counter()
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        group_sizes[row.group_key, row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    group_keys, shards = zip(*sorted(group_sizes))
    assert len(set(group_keys)) == len(group_keys) and list(shards) == sorted(shards)
    return shard_sizes, [group_sizes[group] for group in sorted(group_sizes)]


@pytest.mark.parametrize(
    "groups, shards", [(300, 7), (150, 40), (41, 40), (5, 40), (9, 1)]
)
def test_shard_boundaries_minimize_max_shard_size(table, monkeypatch, groups, shards):
    monkeypatch.setattr(sharding, "_FIRST_BITS", 2)
    monkeypatch.setattr(sharding, "_FURTHER_BITS", 3)
    rng = random.Random(groups)
    texts = [f"{i}" + "é" * int(rng.lognormvariate(4, 1.2)) for i in range(groups)]
    docs = table(enumerate(texts + rng.choices(texts, k=groups // 3)))
    shard_sizes, group_sizes = get_shard_and_group_sizes(
        assign_shards(docs, shards).collect()
    )
    assert max(shard_sizes.values()) == find_min_shard_capacity(group_sizes, shards)
    assert sorted(shard_sizes) == list(range(min(groups, shards)))


def test_skewed_group_leaves_other_shards_balanced(spark, table):
    docs = table(
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}")
            for doc_id in range(9000)
        ]
    )
    shard_sizes, _ = get_shard_and_group_sizes(assign_shards(docs, 20).collect())
    assert len(shard_sizes) == 20
    assert (
        sorted(shard_sizes.values())[-1] == 60_000
        and sorted(shard_sizes.values())[-2] <= 120_000 / 18
    )
    assignments = collect_sorted_rows(assign_shards(docs, 20))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(assign_shards(docs.repartition(5), 20)) == assignments
        )


def test_shard_rows_are_written_in_slot_order(spark, table, tmp_path):
    docs = table([(doc_id, f"text {doc_id % 150}") for doc_id in range(200)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(docs, str(tmp_path / "shards"), 3)
    written_rows = [
        (shard, doc_id)
        for shard in range(3)
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assignments = collect_sorted_rows(assign_shards(docs, 3), "shard", "slot", "doc_id")
    assert written_rows == [(shard, doc_id) for shard, _, doc_id in assignments]


def test_document_shards_query_assigns_every_sample_document(
    spark, sample_dir, sample_texts
):
    shards_df = queries.document_shards(spark, sample_dir)
    assert collect_sorted_rows(shards_df.drop("shard", "slot")) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_texts.items()
    )
    assert collect_sorted_rows(shards_df.select("shard").distinct()) == [
        (shard,) for shard in range(40)
    ]
