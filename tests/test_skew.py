"""Check that splitting hot keys redistributes rows across partitions without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.running import (
    add_previous_position,
    rank_in_group,
    add_trailing_aggregates,
)
from tallyhouse.operators.skew import find_hot_keys, skew_join
from tallyhouse.sources.tables import create_literal_df
from tests.support import configured, sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def events():
    """Return (id, key, position, value) rows. About half share a key; half of those share a position."""
    random_choice = random.Random(1).choice
    keys = ["hot"] * 40 + list(map(str, range(40)))
    positions = [0] * 200 + list(range(-100, 100))
    return [
        (
            event_id,
            random_choice(keys),
            random_choice(positions),
            random_choice([None, -3, 5, 8]),
        )
        for event_id in range(600)
    ]


@pytest.fixture
def table(spark, events, cluster_plans):
    rows = [dict(zip(("id", "key", "position", "value"), event)) for event in events]
    return create_literal_df(
        spark, rows, "id long, key string, position long, value long"
    )


@pytest.fixture
def lopsided(spark, cluster_plans):
    """Yield a million skewed rows, a third of them identical, with AQE partition coalescing disabled."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(1_000_000, numPartitions=64).selectExpr(
            "IF(id % 3 < 2, 0, id % 5000) AS key",
            "IF(id % 3 = 0, 500000, id) AS position",
        )


def get_max_task_row_fraction(df, column):
    """Return the largest fraction of rows processed by a single task when computing a column."""
    grouped_by_task = df.withColumn("task", spark_partition_id()).groupBy("task")
    row_counts = [
        row[1] for row in grouped_by_task.agg(count("*"), F.max(column)).collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_find_hot_keys_detects_only_dominant_keys(table):
    hot_keys = find_hot_keys(table, ["key"])
    assert collect_sorted_rows(
        table.filter(hot_keys.matches()).select("key").distinct()
    ) == [("hot",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key", ["key", "value"])
def test_skew_join_matches_standard_join(table, key, how):
    right_df = table.filter("id < 8").select(key, col("id").alias("partner"))
    assert collect_sorted_rows(
        skew_join(table, right_df, [key], how)
    ) == collect_sorted_rows(table.join(right_df, key, how))


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    spark, cluster_plans, tmp_path
):
    columns = [
        "id",
        "IF(id % 2 = 0, 0, id) AS key",
        "id % 7 AS day",
        "string(id) AS unread",
    ]
    spark.range(20_000).selectExpr(*columns).write.parquet(str(tmp_path / "facts"))
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    joined_df = skew_join(
        spark.read.parquet(str(tmp_path / "facts")), lookup_df, ["key"]
    )
    plan = get_physical_plan(joined_df.filter("day = 3").select("found"))
    assert "_salt" in plan and "EqualTo(day,3)" in plan and "unread" not in plan


def test_skew_join_rejects_full_outer_join(table):
    with pytest.raises(ValueError):
        skew_join(table, table, ["key"], "full")


def test_ranks_match_brute_force(table, events):
    expected = []
    for event_id, key, position, _ in events:
        group_positions = [p for _, k, p, _ in events if k == key]
        expected.append(
            (event_id, sum(p < position for p in group_positions), len(group_positions))
        )
    result_df = rank_in_group(table, ["key"], "position")
    assert collect_sorted_rows(result_df, "id", "rows_below", "group_size") == expected


def test_trailing_aggregates_match_brute_force(table, events):
    def get_window_values(key, position, window_size):
        return [
            v
            for _, k, p, v in events
            if v and k == key and position - window_size <= p < position
        ]

    value_col = col("value")
    sums = {"short": (value_col, 1), "long": (value_col, 30)}
    result_df = add_trailing_aggregates(
        table, ["key"], "position", sums, {"most": value_col}
    )
    assert collect_sorted_rows(result_df, "id", "short", "long", "most") == [
        (
            event_id,
            sum(get_window_values(k, p, 1)),
            sum(get_window_values(k, p, 30)),
            max(get_window_values(k, p, 999), default=None),
        )
        for event_id, k, p, _ in events
    ]


def test_previous_position_is_correct_across_partition_boundaries(table, events):
    sorted_events = sorted(events, key=lambda event: (event[1], event[2], event[0]))
    expected = [
        (current[0], previous[0] if previous and previous[1] == current[1] else None)
        for previous, current in zip([None, *sorted_events], sorted_events)
    ]
    with_sort_key_df = table.withColumn("place", struct("position", "id"))
    result_df = add_previous_position(with_sort_key_df, ["key"], "place", "before")
    assert collect_sorted_rows(result_df, "id", "before.id") == sort_rows(expected)


def test_hot_key_is_distributed_across_tasks(spark, lopsided):
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS found")
    assert get_max_task_row_fraction(lopsided.join(lookup_df, "key"), "found") > 0.66
    assert (
        get_max_task_row_fraction(skew_join(lopsided, lookup_df, ["key"]), "found")
        < 0.25
    )
    assert (
        get_max_task_row_fraction(
            rank_in_group(lopsided, ["key"], "position"), "rows_below"
        )
        < 0.25
    )
    trailing_df = add_trailing_aggregates(
        lopsided, ["key"], "position", {"recent": (lit(1), 100_000)}
    )
    assert get_max_task_row_fraction(trailing_df, "recent") < 0.25


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path_nodes = list(range(1000, 1200))
    random.Random(2).shuffle(path_nodes)
    edges = [
        (member, f"link{index}")
        for index in range(199)
        for member in path_nodes[index : index + 2]
    ]
    edges += [(member, "crowd") for member in range(500)] + [
        (600, "alone"),
        (600, "also alone"),
    ]
    rows = [{"member": member, "tie": link_key} for member, link_key in edges * 2]
    result_df = connected_components(
        create_literal_df(spark, rows, "member long, tie string")
    )
    assert collect_sorted_rows(result_df) == [
        *[(member, 0, 500) for member in range(500)],
        (600, 600, 1),
        *[(member, 1000, 200) for member in sorted(path_nodes)],
    ]
