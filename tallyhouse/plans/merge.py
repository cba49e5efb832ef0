"""Incremental upserts into stored tables using merge-on-read.

A merge writes only the incoming rows. New ids are appended, and updates to existing ids go to the
small ``<table>_corrections`` table, which is applied to the base rows at read time. The compaction
job merges corrections into the base table, rewriting only partitions with superseded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.operators import conform
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_with_label
from tallyhouse.schema import Entity
from tallyhouse.sources.scratch import cached, materialize
from tallyhouse.sources.store import (
    PendingCommit,
    repartition_for_write,
    get_corrections_table_name,
)
from tallyhouse.sources.warehouse import Warehouse


def upsert(
    warehouse: Warehouse, entity: Entity, staged: DataFrame | None = None
) -> DataFrame:
    """Upsert ``staged`` (by default, the warehouse's staged rows) into the entity's table.

    The latest version of each id is inserted, or fully replaces all existing rows with that id,
    even where its values are null. Rows with a missing id or a nonconforming value overwrite the
    quarantine table. The merge is atomic and idempotent.

    Returns the merged table with a ``merge_action``: ``inserted``, ``updated`` or ``kept``.
    """
    table, join_keys = entity.table, [entity.key]
    with warehouse.change() as commit:
        if staged is None:
            staged = commit.staged(entity)
        latest = materialize(
            conform.get_latest_versions(staged, entity).drop("drop_date"), "winners"
        )
        existing = commit.read(table)
        matched_keys = skew_join(
            existing.select(*join_keys),
            latest.select(*join_keys),
            join_keys,
            "left_semi",
        )
        matched_keys = materialize(matched_keys.distinct(), "held")

        corrections_table = get_corrections_table_name(table)
        commit.create(
            corrections_table, entity.schema, commit.tables[table].partition_by
        )
        retained_corrections = commit.read(corrections_table).join(
            matched_keys, join_keys, "left_anti"
        )
        commit.clear(corrections_table)
        inserted = commit.append(
            table,
            repartition_for_write(
                commit, table, latest.join(matched_keys, join_keys, "left_anti")
            ),
        )
        updated = latest.join(matched_keys, join_keys, "left_semi")
        commit.append(
            corrections_table,
            repartition_for_write(
                commit, corrections_table, retained_corrections.unionByName(updated)
            ),
        )
        commit.replace(
            entity.quarantine_table, conform.get_rejected_rows(staged, entity)
        )

    unchanged = skew_join(existing, matched_keys, join_keys, "left_anti")
    merged = union_with_label(
        "merge_action", {"inserted": inserted, "updated": updated, "kept": unchanged}
    )
    return merged.select(*entity.columns, "merge_action")


def merge_corrections(commit: PendingCommit, entity: Entity) -> None:
    """Move pending corrections into the base table, replacing the rows they supersede."""
    table = entity.table
    join_keys = [entity.key]
    corrections_table = get_corrections_table_name(entity.table)
    if not commit.labels(corrections_table):
        return
    corrections = commit.read(corrections_table)
    commit.clear(corrections_table)
    corrected_ids = corrections.select(*join_keys)
    partitions = commit.labels_of(
        table, skew_join(commit.read(table), corrected_ids, join_keys, "left_semi")
    )
    unchanged = skew_join(
        commit.read(table, partitions), corrected_ids, join_keys, "left_anti"
    )
    commit.append(
        table,
        repartition_for_write(commit, table, unchanged.unionByName(corrections)),
        replacing=partitions,
    )


def upsert_by_keys(
    commit: PendingCommit, table: str, updates: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``updates`` into a summary table that has one row per key.

    Keys may be null. The table must be partitioned by a function of the keys, so that the
    affected partitions can be determined from ``updates`` alone.
    """
    with cached(updates):
        if partitions := commit.labels_of(table, updates):
            update_keys = updates.select(struct(*keys).alias("fresh_key"))
            join_condition = struct(*keys) == col("fresh_key")
            unchanged = commit.read(table, partitions).join(
                update_keys, join_condition, "left_anti"
            )
            commit.append(
                table,
                repartition_for_write(commit, table, unchanged.unionByName(updates)),
                replacing=partitions,
            )
