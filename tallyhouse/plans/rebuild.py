"""Full rebuilds of warehouse tables that quarantine invalid rows instead of failing.

Rejected rows are written unchanged to ``quarantine_<entity>`` with a ``reason``. All tables in a
rebuild are committed atomically, and a rerun overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators import conform
from tallyhouse.operators.profile import control_totals
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_with_label, union_all
from tallyhouse.operators.versions import get_latest_per_key
from tallyhouse.schema import ENTITIES, TRANSACTIONS, Entity
from tallyhouse.sources import landing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse


def rebuild(warehouse: Warehouse, source: Tables | None = None) -> None:
    """Rebuild the warehouse from all staged rows that have an id and conform to the schema.

    Duplicate ids and orphan rows are kept. ``source`` defaults to the warehouse's own staging.
    """
    with warehouse.change() as commit:

        def load_entity(entity: Entity) -> None:
            staged = (source or commit).staged(entity)
            valid_rows = conform.get_loadable_rows(staged, entity).drop("drop_date")
            commit.replace(entity.table, conform.cast_to_schema(valid_rows, entity))
            commit.replace(
                entity.quarantine_table, conform.get_rejected_rows(staged, entity)
            )

        map_concurrently(warehouse.spark, load_entity, ENTITIES)


def rebuild_with_valid_keys(warehouse: Warehouse, source: Tables | None = None) -> None:
    """Rebuild as ``rebuild`` does, but also enforce unique ids and referential integrity.

    Only the latest row per id is loaded; the others are rejected as ``superseded``. A row whose
    parent was not loaded is an ``orphan``, so rejections cascade from customers to transactions.
    """
    with warehouse.change() as commit:
        staged = {entity: (source or commit).staged(entity) for entity in ENTITIES}
        # A row id distinguishes exact duplicates. Materialize it to keep it stable across retries.
        indexed_dfs = map_concurrently(
            warehouse.spark,
            lambda entity: materialize(
                conform.with_rejection_reason(staged[entity], entity).withColumn(
                    "row_no", monotonically_increasing_id()
                ),
                f"numbered-{entity.name}",
            ),
            ENTITIES,
        )
        for entity, df in zip(ENTITIES, indexed_dfs, strict=True):
            latest = materialize(
                _deduplicate_and_flag_orphans(commit, df, entity), "winners"
            )
            reason = col("reason")
            rejected_rows = df.join(
                latest.select("row_no"), "row_no", "left_anti"
            ).withColumn("reason", coalesce(reason, lit("superseded")))
            valid_rows = latest.filter(reason.isNull()).select(*entity.columns)
            commit.replace(entity.table, conform.cast_to_schema(valid_rows, entity))
            commit.replace(
                entity.quarantine_table,
                rejected_rows.unionByName(latest.filter(reason.isNotNull())).drop(
                    "row_no"
                ),
            )


def _deduplicate_and_flag_orphans(
    loaded_tables: Tables, df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest valid row per id, flagged as ``orphan`` if its parent was not loaded."""
    latest = get_latest_per_key(df.filter(col("reason").isNull()), entity.key)
    if entity.parent is None:
        return latest
    foreign_key = entity.parent.key
    parents = loaded_tables.read(entity.parent.table).select(
        foreign_key, lit(True).alias("has_parent")
    )
    is_orphan = col(foreign_key).isNotNull() & col("has_parent").isNull()
    return (
        skew_join(latest, parents, [foreign_key], skewed_like=df)
        .withColumn("reason", when(is_orphan, "orphan"))
        .select(*df.columns)
    )


def compute_table_totals(tables: Tables) -> DataFrame:
    """Compute control totals (row count and monetary total) for each warehouse table."""
    totals = {
        entity.table: control_totals(tables.read(entity.table), entity)
        for entity in ENTITIES
    }
    return union_with_label("table_name", totals)


def summarize_load_outcomes(tables: Tables) -> DataFrame:
    """Return each entity's control totals for loaded rows and its rejection counts by reason."""

    def summarize_entity(entity: Entity) -> DataFrame:
        loaded = union_with_label(
            "outcome", {"loaded": control_totals(tables.read(entity.table), entity)}
        )
        rejected = (
            tables.read(entity.quarantine_table)
            .groupBy(col("reason").alias("outcome"))
            .agg(count("*").alias("row_count"))
        )
        return union_all([loaded.filter(col("row_count") > 0), rejected])

    return union_with_label(
        "entity", {entity.name: summarize_entity(entity) for entity in ENTITIES}
    )


def backfill_transactions(warehouse: Warehouse, archive_path: str) -> None:
    """Rebuild the transaction table from all drops in a landing archive in a single run.

    Only the latest record per id is loaded, so duplicate file deliveries do not affect the table.
    """
    records = materialize(
        landing.read_archive(warehouse.spark, archive_path, TRANSACTIONS), "archive"
    )
    latest = conform.get_latest_versions(
        landing.filter_well_formed_records(records), TRANSACTIONS
    )
    warehouse.load(
        {
            TRANSACTIONS.table: latest.drop("drop_date"),
            TRANSACTIONS.rejected_records_table: conform.get_rejected_records(
                records, TRANSACTIONS
            ),
        }
    )
