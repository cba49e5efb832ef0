"""Validate staged string columns and cast them to the entity schema.

These functions do not trim, normalize case or shuffle unless documented otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.conversion import (
    is_valid_converted_row,
    rejection_reason,
    is_valid_row,
    cast_columns,
)
from tallyhouse.operators.quality import find_type_violations
from tallyhouse.operators.versions import get_latest_per_key
from tallyhouse.schema import Entity


def cast_to_schema(staged: DataFrame, entity: Entity) -> DataFrame:
    """Cast already validated rows. Metadata columns such as ``drop_date`` pass through unchanged."""
    metadata_columns = [name for name in staged.columns if name not in entity.columns]
    return staged.select(*cast_columns(entity), *metadata_columns)


def cast_with_validity_flag(staged: DataFrame, entity: Entity) -> DataFrame:
    """Cast all staged rows and add a ``fits`` validity flag, casting each value only once."""
    typed_with_raw = staged.select(
        *cast_columns(entity), struct(*entity.columns).alias("text")
    )
    return typed_with_raw.select(
        *entity.columns, is_valid_converted_row(entity, "text").alias("fits")
    )


def conform(staged: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Cast staged rows that pass type validation, keeping null and duplicate ids.

    Invalid rows are filtered out; see ``get_nonconforming_rows``. With ``strict``, validation runs
    eagerly and any invalid value raises ``ValueError``.
    """
    if strict and (violation := find_type_violations(staged, entity).first()):
        raise ValueError(
            f"{entity.staging_table}.{violation.column_name} of row {violation.row_id} "
            f"in drop {violation.drop_date}: {violation.reason}"
        )
    return cast_to_schema(staged.filter(is_valid_row(entity)), entity)


def get_nonconforming_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows that ``conform`` filters out, with a ``reason`` column."""
    return staged.filter(~is_valid_row(entity)).withColumn("reason", lit("bad_value"))


def get_loadable_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return staged rows that have a non-null id and pass type validation, without casting them."""
    return staged.filter(col(entity.key).isNotNull() & is_valid_row(entity))


def with_rejection_reason(staged: DataFrame, entity: Entity) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for loadable rows."""
    return staged.withColumn("reason", rejection_reason(entity))


def get_rejected_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows that ``get_loadable_rows`` filters out, with a ``reason`` column."""
    return with_rejection_reason(staged, entity).filter(col("reason").isNotNull())


def get_rejected_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return landing file records that are malformed or that ``get_rejected_rows`` would reject."""
    reason = when(col("broken_line").isNotNull(), "broken_record").otherwise(
        rejection_reason(entity)
    )
    return records.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_versions(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest loadable row per id by drop date, cast to the entity schema.

    Ties are broken by the greatest raw string values.
    """
    return cast_to_schema(
        get_latest_per_key(get_loadable_rows(staged, entity), entity.key), entity
    )
