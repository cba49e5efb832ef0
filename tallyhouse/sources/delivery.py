"""Export typed tables as CSV files to a landing folder."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, replace, when

from tallyhouse.concurrency import map_concurrently
from tallyhouse.schema import BOOLEAN, TEXT, Entity, Field
from tallyhouse.sources import files
from tallyhouse.sources.landing import Drop

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_MAX_RECORDS_PER_FILE = 2_000_000


def write_delivery(location: str, tables: Mapping[Entity, DataFrame]) -> None:
    """Write each entity's rows to ``<location>/<entity>.csv``, replacing all its existing files.

    Output goes to a hidden temporary folder first, so a failed write leaves the previous delivery
    intact. All existing files are then moved to ``_replaced`` before any new file is published, so
    the two deliveries are never mixed.

    Line feeds in addresses become commas, booleans are written as ``True`` or ``False``, and both
    nulls and empty strings become empty fields. Line feeds in other columns are preserved inside
    quotes, which header-based loads support.
    """
    spark = next(iter(tables.values())).sparkSession
    drop = Drop.at(location)
    run_id = uuid4().hex
    temp_paths = {
        entity: f"{drop.location}/_{entity.name}-{run_id}" for entity in tables
    }

    def write_entity(entity: Entity) -> None:
        csv_df = tables[entity].select(*map(_format_csv_column, entity.fields))
        csv_df.write.options(
            maxRecordsPerFile=_MAX_RECORDS_PER_FILE, **_CSV_OPTIONS
        ).csv(temp_paths[entity])

    map_concurrently(spark, write_entity, tables)
    moves = {
        entry.path: f"{drop.location}/_replaced/{run_id}/{entry.name}"
        for entity in tables
        for entry in files.glob(spark, drop.pattern(entity))
    }
    moves |= {
        temp_path: _get_delivery_path(location, entity)
        for entity, temp_path in temp_paths.items()
    }
    with ExitStack() as rollback:
        for source, target in moves.items():
            files.rename(spark, source, target)
            rollback.callback(files.rename, spark, target, source)
        rollback.pop_all()


def read_delivery(spark: SparkSession, location: str, entity: Entity) -> DataFrame:
    """Read the output of ``write_delivery`` as strings, preserving line breaks in quoted fields."""
    schema = ", ".join(f"{name} string" for name in entity.columns)
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(_get_delivery_path(location, entity))


def _get_delivery_path(location: str, entity: Entity) -> str:
    return f"{location.rstrip('/')}/{entity.name}.csv"


def _format_csv_column(field: Field) -> Column:
    value = col(field.name)
    if field.type == BOOLEAN:
        value = when(value, "True").when(~value, "False")
    if field.name == "address":
        value = replace(value, lit("\n"), lit(", "))
    return (nullif(value, lit("")) if field.type == TEXT else value).alias(field.name)
