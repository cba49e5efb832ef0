"""Load landing files into the staging tables.

Three metadata tables accompany the staged rows: ``staged_files`` tracks their source files,
``broken_lines`` quarantines corrupt records, and ``malformed_files`` lists rejected files. All are
partitioned by drop and committed atomically, so a restart cannot stage a file twice or skip it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.inference import InferredColumn, apply_types, infer_columns
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_with_label, union_all
from tallyhouse.schema import ENTITIES, TEXT, Entity
from tallyhouse.sources import landing
from tallyhouse.sources.landing import FIELD_COLUMNS, FILE_KEY_COLUMNS, Drop
from tallyhouse.sources.named_csv import ParsedCsvFiles, read_csv_by_header
from tallyhouse.sources.store import PARTITION_BY_DROP, PendingCommit, Snapshot
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BROKEN_LINES = "broken_lines"
MALFORMED_FILES = "malformed_files"
STAGED_FILES = "staged_files"

_FILE_COLUMNS = "entity string, drop_date date, file_name string"
_METADATA_SCHEMAS = {
    STAGED_FILES: _FILE_COLUMNS,
    BROKEN_LINES: f"{_FILE_COLUMNS}, broken_line string",
    MALFORMED_FILES: f"{_FILE_COLUMNS}, fault string",
}
_TABLES = [*[entity.staging_table for entity in ENTITIES], *_METADATA_SCHEMAS]
INFERRED_COLUMNS_SCHEMA = (
    "drop_date date, entity string, column_name string, row_count bigint, null_count bigint, "
    "value_kind string, stored_type string"
)
_MAX_COLUMNS = 10_000


def inspect_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the records of all entities and drops into one DataFrame with positional columns."""
    lines_df = landing.read_fields(spark, landing.list_drops(spark, archive_path))
    return lines_df.filter("NOT is_header").drop("is_header")


def stage_drops(change: PendingCommit, drops: list[Drop]) -> int:
    """Append the drops' unstaged files to staging and return their corrupt record count.

    All tables share one scan and one write: each header row becomes an entry in ``staged_files``.
    """
    _ensure_staging_tables(change, as_text=True)
    cases_by_column: dict[str, list[str]] = {}
    for entity in ENTITIES:
        for name, field in zip(entity.columns, FIELD_COLUMNS):
            cases_by_column.setdefault(name, []).append(
                f"WHEN '{entity.name}' THEN {field}"
            )
    destination_cases = [
        f"WHEN entity = '{e.name}' THEN '{e.staging_table}'" for e in ENTITIES
    ]
    lines_df = landing.read_fields(change.spark, drops).selectExpr(
        *[
            f"CASE entity {' '.join(cases)} END AS {name}"
            for name, cases in cases_by_column.items()
        ],
        *("entity", *FILE_KEY_COLUMNS, "broken_line"),
        f"""CASE WHEN is_header THEN '{STAGED_FILES}'
            WHEN broken_line IS NOT NULL THEN '{BROKEN_LINES}'
            {" ".join(destination_cases)} END AS destination""",
    )
    observation = Observation()
    count_exprs = [
        expr(f"count_if(destination = '{table}') AS {table}") for table in _TABLES
    ]
    prior_counts = get_staged_row_counts(change)
    lines_df = _filter_unstaged_rows(change, drops, lines_df)
    change.distribute(
        lines_df.observe(observation, *count_exprs), "destination", _TABLES
    )
    added_counts = observation.get
    for table, row_count in prior_counts.items():
        change.note_totals(table, {"rows": row_count + added_counts[table]})
    return added_counts[BROKEN_LINES]


def append_new_files(warehouse: Warehouse, archive_path: str) -> None:
    """Append every unstaged file in the archive to staging, with values as strings.

    Existing rows are kept, values are not validated, and corrupt records go to ``broken_lines``.
    """
    with warehouse.change() as change:
        if drops := _find_drops_with_new_files(change, archive_path):
            stage_drops(change, drops)


def append_exports(warehouse: Warehouse, archive_path: str) -> DataFrame:
    """Stage CSV exports from other tools like ``append_new_files``, matching columns by header.

    A malformed file is skipped entirely, recorded in ``malformed_files`` and retried on the next
    run. Returns the staged records with positional column names, plus one row for each
    ``malformed`` file.
    """
    spark = warehouse.spark
    with warehouse.change() as change:
        _ensure_staging_tables(change, as_text=True)
        drops = _find_drops_with_new_files(change, archive_path)
        parsed = read_csv_by_header(spark, drops)
        parsed = ParsedCsvFiles(
            _filter_unstaged_rows(change, drops, parsed.files), parsed.rows
        )
        well_formed = parsed.well_formed()
        records_by_entity = {entity: well_formed.records(entity) for entity in ENTITIES}

        def stage_entity(entity: Entity) -> None:
            change.append(
                entity.staging_table, records_by_entity[entity].drop("file_name")
            )

        map_concurrently(spark, stage_entity, ENTITIES)
        change.append(
            STAGED_FILES, well_formed.files.select("entity", *FILE_KEY_COLUMNS)
        )
        change.append(
            MALFORMED_FILES, parsed.malformed(), replacing=_get_partition_labels(drops)
        )
    positional_dfs = {
        entity.name: df.withColumnsRenamed(dict(zip(entity.columns, FIELD_COLUMNS)))
        for entity, df in records_by_entity.items()
    }
    return union_all(
        [union_with_label("entity", positional_dfs), parsed.malformed()]
    ).select(
        *FILE_KEY_COLUMNS,
        "entity",
        isnotnull("fault").alias("malformed"),
        *FIELD_COLUMNS,
    )


def clear_staging(change: PendingCommit, drop_date: date | None = None) -> None:
    """Remove one drop from staging, or all drops by default. No rows are read or written."""
    if drop_date:
        _ensure_staging_tables(change, as_text=False)
    for table in _TABLES:
        change.clear(table, drop_date and [drop_date.isoformat()])


def unstage_drop(warehouse: Warehouse, drop_date: date) -> None:
    """Remove a drop from staging so that a corrected delivery can replace it."""
    with warehouse.change() as change:
        clear_staging(change, drop_date)


def get_staged_row_counts(snapshot: Snapshot) -> dict[str, int]:
    """Return each staging table's row count, scanning only if its metadata has no count."""

    def get_row_count(table: str) -> int:
        metadata = snapshot.tables[table]
        if metadata.totals:
            return metadata.totals["rows"]
        return snapshot.read(table).count() if metadata.folders else 0

    return {
        entity.staging_table: get_row_count(entity.staging_table) for entity in ENTITIES
    }


def summarize_staging(snapshot: Snapshot) -> DataFrame:
    """Count staged rows, distinct ids and corrupt records per entity and drop."""
    ids_by_entity = {
        entity.name: snapshot.staged(entity).select(
            "drop_date", col(entity.key).alias("id")
        )
        for entity in ENTITIES
    }
    dfs = [
        union_with_label("entity", ids_by_entity).withColumn("is_broken", lit(False))
    ]
    if BROKEN_LINES in snapshot.tables:
        dfs.append(snapshot.read(BROKEN_LINES).withColumn("is_broken", lit(True)))
    return (
        union_all(dfs)
        .groupBy("entity", "drop_date")
        .agg(
            count_if(~col("is_broken")).alias("staged_rows"),
            count_distinct("id").alias("distinct_ids"),
            count_if("is_broken").alias("broken_records"),
        )
    )


@dataclass(frozen=True)
class InferredLoadResult:
    """The columns inferred by a load, one row each, and the entities that had no file."""

    columns: DataFrame
    missing: list[str]


def load_inferred(
    warehouse: Warehouse, drop: Drop, *, line_breaks: bool = False
) -> InferredLoadResult:
    """Overwrite staging data and schema from a drop, using schema inference.

    Each file's columns are mapped by its own header, and types are inferred from all well-formed
    records. An entity with no such records keeps its existing staging table. ``line_breaks``
    enables multiline quoted fields.
    """
    spark = warehouse.spark
    missing_entities = report_missing_entities(spark, drop)
    parsed = read_csv_by_header(spark, [drop], line_breaks=line_breaks)
    headers = _collect_column_names(parsed)

    def load_entity(entity: Entity) -> list[InferredColumn]:
        if entity.name not in headers:
            return []
        raw_df = parsed.records(entity, headers[entity.name]).drop("file_name")
        columns = infer_columns(raw_df.drop("drop_date"))
        if not columns[0].row_count:
            return []
        _overwrite_typed_staging(change, entity, raw_df, columns)
        return columns

    with warehouse.change() as change:
        columns_by_entity = dict(
            zip(ENTITIES, map_concurrently(spark, load_entity, ENTITIES), strict=True)
        )
        _overwrite_staging_metadata(
            change, parsed, [entity for entity in ENTITIES if columns_by_entity[entity]]
        )
    report_rows = [
        {"drop_date": drop.date, "entity": entity.name, **asdict(column)}
        for entity, columns in columns_by_entity.items()
        for column in columns
    ]
    return InferredLoadResult(
        create_literal_df(spark, report_rows, INFERRED_COLUMNS_SCHEMA), missing_entities
    )


def stage_inferred(
    change: PendingCommit, parsed: ParsedCsvFiles, entities: Collection[Entity]
) -> None:
    """Overwrite each entity's staging table with its declared columns, casting where lossless.

    Columns declared as text remain strings, so an id such as ``007`` is not parsed as a number.
    """

    def stage_entity(entity: Entity) -> None:
        raw_df = parsed.records(entity).drop("file_name")
        columns = [
            column if field.type != TEXT and column.is_exact else column.as_text()
            for field, column in zip(
                entity.fields, infer_columns(raw_df.drop("drop_date"))
            )
        ]
        _overwrite_typed_staging(change, entity, raw_df, columns)

    map_concurrently(change.spark, stage_entity, entities)
    _overwrite_staging_metadata(change, parsed, entities)


def report_missing_entities(spark: SparkSession, drop: Drop) -> list[str]:
    """Log and return the names of the entities that have no CSV file in a drop."""
    missing_entities = [
        entity.name for entity in ENTITIES if not drop.has_files(spark, entity)
    ]
    for name in missing_entities:
        log.warning("drop %s has no %s file", drop.date, name)
    return missing_entities


def _ensure_staging_tables(change: PendingCommit, as_text: bool) -> None:
    """Ensure all tables exist, partitioned by drop. ``as_text`` enforces string staging schemas."""
    for table, ddl in _METADATA_SCHEMAS.items():
        change.create(table, StructType.fromDDL(ddl), PARTITION_BY_DROP)
        if change.tables[table].partition_by != PARTITION_BY_DROP:
            change.replace(table, change.read(table), PARTITION_BY_DROP)
    for entity in ENTITIES:
        table, text_schema = entity.staging_table, entity.staging_schema
        if not change.labels(table):
            del change.tables[table]
            change.create(table, text_schema, PARTITION_BY_DROP)
        metadata = change.tables[table]
        has_text_schema = metadata.columns == {
            field.name: field.dataType.simpleString() for field in text_schema
        }
        if (
            metadata.partition_by != PARTITION_BY_DROP
            or as_text
            and not has_text_schema
        ):
            change.replace(table, change.staged(entity), PARTITION_BY_DROP)


def _get_partition_labels(drops: list[Drop]) -> set[str]:
    return {drop.date.isoformat() for drop in drops}


def _filter_unstaged_rows(
    change: PendingCommit, drops: list[Drop], df: DataFrame
) -> DataFrame:
    """Keep rows whose source file is not staged yet. All rows must come from ``drops``."""
    staged_partitions = change.labels(STAGED_FILES) & _get_partition_labels(drops)
    if not staged_partitions:
        return df
    return skew_join(
        df,
        change.read(STAGED_FILES, staged_partitions).select(*FILE_KEY_COLUMNS),
        FILE_KEY_COLUMNS,
        "left_anti",
    )


def _find_drops_with_new_files(change: PendingCommit, archive_path: str) -> list[Drop]:
    drops = landing.list_drops(change.spark, archive_path)
    new_files_df = _filter_unstaged_rows(
        change, drops, landing.list_entity_files(change.spark, drops)
    )
    drop_dates = {
        drop_date
        for (drop_date,) in new_files_df.select("drop_date").distinct().collect()
    }
    return [drop for drop in drops if drop.date in drop_dates]


def _collect_column_names(parsed: ParsedCsvFiles) -> dict[str, list[str]]:
    """Collect each entity's column names across all its headers, in order of first appearance."""
    column_rows = (
        parsed.files.select(
            "entity", "file_name", posexplode("header").alias("place", "name")
        )
        .groupBy("entity", "name")
        .agg(
            F.min(struct("file_name", "place")).alias("first"),
            (count("*") > count_distinct("file_name")).alias("repeats"),
        )
        .orderBy("first")
        .take(_MAX_COLUMNS + 1)
    )
    if len(column_rows) > _MAX_COLUMNS:
        raise ValueError(f"the headers name more than {_MAX_COLUMNS} columns")
    headers: dict[str, list[str]] = {}
    for entity, name, first_occurrence, is_duplicate in column_rows:
        if (
            is_duplicate
            or name is None
            or name.lower() in (*FILE_KEY_COLUMNS, "part", "folder")
        ):
            raise ValueError(
                f"{first_occurrence.file_name} has an empty, repeated or reserved name: {name}"
            )
        headers.setdefault(entity, []).append(name)
    return headers


def _overwrite_typed_staging(
    change: PendingCommit,
    entity: Entity,
    raw_df: DataFrame,
    columns: list[InferredColumn],
) -> None:
    change.replace(
        entity.staging_table, apply_types(raw_df, columns), PARTITION_BY_DROP
    )
    change.note_totals(entity.staging_table, {"rows": columns[0].row_count})


def _overwrite_staging_metadata(
    change: PendingCommit, parsed: ParsedCsvFiles, entities: Collection[Entity]
) -> None:
    """Replace the metadata of entities whose staged rows were overwritten."""
    _ensure_staging_tables(change, as_text=False)
    is_replaced = col("entity").isin([entity.name for entity in entities])
    for table in _METADATA_SCHEMAS:
        if len(entities) < len(ENTITIES) and change.labels(table):
            change.replace(table, change.read(table).filter(~is_replaced))
        else:
            change.clear(table)
    change.append(
        STAGED_FILES,
        parsed.files.filter(is_replaced).select("entity", *FILE_KEY_COLUMNS),
    )
