"""Readers for the landing zone, where CSV files with headers are delivered in drops.

A drop is one day's folder, and an archive is a folder of drops named ``yyyy-MM-dd``. Within a drop,
an entity's files match ``<entity>*.csv``. Folders of ``.csv`` files are also accepted if they match
that pattern or are named ``<entity>``. Anything else, such as an incomplete ``.csv.tmp``, is
ignored. A file is identified by its path relative to its drop.

This module treats each line after the header as one record, terminated by LF or CRLF, and maps
fields by position. ``named_csv`` maps them by header name and supports multiline records.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, explode, expr, when, xxhash64

from tallyhouse.functions.csv_fields import (
    parse_field,
    split_fields,
    strip_carriage_return,
)
from tallyhouse.schema import ENTITIES, Entity
from tallyhouse.sources import files
from tallyhouse.sources.listing import list_files_recursively

FILE_KEY_COLUMNS = ["drop_date", "file_name"]
FIELD_COLUMNS = [
    f"field_{index + 1}"
    for index in range(max(len(entity.fields) for entity in ENTITIES))
]

_GLOB_CHARACTER = r"[\\*?\[\]{}]"
_CSV_FILTER_OPTIONS = {"pathGlobFilter": "*.csv"}


@dataclass(frozen=True)
class Drop:
    """The folder and date of a single delivery."""

    location: str
    date: date

    @classmethod
    def at(cls, location: str, drop_date: date | None = None) -> Drop:
        """Create a drop for a folder. The date defaults to the folder name if a date, else today."""
        location = location.rstrip("/")
        return cls(
            location,
            drop_date or _parse_drop_date(location.rsplit("/", 1)[-1]) or date.today(),
        )

    def pattern(self, entity: Entity) -> str:
        """Return a glob pattern matching the entity's files and folders."""
        return f"{_escape_glob(self.location)}/{_build_entity_glob(entity)}"

    def has_files(self, spark: SparkSession, entity: Entity) -> bool:
        """Return whether this drop contains a CSV file for the entity, even an empty one."""
        return any(
            not entry.is_folder
            and entry.name.endswith(".csv")
            and entry.name[0] not in "._"
            for pattern in (self.pattern(entity), f"{self.pattern(entity)}/*.csv")
            for entry in files.glob(spark, pattern)
        )


def list_drops(spark: SparkSession, archive: str) -> list[Drop]:
    """List the drops in an archive, oldest first."""
    return [
        Drop(entry.path, drop_date)
        for entry in files.list_children(spark, archive, "????-??-??")
        if entry.is_folder and (drop_date := _parse_drop_date(entry.name))
    ]


def build_landing_manifest(spark: SparkSession, location: str) -> DataFrame:
    """List all ``.csv`` files under a location with drop date and size; empty if there are none."""
    csv_files = list_files_recursively(spark, location).filter(
        col("path").endswith(".csv")
    )
    return csv_files.selectExpr(
        f"{_drop_date_expr('path')} AS drop_date",
        f"{_file_name_expr('path')} AS file_name",
        "size_bytes",
    )


def list_entity_files(spark: SparkSession, drops: list[Drop]) -> DataFrame:
    """List the ``drop_date`` and ``file_name`` of non-empty entity files without opening them."""
    reader = spark.read.format("binaryFile").options(**_CSV_FILTER_OPTIONS)
    return reader.load(_build_glob_patterns(spark, drops, ENTITIES)).selectExpr(
        *_file_key_exprs(drops)
    )


def read_lines(
    spark: SparkSession, drops: list[Drop], entities: Iterable[Entity]
) -> DataFrame:
    """Read each ``line`` of the entities' files, with its file key and ``block`` offset.

    Large files are split into multiple blocks. Line order is preserved within each block.
    """
    lines = spark.read.options(**_CSV_FILTER_OPTIONS).text(
        _build_glob_patterns(spark, drops, entities), lineSep="\n"
    )
    return _add_file_metadata(lines, drops)


def read_records(spark: SparkSession, drops: list[Drop], entity: Entity) -> DataFrame:
    """Read an entity's records from the given drops as strings, in a single scan.

    Appends ``drop_date``, ``file_name`` and ``broken_line``. A line with the wrong field count or
    an unclosed quote is preserved in ``broken_line``, and its fields are null.
    """
    return _parse_records(read_lines(spark, drops, [entity]), entity)


def read_fields(spark: SparkSession, drops: list[Drop]) -> DataFrame:
    """Read all entities like ``read_records``, with ``entity`` and positional ``FIELD_COLUMNS``.

    The first line of each file is included and flagged with ``is_header``.
    """
    return _parse_lines(read_lines(spark, drops, ENTITIES), ENTITIES)


def read_archive(spark: SparkSession, archive: str, entity: Entity) -> DataFrame:
    """Read an entity's records from all drops in an archive. See ``read_records``."""
    return read_records(spark, list_drops(spark, archive), entity)


def stream_archive(
    spark: SparkSession, archive: str, entity: Entity, **options: str
) -> DataFrame:
    """Stream an entity's records from an archive. ``options`` are passed to the file source."""
    pattern = f"{archive.rstrip('/')}/????-??-??/{_build_entity_glob(entity)}"
    lines = spark.readStream.options(**_CSV_FILTER_OPTIONS, **options).text(
        pattern, lineSep="\n"
    )
    return _parse_records(_add_file_metadata(lines, []), entity)


def deduplicate_batch_files(
    batch: DataFrame, archive: str, entity: Entity
) -> DataFrame:
    """Deduplicate the files in a micro-batch from ``stream_archive``.

    Spark's file stream duplicates all files in a batch if any file name contains a glob character,
    such as ``transactions [1].csv``. Only affected batches are re-read.
    """
    spark = batch.sparkSession
    batch_files = batch.select(*FILE_KEY_COLUMNS).distinct()
    has_glob_char = bool_or(col("file_name").rlike(_GLOB_CHARACTER))
    has_glob_by_date = dict(
        batch_files.groupBy("drop_date").agg(has_glob_char).collect()
    )
    if not any(has_glob_by_date.values()):
        return batch
    drops = [
        drop for drop in list_drops(spark, archive) if drop.date in has_glob_by_date
    ]
    records = read_records(spark, drops, entity)
    return records.join(batch_files, FILE_KEY_COLUMNS, "left_semi").select(
        batch.columns
    )


def filter_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records, projected to the staging schema."""
    return records.filter(col("broken_line").isNull()).drop("file_name", "broken_line")


def _build_glob_patterns(
    spark: SparkSession, drops: list[Drop], entities: Iterable[Entity]
) -> list[str]:
    return [
        drop.pattern(entity)
        for entity in entities
        for drop in drops
        if drop.has_files(spark, entity)
    ]


def _add_file_metadata(lines: DataFrame, drops: list[Drop]) -> DataFrame:
    return lines.selectExpr(
        "value AS line", *_file_key_exprs(drops), "_metadata.file_block_start AS block"
    )


def _file_key_exprs(drops: list[Drop]) -> list[str]:
    """Build SQL expressions for the drop date and name of a row's source file.

    A single drop supplies its own date, so its folder can have any name.
    """
    drop_date = (
        f"DATE '{drops[0].date}'"
        if len(drops) == 1
        else _drop_date_expr("_metadata.file_path")
    )
    name = _file_name_expr("_metadata.file_path")
    decoded_name = (
        f"IF(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
    )
    return [f"{drop_date} AS drop_date", f"{decoded_name} AS file_name"]


def _drop_date_expr(path: str) -> str:
    """Build a SQL expression that extracts the drop date from a file path.

    The file is either directly in the drop folder or one level down, in an entity subfolder.
    """
    suffixes = [f"substring_index({path}, '/', -{depth})" for depth in (2, 3)]
    when_clauses = [
        f"WHEN substring({s}, 5, 1) = '-' THEN try_cast(left({s}, 10) AS DATE)"
        for s in suffixes
    ]
    return f"CASE {' '.join(when_clauses)} END"


def _file_name_expr(path: str) -> str:
    suffix = f"substring_index({path}, '/', -2)"
    folder = f"substring_index({suffix}, '/', 1)"
    is_part_file = (
        f"endswith({folder}, '.csv') OR {folder} IN {tuple(e.name for e in ENTITIES)}"
    )
    return f"IF({is_part_file}, {suffix}, substring_index({suffix}, '/', -1))"


def _mark_headers(lines: DataFrame) -> DataFrame:
    """Replace the ``block`` column with an ``is_header`` flag.

    Spark's CSV reader can skip headers, but it also skips whitespace-only lines, which count as
    malformed records here. No SQL function can detect file boundaries within a task.
    """

    def add_header_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = 0
        for batch in filter(len, batches):
            hashes = batch["opening"].to_numpy()
            is_header = (hashes != 0) & (
                hashes != np.insert(hashes[:-1], 0, previous_hash)
            )
            previous_hash = hashes[-1]
            yield batch.drop_columns("opening").append_column(
                "is_header", pa.array(is_header)
            )

    first_block_hash = when(
        col("block") == 0, xxhash64(*FILE_KEY_COLUMNS).bitwiseOR(1)
    ).otherwise(0)
    return lines.select(
        "line", *FILE_KEY_COLUMNS, first_block_hash.alias("opening")
    ).mapInArrow(
        add_header_flag,
        "line string, drop_date date, file_name string, is_header boolean",
    )


def _parse_lines(lines: DataFrame, entities: Collection[Entity]) -> DataFrame:
    def build_entity_case(values: Iterable[object]) -> str:
        conditions = [f"startswith(file_name, '{entity.name}')" for entity in entities]
        return (
            f"CASE {' '.join(map('WHEN {} THEN {!r}'.format, conditions, values))} END"
        )

    field_counts = [len(entity.fields) for entity in entities]
    return (
        _mark_headers(lines)
        .withColumn("line", strip_carriage_return("line"))
        .filter("is_header OR line != ''")
        # Wrap the split in explode() so Spark does not re-evaluate it in every downstream filter.
        .withColumn("split", explode(array(split_fields("line"))))
        .withColumn(
            "fields",
            expr(f"IF(size(split) = {build_entity_case(field_counts)}, split, NULL)"),
        )
        .select(
            *FILE_KEY_COLUMNS,
            expr(f"{build_entity_case(entity.name for entity in entities)} AS entity"),
            *[
                parse_field(f"get(fields, {i})").alias(FIELD_COLUMNS[i])
                for i in range(max(field_counts))
            ],
            expr("IF(fields IS NULL AND NOT is_header, line, NULL) AS broken_line"),
            "is_header",
        )
    )


def _parse_records(lines: DataFrame, entity: Entity) -> DataFrame:
    alias_exprs = map("{} AS {}".format, FIELD_COLUMNS, entity.columns)
    return (
        _parse_lines(lines, [entity])
        .filter("NOT is_header")
        .selectExpr(*alias_exprs, *FILE_KEY_COLUMNS, "broken_line")
    )


def _build_entity_glob(entity: Entity) -> str:
    return f"{{{entity.name},{entity.name}*.csv}}"


def _escape_glob(location: str) -> str:
    return re.sub(_GLOB_CHARACTER, r"\\\g<0>", location)


def _parse_drop_date(name: str) -> date | None:
    return (
        date.fromisoformat(name) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name) else None
    )
