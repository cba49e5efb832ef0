"""Read landing files by header name, to support CSV files written by other tools.

Columns may appear in any order, lines may end in LF or CRLF, a byte order mark is skipped, and
quoted fields may contain line breaks. Unlike Spark's ``multiLine`` reader, this still splits large
files across tasks: lines are read independently, and only those that open or close a multiline
quoted field are processed in file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions import csv_fields
from tallyhouse.operators.skew import skew_join
from tallyhouse.schema import ENTITIES, Entity
from tallyhouse.sources.landing import FILE_KEY_COLUMNS, Drop, read_lines
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class ParsedCsvFiles:
    """Parsed CSV files for all entities in a set of drops, produced by a single scan.

    ``files`` holds each non-empty file's ``entity``, ``header`` and ``fault``, which is null unless
    the file is malformed. ``rows`` holds each row's ``fields``, or null if they cannot be parsed.
    """

    files: DataFrame
    rows: DataFrame

    def malformed(self) -> DataFrame:
        """Return ``entity``, ``drop_date``, ``file_name`` and ``fault`` for each malformed file."""
        return self.files.dropna(subset="fault").select(
            "entity", *FILE_KEY_COLUMNS, "fault"
        )

    def well_formed(self) -> ParsedCsvFiles:
        """Return a copy that excludes the malformed files."""
        return ParsedCsvFiles(self.files.filter(isnull("fault")), self.rows)

    def records(
        self, entity: Entity, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Select ``columns`` and the file key from records whose field count matches the header.

        ``columns`` defaults to the entity's columns. A column is null for files whose header
        does not include it.
        """
        columns = entity.columns if columns is None else columns
        column_indices = [
            array_position("header", name).cast("int") - 1 for name in columns
        ]
        layouts = self.files.filter(col("entity") == entity.name).select(
            *FILE_KEY_COLUMNS,
            "header_line",
            size("header").alias("width"),
            array(*column_indices).alias("places"),
        )
        rows = self.rows.filter(col("file_name").startswith(entity.name))
        fields = [
            get("fields", col("places")[i]).alias(name)
            for i, name in enumerate(columns)
        ]
        return (
            skew_join(rows, layouts, FILE_KEY_COLUMNS, "inner")
            .filter("line_no > header_line AND size(fields) = width")
            .select(*fields, *FILE_KEY_COLUMNS)
        )


def read_csv_by_header(
    spark: SparkSession, drops: list[Drop], *, line_breaks: bool = True
) -> ParsedCsvFiles:
    """Parse and validate the drops' files. If ``line_breaks`` is false, each line is one row.

    Rows containing only spaces and tabs are skipped, and a file's first row is its header. A file's
    ``fault`` is the first that applies: ``bad_quote`` if a quoted field is unclosed or has trailing
    text, ``bad_header`` if the header does not list each of the entity's columns exactly once, or
    ``field_count`` if a record has more or fewer fields than the header.
    """
    lines = _add_line_numbers(read_lines(spark, drops, ENTITIES))
    rows = (_merge_multiline_records(lines) if line_breaks else lines).withColumn(
        "line", csv_fields.strip_carriage_return("line")
    )
    is_blank = col("line").rlike(r"\A[ \t]*\z")
    rows = (
        # Keep a blank first line, with a null line number, so files with no rows are detected.
        rows.filter(~is_blank | (col("line_no") == 0))
        .withColumn("split", csv_fields.split_fields("line"))
        .select(
            *FILE_KEY_COLUMNS,
            when(~is_blank, col("line_no")).alias("line_no"),
            csv_fields.parse_fields("split").alias("fields"),
        )
    )
    rows = materialize(rows, "csv-rows")
    field_count = when(isnotnull("line_no"), array_size("fields"))
    file_stats = rows.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min("line_no").alias("header_line"),
        min_by("fields", "line_no").alias("header"),
        bool_or(isnull("fields")).alias("has_bad_quote"),
        (F.min(field_count) < F.max(field_count)).alias("is_ragged"),
    )
    entity_pattern = "|".join(entity.name for entity in ENTITIES)
    file_stats = file_stats.withColumn(
        "entity", regexp_extract("file_name", f"^({entity_pattern})", 1)
    )
    return ParsedCsvFiles(
        materialize(file_stats.withColumn("fault", _file_error_reason()), "csv-files"),
        rows,
    )


def _file_error_reason() -> Column:
    def has_valid_header(entity: Entity) -> Column:
        matched_columns = F.filter("header", lambda name: name.isin(entity.columns))
        is_complete = array_sort(matched_columns) == lit(sorted(entity.columns))
        return when(col("entity") == entity.name, is_complete)

    return (
        when(col("has_bad_quote"), "bad_quote")
        .when(~coalesce(*map(has_valid_header, ENTITIES), lit(False)), "bad_header")
        .when(col("is_ragged"), "field_count")
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the zero-based position of each line in its file."""
    # Generated IDs are consecutive within a block. Materialize them so they are stable on retry.
    lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id()), "csv-lines"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("block")
    )
    offsets = (
        lines.groupBy(*FILE_KEY_COLUMNS, "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .select(
            *FILE_KEY_COLUMNS,
            "block",
            (cumulative_lines - 1 - col("last")).alias("shift"),
        )
    )
    return skew_join(
        lines, materialize(offsets, "csv-blocks"), [*FILE_KEY_COLUMNS, "block"], "inner"
    ).select(*FILE_KEY_COLUMNS, (col("serial") + col("shift")).alias("line_no"), "line")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the first line number.

    A record with an unclosed quote is left unmerged, so it fails to parse downstream.
    """
    multiline_index = materialize(_find_multiline_record_lines(lines), "csv-continued")
    if multiline_index.isEmpty():
        return lines
    join_keys = [*FILE_KEY_COLUMNS, "line_no"]
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    merged_records = (
        lines.join(multiline_index, join_keys)
        .groupBy(*FILE_KEY_COLUMNS, "first_line")
        .agg(array_join(sorted_lines, "\n").alias("line"))
        .withColumnRenamed("first_line", "line_no")
    )
    return lines.join(multiline_index, join_keys, "left_anti").unionByName(
        merged_records
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``first_line`` for every line that belongs to a multiline record.

    Each line is parsed twice, once starting outside quotes and once inside. This determines whether
    it preserves the quote state, toggles it, or resets it regardless of the previous state. If one
    parse fails, the other is used, since the file is malformed anyway if the failing one applies.
    """
    line, line_no = col("line"), col("line_no")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    transitions = (
        lines.filter(line.contains('"'))
        .withColumn("from_outside", csv_fields.has_unclosed_quote(line))
        .withColumn(
            "from_inside", csv_fields.has_unclosed_quote(concat(lit('"'), line))
        )
        .select(
            *FILE_KEY_COLUMNS,
            line_no,
            coalesce(from_outside == from_inside, lit(False)).alias("resets"),
            coalesce(from_outside, ~from_inside, lit(False)).alias("flips"),
        )
        .filter("resets OR flips")
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy(line_no)
    reset_window = Window.partitionBy(*FILE_KEY_COLUMNS, "resets_seen").orderBy(line_no)
    is_open = col("is_open")
    was_open = col("was_open")
    return (
        transitions.withColumn("resets_seen", count_if("resets").over(file_window))
        .withColumn("is_open", count_if("flips").over(reset_window) % 2 == 1)
        .withColumn("was_open", lag(is_open, 1, False).over(file_window))
        .withColumn(
            "first_line", F.max(when(is_open & ~was_open, line_no)).over(file_window)
        )
        .filter(was_open & ~is_open)
        .select(
            *FILE_KEY_COLUMNS,
            "first_line",
            explode(sequence("first_line", line_no)).alias("line_no"),
        )
    )
