"""Parquet table store with atomic multi-table commits.

Overwriting a Parquet table deletes its data first, and overwrites of multiple tables are not
atomic. The store therefore follows write-audit-publish: Spark writes new rows to new folders, and
a small commit file then lists the folders that make up each table. Readers see the previous
snapshot until that file exists, so a failed job can be rerun without cleanup.

A store supports a single writer at a time. It never deletes data written by an earlier run;
superseded folders are reported by ``unused_folders``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyhouse.functions.sql_text import quoted_name
from tallyhouse.functions.times import start_of_day
from tallyhouse.schema import TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.tables import Tables, create_literal_df

_UNDATED_PARTITION = "undated"
# Folders written by this process. These are the only ones it is allowed to delete.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types and a mapping of data folders to partition labels.

    ``partition_by`` is a SQL expression that gives each row a non-null label of letters, digits
    and hyphens. Without it, the table is a single partition with an empty label. ``totals`` holds
    aggregates recorded by the job that wrote the rows; any later write invalidates them.
    """

    columns: dict[str, str]
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    totals: dict | None = None

    def holding(self, folders: dict[str, str]) -> StoredTable:
        """Return a copy with the given folders and no totals."""
        return StoredTable(self.columns, self.partition_by, folders)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted_name(name)} {dtype}" for name, dtype in self.columns.items()
        )


class Snapshot(Tables):
    """All tables as of one commit. ``marks`` tracks which inputs have been processed."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, StoredTable],
        marks: dict,
    ) -> None:
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def read(self, table: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the partitions with the given labels.

        Rows in ``<table>_corrections`` override rows with the same key (the first column).
        """
        base_df = self.read_uncorrected(table, labels)
        if not self.labels(get_corrections_table_name(table)):
            return base_df
        corrections_df = self.read(get_corrections_table_name(table))
        key = base_df.columns[0]
        unchanged_df = base_df.join(corrections_df.select(key), key, "left_anti")
        if labels is not None:
            corrections_df = corrections_df.filter(self.label(table).isin(list(labels)))
        return unchanged_df.unionByName(corrections_df)

    def read_uncorrected(
        self, table: str, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions without applying corrections."""
        metadata = self.tables[table]
        paths = [
            path
            for path, label in metadata.folders.items()
            if labels is None or label in labels
        ]
        return self._read_folders(metadata, paths)

    def transactions_since(self, start_date: date) -> DataFrame:
        """Return transactions on or after ``start_date``, pruning earlier monthly partitions."""
        table, labels = TRANSACTIONS.table, None
        if self.tables[table].partition_by == PARTITION_BY_TRANSACTION_MONTH:
            months = self.labels(table) | self.labels(get_corrections_table_name(table))
            labels = [
                month
                for month in months
                if start_date.isoformat()[:7] <= month != _UNDATED_PARTITION
            ]
        return self.read(table, labels).filter(
            col("transaction_date") >= start_of_day(start_date)
        )

    def labels(self, table: str) -> set[str]:
        """Return a table's partition labels, or an empty set if the table does not exist."""
        return (
            set(self.tables[table].folders.values()) if table in self.tables else set()
        )

    def _read_folders(
        self, metadata: StoredTable, folders: Collection[str]
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], metadata.ddl).limit(0)
        return self.spark.read.schema(metadata.ddl).parquet(*folders)

    def label(self, table: str) -> Column:
        """Return the expression that computes a row's partition label for the table."""
        return expr(self.tables[table].partition_by or "''").cast("string")

    def labels_of(self, table: str, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of ``rows`` under the table's partitioning."""
        return {
            label for (label,) in rows.select(self.label(table)).distinct().collect()
        }


class PendingCommit(Snapshot):
    """The uncommitted next snapshot of a store, with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    def __init__(self, store: TableStore, base: Snapshot) -> None:
        super().__init__(
            base.spark, base.version + 1, dict(base.tables), dict(base.marks)
        )
        self._store = store

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            table, StoredTable(_get_column_types(schema), partition_by)
        )

    @contextmanager
    def attempt(self) -> Iterator[None]:
        """Set a savepoint and roll back only this block's changes if it raises."""
        savepoint = dict(self.tables), dict(self.marks)
        try:
            yield
        except BaseException:
            self.tables, self.marks = savepoint
            raise

    def clear(self, table: str, labels: Collection[str] | None = None) -> None:
        """Truncate a table, or only the given partitions. No-op if the table does not exist."""
        if metadata := self.tables.get(table):
            dropped = self.labels(table) if labels is None else labels
            remaining = {
                path: label
                for path, label in metadata.folders.items()
                if label not in dropped
            }
            self.tables[table] = metadata.holding(remaining)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table's data and schema, preserving its partitioning by default."""
        if partition_by is None and table in self.tables:
            partition_by = self.tables[table].partition_by
        self.tables[table] = StoredTable(_get_column_types(rows.schema), partition_by)
        self.clear(get_corrections_table_name(table))
        self.append(table, rows)

    def append(
        self,
        table: str,
        rows: DataFrame,
        replacing: Collection[str] = (),
        **options: int,
    ) -> DataFrame:
        """Append rows, creating the table if needed and overwriting partitions in ``replacing``.

        ``options`` are passed to the Parquet writer. Returns the new rows, read back from storage.
        """
        self.create(table, rows.schema)
        metadata = self.tables[table]
        if dict(rows.dtypes) != metadata.columns:
            raise ValueError(
                f"{table} has the columns {metadata.columns}, not {dict(rows.dtypes)}"
            )
        if self.labels(get_corrections_table_name(table)):
            raise ValueError(
                f"fold the corrections of {table} in first; they could hide new rows"
            )
        new_folders = self._store.write_folders(
            table, rows, metadata.partition_by, **options
        )
        self.clear(table, replacing)
        self.tables[table] = metadata.holding(self.tables[table].folders | new_folders)
        return self._read_folders(metadata, new_folders)

    def distribute(
        self, rows: DataFrame, target_col: str, tables: Collection[str]
    ) -> None:
        """Append each row to the table named in its ``target_col`` column, in a single write.

        ``rows`` must contain the columns of all target tables; each table reads only its own.
        """
        when_clauses = " ".join(
            f"WHEN '{table}' THEN {self.tables[table].partition_by or repr('')}"
            for table in tables
        )
        partition_expr = (
            f"concat({target_col}, '.', CASE {target_col} {when_clauses} END)"
        )
        for path, name in self._store.write_folders(
            "distributed", rows, partition_expr
        ).items():
            table, _, label = name.partition(".")
            metadata = self.tables[table]
            self.tables[table] = metadata.holding(metadata.folders | {path: label})

    def merge_folders(
        self,
        table: str,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the given folders into one per partition, applying ``transform`` to the rows."""
        metadata = self.tables[table]
        remaining = {
            path: label
            for path, label in metadata.folders.items()
            if path not in folders
        }
        self.tables[table] = metadata.holding(remaining)
        self.append(table, transform(self._read_folders(metadata, folders)))

    def note_totals(self, table: str, totals: dict) -> None:
        """Record aggregates of a table's current rows in its metadata to avoid a later scan."""
        self.tables[table] = replace(self.tables[table], totals=totals)


class TableStore(Tables):
    """A set of versioned tables under one storage location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)

    def read(self, table: str) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def transactions_since(self, start_date: date) -> DataFrame:
        return self.snapshot().transactions_since(start_date)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Later commits do not affect it."""
        if version is None:
            version = self._latest_version()
        if not version:
            return Snapshot(self.spark, 0, {}, {})
        commit = json.loads(files.read_text(self.spark, self._commit_file(version)))
        tables = {
            name: StoredTable(**table) for name, table in commit["tables"].items()
        }
        return Snapshot(self.spark, version, tables, commit["marks"])

    @contextmanager
    def change(self) -> Iterator[PendingCommit]:
        """Commit all writes in the ``with`` block atomically, or none if the block raises.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        base = self.snapshot()
        pending = PendingCommit(self, base)
        yield pending
        if (pending.tables, pending.marks) != (base.tables, base.marks):
            self.commit(pending)

    def commit(self, pending: PendingCommit) -> None:
        """Publish a pending commit by creating its commit file."""
        tables = {name: asdict(table) for name, table in pending.tables.items()}
        commit_json = json.dumps({"tables": tables, "marks": pending.marks})
        files.create_text_file(
            self.spark, self._commit_file(pending.version), commit_json
        )

    def write_folders(
        self, table: str, rows: DataFrame, partition_by: str | None, **options: int
    ) -> dict[str, str]:
        """Write rows to new, uncommitted folders and return their paths and partition labels."""
        folder = f"{self.location}/tables/{table}/{uuid4().hex}"
        if partition_by is None:
            rows.write.options(**options).parquet(folder)
            new_folders = {folder: ""}
        else:
            labelled_df = rows.withColumn("part", expr(partition_by))
            labelled_df.write.options(**options).partitionBy("part").parquet(folder)
            new_folders = {
                e.path: e.name.removeprefix("part=") for e in self._partitions(folder)
            }
        _own_folders.update([folder, *new_folders])
        return new_folders

    def compact(self, table: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.change() as pending:
            pending.replace(
                table, repartition_for_write(pending, table, pending.read(table))
            )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by overwrites and failed runs.

        They are safe to delete when no writer is running and no reader holds an older snapshot.
        """
        used_paths = {
            path for table in self.snapshot().tables.values() for path in table.folders
        }
        used_parents = {path.rsplit("/", 1)[0] for path in used_paths}
        return [
            entry.path
            for table_dir in files.list_children(self.spark, f"{self.location}/tables")
            for write_dir in files.list_children(self.spark, table_dir.path)
            for entry in (
                self._partitions(write_dir.path)
                if write_dir.path in used_parents
                else [write_dir]
            )
            if entry.path not in used_paths
        ]

    def release_unused(self) -> list[str]:
        """Delete unused folders written by this process and return those left by earlier runs."""
        unused = set(self.unused_folders())
        to_delete = {folder for folder in list(_own_folders) if folder in unused}
        for folder in to_delete:
            fs, path = files.resolve_hadoop_path(self.spark, folder)
            fs.delete(path, True)
        _own_folders.difference_update(to_delete)
        return sorted(unused - to_delete)

    def _partitions(self, folder: str) -> list[files.FileEntry]:
        return files.list_children(self.spark, folder, "part=*")

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def repartition_for_write(snapshot: Snapshot, table: str, rows: DataFrame) -> DataFrame:
    """Rebalance rows to reduce the number of output files. Spark splits oversized partitions."""
    if snapshot.tables[table].partition_by is None:
        return rows.hint("rebalance")
    return (
        rows.withColumn("part", snapshot.label(table))
        .hint("rebalance", "part")
        .drop("part")
    )


def get_corrections_table_name(table: str) -> str:
    """Return the name of the table whose rows override ``table`` until they are merged into it."""
    return f"{table}_corrections"


def month_partition_expr(column: str) -> str:
    """Build a monthly ``partition_by`` expression, with a separate partition for null dates."""
    return f"coalesce(substring(CAST(CAST({column} AS DATE) AS STRING), 1, 7), '{_UNDATED_PARTITION}')"


PARTITION_BY_TRANSACTION_MONTH = month_partition_expr("transaction_date")
PARTITION_BY_DROP = f"coalesce(CAST(drop_date AS STRING), '{_UNDATED_PARTITION}')"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
