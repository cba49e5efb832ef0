"""The warehouse: a table store registered as a database in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.sql_text import quoted_name, quote_string_literal
from tallyhouse.schema import ENTITIES, TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.scratch import register_cleanup, new_scratch_path
from tallyhouse.sources.store import (
    PARTITION_BY_DROP,
    PARTITION_BY_TRANSACTION_MONTH,
    PendingCommit,
    Snapshot,
    StoredTable,
    TableStore,
    get_corrections_table_name,
)
from tallyhouse.sources.tables import CatalogDatabase, ParquetFolder, Tables


class Warehouse(TableStore):
    """A named database with the three warehouse tables and the three staging tables.

    Opening it creates any missing objects and preserves existing rows. Only the single writer
    should do so; readers use ``read_warehouse``. ``location`` defaults to the catalog's location
    for the database. Transactions are partitioned by month and staging tables by drop date.

    Any SQL client can read ``<name>.<table>``. Each is a view that filters the external table
    ``<table>_folders`` to the folders listed in the shared ``published`` view. Altering that view
    after a commit switches all tables in a single catalog operation.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        super().__init__(spark, create_database(spark, name, location))
        self.name = name
        self._published = f"{name}.published"
        self._registered = self._tables_in_catalog()
        with self.change() as pending:
            for entity in ENTITIES:
                partition_by = (
                    PARTITION_BY_TRANSACTION_MONTH if entity is TRANSACTIONS else None
                )
                pending.create(entity.table, entity.schema, partition_by)
                pending.create(
                    entity.staging_table, entity.staging_schema, PARTITION_BY_DROP
                )
        self._publish(self.snapshot())

    def load(self, dfs: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite tables without validation, e.g. for an initial full load."""
        with self.change() as pending:
            map_concurrently(
                self.spark, lambda table: pending.replace(table, dfs[table]), dfs
            )

    def release_unused(self) -> list[str]:
        """Drop stale catalog partitions from any run, then delete this process's unused folders."""
        for table, metadata in self.snapshot().tables.items():
            backing_table = f"{self.name}.{table}_folders"
            partitions = self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
            registered = {
                unquote(spec.removeprefix("folder=")) for (spec,) in partitions
            }
            if stale := registered - set(map(self._relative, metadata.folders)):
                # The table is external, so dropping partitions does not delete files.
                specs = ", ".join(
                    f"PARTITION (folder = {quote_string_literal(name)})"
                    for name in stale
                )
                self.spark.sql(f"ALTER TABLE {backing_table} DROP IF EXISTS {specs}")
        return super().release_unused()

    def commit(self, pending: PendingCommit) -> None:
        """Commit to the store, then publish the new snapshot to the catalog."""
        super().commit(pending)
        self._publish(pending)

    def _tables_in_catalog(self) -> dict[str, StoredTable]:
        """Return the published tables, which lag the store if a run failed before publishing."""
        if not self.spark.catalog.tableExists(self._published):
            self.spark.sql(f"CREATE VIEW {self._published} AS {self._listing([], 0)}")
            return {}
        version = self.spark.table(self._published).first().version
        return (
            self.snapshot(version).tables if version <= self._latest_version() else {}
        )

    def _publish(self, snapshot: Snapshot) -> None:
        if snapshot.tables == self._registered:
            return
        declared_tables = set()
        for table, metadata in snapshot.tables.items():
            registered = self._registered.get(table)
            if registered is None or registered.ddl != metadata.ddl:
                self._declare(table, metadata)
                declared_tables.add(table)
                registered = metadata.holding({})
            self._add_folders(
                table, metadata.folders.keys() - registered.folders.keys()
            )
        for table in snapshot.tables:
            if not declared_tables.isdisjoint(
                [table, get_corrections_table_name(table)]
            ):
                view_sql = self._view(table, snapshot.tables)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name}.{table} AS {view_sql}"
                )
        paths = [
            path for metadata in snapshot.tables.values() for path in metadata.folders
        ]
        self.spark.sql(
            f"ALTER VIEW {self._published} AS {self._listing(paths, snapshot.version)}"
        )
        self._registered = dict(snapshot.tables)

    def _listing(self, paths: list[str], version: int) -> str:
        names = ", ".join(quote_string_literal(self._relative(path)) for path in paths)
        return f"VALUES (CAST(array({names}) AS ARRAY<STRING>), {version}) AS t(folders, version)"

    def _add_folders(self, table: str, paths: set[str]) -> None:
        specs = " ".join(
            f"PARTITION (folder = {quote_string_literal(self._relative(path))}) LOCATION {quote_string_literal(path)}"
            for path in paths
        )
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table}_folders ADD IF NOT EXISTS {specs}"
            )

    def _declare(self, table: str, metadata: StoredTable) -> None:
        backing_table = f"{self.name}.{table}_folders"
        schema = StructType.fromDDL(f"{metadata.ddl}, folder string")
        if (
            self.spark.catalog.tableExists(backing_table)
            and self.spark.table(backing_table).schema != schema
        ):
            # The table is external, so dropping it does not delete files.
            self.spark.sql(f"DROP TABLE {backing_table}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY (folder) LOCATION {quote_string_literal(f'{self.location}/tables/{table}')}"
        )

    def _view(self, table: str, tables: Mapping[str, StoredTable]) -> str:
        columns = [quoted_name(name) for name in tables[table].columns]
        base_sql = (
            f"SELECT {', '.join(columns)} FROM {self.name}.{table}_folders "
            f"WHERE array_contains((SELECT folders FROM {self._published}), folder)"
        )
        if get_corrections_table_name(table) not in tables:
            return base_sql
        corrections_sql = self._view(get_corrections_table_name(table), tables)
        unchanged_sql = f"({base_sql}) stored ANTI JOIN ({corrections_sql}) corrections USING ({columns[0]})"
        return f"SELECT * FROM {unchanged_sql} UNION ALL {corrections_sql}"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.location}/tables/")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, uniquely named warehouse in the shared scratch space."""
    return Warehouse(spark, _create_scratch_database(spark))


def _create_scratch_database(spark: SparkSession) -> str:
    name = f"scratch_{uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    register_cleanup(lambda: spark.sql(f"DROP DATABASE {name} CASCADE"))
    return name


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a catalog database if it does not exist and return its location."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database name")
    location_clause = (
        f"LOCATION {quote_string_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}")
    actual_location = _get_database_location(spark, name)
    if location and actual_location != files.qualify_path(spark, location):
        raise ValueError(f"database {name} already exists at {actual_location}")
    return actual_location


def register_folder_as_database(folder: ParquetFolder) -> str:
    """Create a database of external tables over a folder's warehouse data and return its name."""
    spark = folder.spark
    name = _create_scratch_database(folder.spark)
    for entity in ENTITIES:
        path = files.qualify_path(spark, folder.path(entity.table))
        spark.sql(
            f"CREATE TABLE {name}.{entity.table} ({entity.schema.toDDL()}) "
            f"USING parquet LOCATION {quote_string_literal(path)}"
        )
    return name


def read_warehouse(
    spark: SparkSession, name: str, location: str | None = None
) -> Tables:
    """Open a database for reading. A warehouse is pinned to its latest snapshot.

    Does not modify the store or the catalog. Raises ``ValueError`` if the name is unknown.
    """
    snapshot = TableStore(
        spark, resolve_warehouse_location(spark, name, location)
    ).snapshot()
    if snapshot.version:
        return snapshot
    if location or not spark.catalog.databaseExists(name):
        raise ValueError(f"there is no warehouse named {name}")
    return CatalogDatabase(spark, name)


def resolve_warehouse_location(
    spark: SparkSession, name: str, location: str | None = None
) -> str:
    """Return ``location`` if given, otherwise the database's existing or default location."""
    if location:
        return location
    if spark.catalog.databaseExists(name):
        return _get_database_location(spark, name)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.lower()}.db"


def query_warehouse(
    tables: Tables, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query against ``dim_customers``, ``dim_accounts`` and ``fact_transactions``.

    The names are bound as CTEs for this statement only, so session views are unaffected.
    ``parameters`` binds ``:name`` markers. Invalid SQL and non-query statements raise an
    exception.
    """
    dfs = {entity.table: tables.read(entity.table) for entity in ENTITIES}
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in dfs)
    escaped_query = (
        statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    spark = next(iter(dfs.values())).sparkSession
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", dict(parameters or {}), **dfs
    )


def _get_database_location(spark: SparkSession, name: str) -> str:
    return files.qualify_path(
        spark, unquote(spark.catalog.getDatabase(name).locationUri)
    )
