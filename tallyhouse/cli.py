"""Load a banking warehouse and report on it. Every command is safe for a scheduler to retry."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    compaction,
    exchange,
    merge,
    rebuild,
    refresh,
    reports,
    staging,
)
from tallyhouse.queries import customers, fraud, loading, quality, reporting, stand_ins
from tallyhouse.schema import ENTITIES
from tallyhouse.sources import landing
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import temporary_scratch
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import (
    Warehouse,
    query_warehouse,
    read_warehouse,
    resolve_warehouse_location,
)
from tallyhouse.streaming.ingest import build_landing_ingest_job

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions, keyed by name."""
    return {
        name: function
        for module in (customers, fraud, loading, quality, reporting, stand_ins)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a drop of synthetic data."""
    exchange.generate_drop(
        spark,
        args.drop,
        args.customers,
        args.transactions,
        seed=args.seed,
        as_of=args.as_of,
    )


def _manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the CSV files in the landing zone."""
    return landing.build_landing_manifest(spark, args.archive)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh on a drop; exit with status 1 if the drop is rejected."""
    refresh_fn = refresh.bulk_refresh if args.bulk else refresh.daily_refresh
    _print_result(
        refresh_fn(spark, args.drop, _get_warehouse(spark, args).name, args.drop_date)
    )


def _refresh_inferred(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh on CSV files, allowing any column order and multiline quoted fields."""
    name = _get_warehouse(spark, args).name
    _print_result(
        refresh.refresh_with_inferred_schema(spark, args.drop, name, args.drop_date)
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Replace a staged drop with its corrected version and rebuild the warehouse."""
    name = _get_warehouse(spark, args).name
    _print_result(refresh.correct_drop(spark, name, args.drop_date, args.drop).result)


def _print_result(result: refresh.RefreshResult) -> None:
    message = f"drop {result.drop_date}: {result.outcome}"
    if result.detail:
        message += f" ({result.detail})"
    if not result.loaded:
        raise SystemExit(message)
    print(message)


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the archive's new files to staging."""
    warehouse = _get_warehouse(spark, args)
    staging.append_new_files(warehouse, args.archive)
    return staging.summarize_staging(warehouse.snapshot())


def _stage_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new files exported by other tools to staging, and list the malformed ones."""
    warehouse = _get_warehouse(spark, args)
    staging.append_exports(warehouse, args.archive)
    return warehouse.read(staging.MALFORMED_FILES)


def _stage_inferred(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite staging with a drop, inferring its schema."""
    warehouse = _get_warehouse(spark, args)
    drop = landing.Drop.at(args.drop, args.drop_date)
    return staging.load_inferred(warehouse, drop, line_breaks=args.line_breaks).columns


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove a drop from staging."""
    staging.unstage_drop(_get_warehouse(spark, args), args.drop_date)


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from staging, quarantining bad rows."""
    warehouse = _get_warehouse(spark, args)
    (rebuild.rebuild_with_valid_keys if args.valid_keys else rebuild.rebuild)(warehouse)
    return rebuild.summarize_load_outcomes(warehouse.snapshot())


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the transaction table from a whole archive."""
    rebuild.backfill_transactions(_get_warehouse(spark, args), args.archive)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge an entity's staged rows into its table."""
    merge.upsert(_get_warehouse(spark, args), _ENTITIES_BY_NAME[args.entity])


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections and compact fragmented monthly transaction partitions."""
    return compaction.compact_transactions(
        spark, _get_warehouse(spark, args).name, args.rows_per_file
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load an entity's files into a table store as they land."""
    job = build_landing_ingest_job(
        args.archive, TableStore(spark, args.output), _ENTITIES_BY_NAME[args.entity]
    )
    job.start(args.every).awaitTermination()


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store the dashboard's panels."""
    return reports.publish_dashboard(spark, args.warehouse, args.output, args.location)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the four management reports."""
    return reports.write_kpi_report(
        spark, args.warehouse, args.as_of, args.output, args.location
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an SQL query against the warehouse."""
    return query_warehouse(_tables(spark, args), args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet extracts."""
    query = get_named_queries()[args.query]
    date_kwargs = {
        name: args.day
        for name, parameter in inspect.signature(query).parameters.items()
        if args.day and isinstance(parameter.default, date)
    }
    return query(spark, args.data, **date_kwargs)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the warehouse tables as CSV."""
    return exchange.publish_landing_files(spark, _tables(spark, args), args.drop)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy staging to an SQL database."""
    exchange.export_staging(spark, _tables(spark, args), args.connection)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse tables from an SQL database."""
    exchange.import_warehouse(args.connection, _get_warehouse(spark, args))


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders of replaced tables and failed runs."""
    store = TableStore(
        spark, resolve_warehouse_location(spark, args.warehouse, args.location)
    )
    for folder in store.unused_folders():
        print(folder)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.location)


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    return read_warehouse(spark, args.warehouse, args.location)


def _connection(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> ArgumentParser:
    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arguments = {
        "warehouse": {"help": "name of the warehouse"},
        "drop": {"help": "folder of one drop"},
        "drop_date": {**date_options, "help": "date of a staged drop"},
        "archive": {"help": "folder of drops named yyyy-MM-dd"},
        "output": {"help": "location to write to"},
        "data": {"help": "folder of <table>.parquet extracts"},
        "statement": {"help": "an SQL query"},
        "entity": {"choices": list(_ENTITIES_BY_NAME)},
        "query": {
            "choices": sorted(get_named_queries()),
            "metavar": "query",
            "help": "%(choices)s",
        },
        "connection": {
            "type": _connection,
            "help": "JSON file with the JDBC url and options",
        },
        "--location": {
            "help": "where the warehouse lives, if the catalog does not know"
        },
        "--drop-date": {
            **date_options,
            "help": "default: the folder's name, or else today",
        },
        "--as-of": {**date_options, "default": date.today(), "help": "default: today"},
        "--day": {
            **date_options,
            "help": "the query's reporting day or cutoff, if it has one",
        },
        "--bulk": {
            "action": "store_true",
            "help": "append to staging and do not check keys",
        },
        "--valid-keys": {
            "action": "store_true",
            "help": "also reject repeated ids and orphans",
        },
        "--line-breaks": {
            "action": "store_true",
            "help": "let quoted fields span lines",
        },
        "--rows-per-file": {"type": int, "default": compaction.ROWS_PER_FILE},
        "--customers": {"type": int, "default": 500},
        "--transactions": {"type": int, "default": 5_000},
        "--seed": {"type": int, "default": stand_ins.SEED},
        "--every": {"help": "keep running with this interval, such as '1 minute'"},
        "--save": {
            "help": "write the result to this new Parquet location instead of showing it"
        },
    }
    commands = {
        _generate: "drop --customers --transactions --seed --as-of",
        _manifest: "archive --save",
        _refresh: "warehouse drop --location --drop-date --bulk",
        _refresh_inferred: "warehouse drop --location --drop-date",
        _correct: "warehouse drop_date drop --location",
        _stage: "warehouse archive --location",
        _stage_exports: "warehouse archive --location",
        _stage_inferred: "warehouse drop --location --drop-date --line-breaks",
        _withdraw: "warehouse drop_date --location",
        _rebuild: "warehouse --location --valid-keys",
        _backfill: "warehouse archive --location",
        _upsert: "warehouse entity --location",
        _compact: "warehouse --location --rows-per-file",
        _ingest: "archive entity output --every",
        _dashboard: "warehouse output --location",
        _report: "warehouse output --location --as-of",
        _sql: "warehouse statement --location --save",
        _query: "query data --day --save",
        _publish: "warehouse drop --location",
        _export: "warehouse connection --location",
        _import: "warehouse connection --location",
        _unused_folders: "warehouse --location",
    }
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_names in commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, save=None)
        for argument in argument_names.split():
            command.add_argument(argument, **arguments[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The session is configured by ``spark-submit`` or ``spark-defaults.conf``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tallyhouse").getOrCreate()
    with temporary_scratch(spark):
        result = args.run(spark, args)
        if args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(100, truncate=False)
    return 0
