"""Daily refresh: atomically rebuild the warehouse from one drop of landing files.

Every refresh mode records its run in ``refresh_log``, one row per drop, with the rejection reason
(if any) and post-run warehouse metrics. Rerunning a drop is idempotent.

Each run is a single commit that scans the files once and casts the values once: typed tables are
written before validation and rolled back if a check fails. Log metrics are collected during those
writes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.measures import flagged_count, sum_money
from tallyhouse.operators import conform, quality
from tallyhouse.operators.stack import union_all
from tallyhouse.plans import staging
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, ENTITIES, Entity
from tallyhouse.sources.landing import Drop
from tallyhouse.sources.named_csv import read_csv_by_header
from tallyhouse.sources.store import PendingCommit, Snapshot, repartition_for_write
from tallyhouse.sources.tables import Tables, create_literal_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_LOG = "refresh_log"
LOADED = "loaded"
LOG_SCHEMA = (
    "drop_date date, outcome string, detail string, staged_rows bigint, customer_rows bigint, "
    "account_rows bigint, transaction_rows bigint, total_balance decimal(25,2), "
    "total_volume decimal(25,2), fraud_count bigint"
)
_MAX_FILES_IN_DETAIL = 10


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh run.

    ``detail`` explains why a drop was rejected. ``blocking`` maps each drop date to the number of
    invalid staged rows that block a bulk refresh. ``figures`` holds the metrics for the log entry.
    """

    drop_date: date
    outcome: str
    detail: str | None = None
    blocking: Mapping[date, int] = field(default_factory=dict)
    figures: Mapping[str, object] = field(default_factory=dict)

    @property
    def loaded(self) -> bool:
        return self.outcome == LOADED

    @property
    def log_entry(self) -> dict[str, object]:
        status = {
            "drop_date": self.drop_date,
            "outcome": self.outcome,
            "detail": self.detail,
        }
        return {**status, **self.figures}


@dataclass(frozen=True)
class CorrectionResult:
    """The refresh result for a corrected delivery and the number of staged rows it removed."""

    result: RefreshResult
    withdrawn_rows: int


class _RefreshRejected(Exception):
    """Raised to abort a run. Its args are the ``RefreshResult`` fields, starting at ``outcome``."""


def daily_refresh(
    spark: SparkSession,
    drop_location: str,
    warehouse_name: str,
    drop_date: date | None = None,
) -> RefreshResult:
    """Overwrite staging with a drop and, if validation passes, rebuild the warehouse from it.

    The outcome is ``loaded`` or the first check that failed: ``missing_file``, ``broken_record``,
    ``bad_value``, or ``bad_key`` for a null or duplicate primary key or an orphaned foreign key.
    """
    warehouse = Warehouse(spark, warehouse_name)
    drop = Drop.at(drop_location, drop_date)
    return _run_refresh(warehouse, drop, _replace_staging, _load_checked)


def refresh_with_inferred_schema(
    spark: SparkSession,
    drop_location: str,
    warehouse_name: str,
    drop_date: date | None = None,
) -> RefreshResult:
    """Run the daily refresh on CSV files with any column order and multiline quoted fields.

    Columns are matched by header name and staged with inferred types. An entity without a file
    keeps its existing staged rows. Any malformed file rejects the whole drop (``malformed_file``);
    otherwise the checks and outcomes of ``daily_refresh`` apply to all staged data.
    """
    warehouse = Warehouse(spark, warehouse_name)
    drop = Drop.at(drop_location, drop_date)
    return _run_refresh(warehouse, drop, _replace_staging_by_name, _load_checked)


def bulk_refresh(
    spark: SparkSession,
    drop_location: str,
    warehouse_name: str,
    drop_date: date | None = None,
) -> RefreshResult:
    """Append a drop to staging and rebuild the warehouse from all staged data.

    Duplicate and orphaned keys load as is. A missing file or corrupt record stages nothing
    (``load_failed``). A null key or invalid value in any staged drop leaves the warehouse
    unchanged (``transform_failed``) until ``correct_drop`` replaces that drop.
    """
    warehouse = Warehouse(spark, warehouse_name)
    drop = Drop.at(drop_location, drop_date)
    return _run_refresh(warehouse, drop, _append_to_staging, _load_unchecked)


def correct_drop(
    spark: SparkSession, warehouse_name: str, drop_date: date, delivery_location: str
) -> CorrectionResult:
    """Replace a drop's staged rows with a corrected delivery and rebuild as in ``bulk_refresh``.

    If the delivery has a missing file or corrupt record, the staged drop is left unchanged.
    """
    warehouse = Warehouse(spark, warehouse_name)
    prior_snapshot = warehouse.snapshot()
    partition_labels = [drop_date.isoformat()]
    result = _run_refresh(
        warehouse, Drop.at(delivery_location, drop_date), _restage, _load_unchecked
    )
    if result.outcome == "load_failed":
        return CorrectionResult(
            replace(result, blocking=count_invalid_rows_by_drop(prior_snapshot)), 0
        )
    removed_df = union_all(
        prior_snapshot.read(entity.staging_table, partition_labels).select()
        for entity in ENTITIES
    )
    return CorrectionResult(result, removed_df.count())


def count_invalid_rows_by_drop(tables: Tables) -> dict[date, int]:
    """Count staged rows with a null key or invalid value, grouped by drop date."""
    rejected_df = union_all(
        conform.get_rejected_rows(tables.staged(entity), entity).select("drop_date")
        for entity in ENTITIES
    )
    return dict(rejected_df.groupBy("drop_date").count().orderBy("drop_date").collect())


def read_refresh_log(snapshot: Snapshot) -> DataFrame:
    """Read ``refresh_log``, or return an empty DataFrame if the job has never run."""
    if REFRESH_LOG in snapshot.tables:
        return snapshot.read(REFRESH_LOG)
    return create_literal_df(snapshot.spark, [], LOG_SCHEMA)


def _run_refresh(
    warehouse: Warehouse,
    drop: Drop,
    stage: Callable[[PendingCommit, Drop], str | None],
    load: Callable[[PendingCommit], None],
) -> RefreshResult:
    with warehouse.change() as change:
        try:
            result_args = (LOADED, stage(change, drop))
            with change.attempt():
                load(change)
        except _RefreshRejected as exc:
            result_args = exc.args
            log.warning("drop %s refused as %s: %s", drop.date, *result_args[:2])
        result = RefreshResult(
            drop.date, *result_args, figures=_collect_metrics(change)
        )
        _append_refresh_log(change, result)
    return result


def _replace_staging(change: PendingCommit, drop: Drop) -> None:
    staging.clear_staging(change)
    corrupt_count = staging.stage_drops(change, [drop])
    if missing_detail := _describe_missing_files(change, drop):
        raise _RefreshRejected("missing_file", missing_detail)
    if corrupt_count:
        raise _RefreshRejected(
            "broken_record", f"{corrupt_count} broken lines; see {staging.BROKEN_LINES}"
        )


def _replace_staging_by_name(change: PendingCommit, drop: Drop) -> str | None:
    spark = change.spark
    parsed = read_csv_by_header(spark, [drop])
    delivered_entities = [
        entity for entity in ENTITIES if drop.has_files(spark, entity)
    ]
    entities_with_header = {
        name for (name,) in parsed.files.select("entity").distinct().collect()
    }
    errors = [
        f"{e.name}: only empty files"
        for e in delivered_entities
        if e.name not in entities_with_header
    ]
    malformed_files = parsed.malformed().orderBy("file_name").take(_MAX_FILES_IN_DETAIL)
    if errors := errors + [f"{row.file_name}: {row.fault}" for row in malformed_files]:
        raise _RefreshRejected("malformed_file", "; ".join(errors))
    staging.stage_inferred(change, parsed, delivered_entities)
    return _describe_missing_files(change, drop)


def _append_to_staging(change: PendingCommit, drop: Drop) -> None:
    if missing_detail := _describe_missing_files(change, drop):
        raise _RefreshRejected("load_failed", missing_detail)
    with change.attempt():
        if corrupt_count := staging.stage_drops(change, [drop]):
            raise _RefreshRejected("load_failed", f"{corrupt_count} broken lines")


def _restage(change: PendingCommit, drop: Drop) -> None:
    with change.attempt():
        staging.clear_staging(change, drop.date)
        _append_to_staging(change, drop)


def _describe_missing_files(change: PendingCommit, drop: Drop) -> str | None:
    missing_entities = staging.report_missing_entities(change.spark, drop)
    return (
        f"no CSV file for {', '.join(missing_entities)}" if missing_entities else None
    )


def _load_checked(change: PendingCommit) -> None:
    invalid_counts = _promote_staging(change, lambda entity: ~col("fits"))
    if errors := [
        f"{count} {e.name} with a misfit value"
        for e, count in invalid_counts.items()
        if count
    ]:
        raise _RefreshRejected("bad_value", "; ".join(errors))
    violations_df = quality.count_key_violations(
        {entity: change.read(entity.table) for entity in ENTITIES}
    )
    if errors := [
        f"{count} {violation}" for violation, count in sorted(violations_df.collect())
    ]:
        raise _RefreshRejected("bad_key", "; ".join(errors))


def _load_unchecked(change: PendingCommit) -> None:
    if any(
        _promote_staging(
            change, lambda entity: ~col("fits") | isnull(entity.key)
        ).values()
    ):
        invalid_counts = count_invalid_rows_by_drop(change)
        errors = [
            f"{count} rows of drop {drop_date} cannot load"
            for drop_date, count in invalid_counts.items()
        ]
        raise _RefreshRejected("transform_failed", "; ".join(errors), invalid_counts)


def _promote_staging(
    change: PendingCommit, is_invalid: Callable[[Entity], Column]
) -> dict[Entity, int]:
    """Cast all staged rows, overwrite the warehouse tables, and count invalid rows per entity."""

    def write_table(entity: Entity) -> int:
        observation = Observation()
        invalid_metric = count_if(is_invalid(entity)).alias("faulty")
        typed_df = conform.cast_with_validity_flag(change.staged(entity), entity)
        if change.tables[entity.table].partition_by:
            typed_df = repartition_for_write(change, entity.table, typed_df)
        change.replace(
            entity.table,
            typed_df.observe(
                observation, invalid_metric, *_build_metric_columns(entity)
            ).drop("fits"),
        )
        metrics = observation.get
        invalid_count = metrics.pop("faulty")
        change.note_totals(entity.table, metrics)
        return invalid_count

    return dict(
        zip(
            ENTITIES, map_concurrently(change.spark, write_table, ENTITIES), strict=True
        )
    )


def _build_metric_columns(entity: Entity) -> list[Column]:
    """Build a table's log metrics. Money is cast to string so commit metadata stores it exactly."""
    if entity is CUSTOMERS:
        return [F.count("*").alias("customer_rows")]
    if entity is ACCOUNTS:
        balance = sum_money("balance").cast("string").alias("total_balance")
        return [F.count("*").alias("account_rows"), balance]
    volume = sum_money("amount").cast("string").alias("total_volume")
    return [
        F.count("*").alias("transaction_rows"),
        volume,
        flagged_count().alias("fraud_count"),
    ]


def _collect_metrics(change: PendingCommit) -> dict[str, object]:
    """Collect post-run metrics. Only tables last written by another job need to be scanned."""
    metrics = {"staged_rows": sum(staging.get_staged_row_counts(change).values())}
    for entity in ENTITIES:
        if not change.tables[entity.table].totals:
            totals = (
                change.read(entity.table).agg(*_build_metric_columns(entity)).first()
            )
            change.note_totals(entity.table, totals.asDict())
        metrics |= change.tables[entity.table].totals
    return metrics


def _append_refresh_log(change: PendingCommit, result: RefreshResult) -> None:
    entry_df = create_literal_df(change.spark, [result.log_entry], LOG_SCHEMA)
    change.create(REFRESH_LOG, entry_df.schema, partition_by="drop_date")
    if change.tables[REFRESH_LOG].columns.keys() != set(entry_df.columns):
        change.replace(
            REFRESH_LOG, union_all([entry_df.limit(0), change.read(REFRESH_LOG)])
        )
    change.append(REFRESH_LOG, entry_df, replacing=[result.drop_date.isoformat()])
