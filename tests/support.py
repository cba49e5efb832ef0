"""Test helpers for building small tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.skew import MIN_INPUT_BYTES
from tallyhouse.schema import ENTITIES, TRANSACTIONS
from tallyhouse.sources.tables import create_literal_df

SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **{entity.staging_table: entity.staging_schema for entity in ENTITIES},
}

# Force small inputs through the large-input code paths: hot-key splitting and shuffle joins.
CLUSTER_PLAN_CONF = {MIN_INPUT_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def rows_moved(spark):
    """Yield counts of rows read, written and shuffled by the block's stages, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = {"read": 0, "written": 0, "shuffled": 0}
    first_stage_id = int(str(jvm_context.dagScheduler().nextStageId()))
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(
        first_stage_id, int(str(jvm_context.dagScheduler().nextStageId()))
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts["read"] += stage.inputRecords()
        row_counts["written"] += stage.outputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()


@contextmanager
def written_plans(spark):
    """Capture the physical plan of every DataFrame written inside the block."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan))
        yield plans


def run_selected_queries(request, spark, queries, data_dir, use_cluster_plans):
    """Concurrently run the queries needed by the module's selected tests.

    Return completed futures by query name. Each holds the DataFrame and its sorted rows,
    or the exception raised by that query.
    """

    def run_query(name):
        result_df = queries[name](spark, data_dir)
        return result_df, collect_sorted_rows(result_df)

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    }
    with configured(
        spark, CLUSTER_PLAN_CONF if use_cluster_plans else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


def july(day):
    return date(2024, 7, day)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return create_literal_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def make_txn(
    key,
    account="a",
    amount=1,
    at="2024-01-01",
    kind="Payment",
    merchant=None,
    fraud=False,
):
    """Build a typed transaction row."""
    timestamp = datetime.fromisoformat(at) if isinstance(at, str) else at
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (str(key), account, kind, decimal_amount, timestamp, merchant, fraud)


def make_staged_txn(
    key, drop=1, account="a", amount="1", at="2024-06-30", fraud="False"
):
    """Build a transaction row for the staging table."""
    return (key, account, "Payment", amount, at, None, fraud, july(drop))


def transactions(spark, rows):
    return create_df(spark, TRANSACTIONS.schema, rows)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sort_rows(rows):
    """Return the rows as tuples in a deterministic order, nulls first."""

    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(columns, rows, data_dir, sql):
    """Assert that columns and rows match the DuckDB result, with a small tolerance for floats only."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert columns == expected.columns
    assert rows == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
