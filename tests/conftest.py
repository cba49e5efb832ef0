import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.schema import ENTITIES
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.awkward import generate_edge_case_tables, generate_sparse_tables
from tests.support import CLUSTER_PLAN_CONF, configured, write_tables

# The tests run many tiny jobs, so fast JIT compilation matters more than peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight-saving time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.timezone=UTC {FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.ui.enabled", "false")
        # ``rows_moved`` needs every stage; above this limit Spark evicts even recent skipped stages.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture
def cluster_plans(spark):
    with configured(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sparse"), generate_sparse_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    table_names = [
        table for entity in ENTITIES for table in (entity.table, entity.staging_table)
    ]
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(table_names, [])
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)
