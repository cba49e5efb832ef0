from types import SimpleNamespace

import pytest

from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, new_scratch_path, temporary_scratch
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.sources.warehouse import (
    register_folder_as_database,
    create_scratch_warehouse,
)


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "links").startswith(
        "hdfs:///shared/tallyhouse-app-1/links-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "links")


def test_temporary_scratch_removes_only_directories_created_in_context(spark):
    existing_df = materialize(spark.range(3), "outside")
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(3), "inside").inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert existing_df.count() == 3


def test_temporary_scratch_drops_databases_but_preserves_external_files(
    spark, awkward_dir
):
    tables = ParquetFolder(spark, awkward_dir)
    with temporary_scratch(spark):
        database_names = [
            create_scratch_warehouse(spark).name,
            register_folder_as_database(tables),
        ]
    assert not any(map(spark.catalog.databaseExists, database_names))
    assert tables.customers.count() > 0
