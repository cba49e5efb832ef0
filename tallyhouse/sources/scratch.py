"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.tables import ParquetFolder

# One stack of cleanup callbacks for each active ``temporary_scratch`` block.
_cleanup_stacks: list[ExitStack] = []


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's folder in shared scratch storage."""
    app_id = spark.sparkContext.applicationId
    folder = f"{_get_scratch_root(spark)}/tallyhouse-{app_id}/{prefix}-{uuid4().hex}"
    if _cleanup_stacks:
        fs, path = files.resolve_hadoop_path(spark, folder)
        register_cleanup(lambda: fs.delete(path, True))
    return folder


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``temporary_scratch`` block, if any, exits."""
    if _cleanup_stacks:
        _cleanup_stacks[-1].callback(callback)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and databases created inside the block on exit.

    Results may be backed by these folders, so they must be saved or consumed within the block.
    """
    _cleanup_stacks.append(ExitStack())
    try:
        yield
    finally:
        _cleanup_stacks.pop().close()


def create_scratch_tables(spark: SparkSession, prefix: str) -> ParquetFolder:
    """Return a new, empty ``ParquetFolder`` in shared scratch storage."""
    return ParquetFolder(spark, new_scratch_path(spark, prefix))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet in scratch storage and read it back, so it is computed once.

    This truncates the lineage like ``checkpoint()``, but also allows column pruning downstream and
    gives the optimizer the actual table size when it chooses a join strategy.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
