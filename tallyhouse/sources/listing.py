"""Recursive file listing, distributed across the executors.

Spark's file sources skip empty files and names that start with a dot or an underscore, so tasks
query the file system directly through PyArrow. It supports local folders, HDFS, S3, GCS and Azure,
using credentials from the executor environment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources import files

_ENTRY_SCHEMA = "path string, is_file boolean, size_bytes bigint"
_ENTRIES_PER_BATCH = 10_000


def list_files_recursively(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``size_bytes`` of all files under a folder; empty if it is missing.

    A single task lists the top level, then the subfolders are repartitioned and listed in parallel.
    Files in hidden folders, which hold incomplete or replaced deliveries, are excluded.
    """
    uri = quote(
        files.qualify_path(spark, location).replace("s3a://", "s3://", 1), safe=":/@"
    )

    def to_record_batches(entries: Iterator) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                {
                    "path": [entry.path for entry in chunk],
                    "is_file": [entry.is_file for entry in chunk],
                    "size_bytes": [entry.size or 0 for entry in chunk],
                }
            )

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        return to_record_batches(
            iter(fs.get_file_info(FileSelector(root, allow_not_found=True)))
        )

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def is_file_in_visible_folder(entry) -> bool:
            folders = entry.path.removeprefix(root).split("/")[:-1]
            return entry.is_file and not any(
                name.startswith(("_", ".")) for name in folders
            )

        for batch in batches:
            yield batch.filter(batch["is_file"])
            for folder in (
                row["path"] for row in batch.to_pylist() if not row["is_file"]
            ):
                descendants = fs.get_file_info(
                    FileSelector(folder, True, recursive=True)
                )
                yield from to_record_batches(
                    filter(is_file_in_visible_folder, descendants)
                )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, _ENTRY_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, col("path")
    )
    return repartitioned_df.mapInArrow(expand_subfolders, _ENTRY_SCHEMA).drop("is_file")
