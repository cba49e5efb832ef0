"""File operations for any storage that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_children(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[FileEntry]:
    """List a folder's direct children that match a glob. A missing folder gives an empty list."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        map(_to_file_entry, fs.listStatus(path, glob_filter)),
        key=lambda entry: entry.path,
    )


def glob(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Iterate over the entries that match a glob, fetching them lazily from the JVM."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return map(_to_file_entry, fs.globStatus(path) or ())


def _to_file_entry(status: JavaObject) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.getLen(), status.isDirectory())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_total_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    temp_path = f"{location}.{uuid4().hex}.tmp"
    fs, path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
