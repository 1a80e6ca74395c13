"""Small-file I/O and commit markers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMMITS_FOLDER = "_commits"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and created in this run."""
    fs, hadoop_path = _resolve_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders committed by :func:`committing`."""
    return list_names(spark, f"{folder}/{_COMMITS_FOLDER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def committing(spark: SparkSession, folder: str, label: str) -> Iterator[str]:
    """Yield a new subfolder path and write its commit marker if the block succeeds.

    Each attempt uses a unique path and the marker is a single empty file. Nothing is renamed or
    deleted, so the commit is atomic even on object stores, and failed attempts don't affect readers.
    """
    name = f"{label}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{name}"
    write_bytes(spark, f"{folder}/{_COMMITS_FOLDER}/{name}", b"")
