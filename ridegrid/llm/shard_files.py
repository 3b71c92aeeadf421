"""Directories of shard files written directly by tasks, on any filesystem that pyarrow supports.

Each task writes one file under a temporary name and renames it on completion. The name and content
depend only on the task's partition, so task retries are idempotent. Readers rely on the directory's
index, a Parquet table that Spark commits after all tasks have succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ridegrid.sources.files import HadoopFolder, join_path

INDEX_DIR = "index"


def resolve_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI, so that Spark and pyarrow resolve the same location."""
    return HadoopFolder(spark, directory).uri


def shard_name(prefix: str, extension: str) -> str:
    """Return the file name for the current task. Names sort in partition order."""
    return f"{prefix}-{TaskContext.get().partitionId():08d}.{extension}"


@contextmanager
def create_file(dir_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming a temporary file on success."""
    filesystem, directory = _resolve_filesystem(dir_uri)
    filesystem.create_dir(directory)
    temp_path = join_path(directory, f".{name}.{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, join_path(directory, name))


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped to avoid a copy."""
    filesystem, directory = _resolve_filesystem(dir_uri)
    path = join_path(directory, name)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def commit_index(entries: DataFrame, directory: str) -> None:
    """Write the index, triggering the tasks that write the files. Fails if an index exists."""
    entries.write.parquet(join_path(directory, INDEX_DIR))


def read_index(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(directory, INDEX_DIR))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri
