"""File system utilities that work on any storage Spark can write to."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.session import with_settings

SUCCESS_MARKER = "_SUCCESS"

# File creation has a fixed overhead, so parallelize even small writes across all cores.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a directory, ignoring its trailing slash if present."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters in a path for APIs that expect a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, for use when there are no files to read."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def write_to_new_folder(
    df: DataFrame, path: str, file_format: str, *partition_by: str, **options: str
) -> None:
    """Write a DataFrame, partitioned by the given columns, to a directory that must not exist."""
    writer = with_settings(df, SMALL_WRITE_SETTINGS).write.options(**options)
    writer.partitionBy(*partition_by).save(path, file_format)


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._hadoop("fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.path).getFileSystem(hadoop_conf)
        # On local mounts, skip checksums for small files: a file and its checksum file cannot be
        # renamed atomically.
        self._mounted = self._system.getUri().getScheme() == "file"
        self._plain = self._system.getRawFileSystem() if self._mounted else self._system
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return join_path(self.path, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format Spark uses for ``_metadata.file_path``."""
        qualified_path = self._system.makeQualified(self._new_path(self.path))
        return self._new_path(qualified_path.toString()).toUri().toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/_SUCCESS``."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(
            self._new_path(join_path(literal_path(self.path), pattern))
        )
        if not statuses:
            return []
        # Fetch all matches as one string to avoid a Py4J round trip per path.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def make(self, name: str) -> None:
        self._system.mkdirs(self._new_path(self / name))

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._plain.create(self._new_path(self / name), False).close()

    def put(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._plain.create(self._new_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.swap_in(temp_name, name)

    def swap_in(self, name: str, target_name: str) -> None:
        """Atomically rename a file over ``target_name``, so readers see the old or new content."""
        source = self._new_path(self / name)
        target = self._new_path(self / target_name)
        if not self._mounted:
            overwrite_option = self._hadoop("fs.Options$Rename").OVERWRITE
            rename_options = self._jvm.java.lang.reflect.Array.newInstance(
                overwrite_option.getClass(), 1
            )
            rename_options[0] = overwrite_option
            fs_uri = self._system.getUri()
            hadoop_conf = self._system.getConf()
            file_context = self._hadoop("fs.FileContext").getFileContext(
                fs_uri, hadoop_conf
            )
            file_context.rename(source, target, rename_options)
        elif not self._plain.rename(source, target):
            raise OSError(f"cannot move {self / name} to {self / target_name}")

    def move(self, name: str, target_name: str) -> None:
        """Move a file or directory into an existing parent; fail if the target exists."""
        source = self._new_path(self / name)
        target = self._new_path(self / target_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot move {self / name} to {self / target_name}")

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and record it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def made(self, name: str) -> bool:
        """Return whether the name was generated by this instance's ``fresh_name``."""
        return name in self._own

    def discard(self, name: str) -> None:
        """Delete a subdirectory named by this instance's ``fresh_name``; reject any other name."""
        if not self.made(name):
            raise PermissionError(f"{self / name} was not made by this run")
        self._own.remove(name)
        self._system.delete(self._new_path(self / name), True)

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")
