"""Write and read snapshot directories at ``<root>/<metric>/<run_ms>-<end_ms>``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.operators.live import METRICS
from ridegrid.operators.snapshots import (
    WINDOW_MS,
    parse_snapshot_events,
    prefilter_snapshot_lines,
    format_snapshot_line,
    snapshot_rows,
)
from ridegrid.sources.files import (
    SUCCESS_MARKER,
    HadoopFolder,
    create_empty_df,
    join_path,
    literal_path,
    write_to_new_folder,
)
from ridegrid.sources.warehouse import SCHEMAS

_SUCCESS_MARKER_GLOB = f"*/*-*/{SUCCESS_MARKER}"


class SnapshotWriter:
    """Publish each metric window exactly once, as a directory of ``(cell,value)`` lines.

    Executors write all windows of a call to a staging directory. Each window is then moved into
    place and given a success marker, so a marker always indicates a complete snapshot. If an
    ``events`` directory is set, a ``CLOSE`` event for every marker is written there afterwards.

    After a crash, a stream's last batch is replayed as the first batch of the new run. To stay
    idempotent, the first call checks for existing windows and skips snapshots and events that
    have already been written.
    """

    def __init__(
        self, spark: SparkSession, root: str, run_ms: int, events: str | None = None
    ) -> None:
        self._root = HadoopFolder(spark, root)
        self._events = HadoopFolder(spark, events) if events else None
        self._run_ms = run_ms
        self._may_repeat = True

    def write(self, metrics_df: DataFrame) -> None:
        """Publish complete windows of ``metric``, ``window_start``, ``cell`` and ``value`` rows."""
        lines_df = metrics_df.select(
            "metric",
            F.format_string("%013d", F.unix_millis("window_start") + WINDOW_MS).alias(
                "end_ms"
            ),
            format_snapshot_line(CELLS.code(F.col("cell")), F.col("value")).alias(
                "line"
            ),
        ).hint("rebalance", "end_ms", "metric")
        staging_dir = self._root.fresh_name("_staging")
        try:
            write_to_new_folder(
                lines_df, self._root / staging_dir, "text", "end_ms", "metric"
            )
            markers = self._publish(self._root.find(f"{staging_dir}/end_ms=*/metric=*"))
        finally:
            self._root.discard(staging_dir)
        if self._events and markers:
            self._announce([self._root / marker for marker in markers])

    def _publish(self, staged_dirs: list[str]) -> list[str]:
        dirs_by_window = {
            tuple(part.split("=")[1] for part in d.split("/")[1:]): d
            for d in staged_dirs
        }
        markers = {}
        if self._may_repeat and dirs_by_window:
            end_ms_glob = _build_glob_alternation(
                end_ms for end_ms, _ in dirs_by_window
            )
            for marker in self._root.find(f"*/*-{end_ms_glob}/{SUCCESS_MARKER}"):
                metric, snapshot_dir, _ = marker.split("/")
                markers[snapshot_dir.split("-")[-1], metric] = marker
            self._may_repeat = False
        for metric in {metric for _, metric in dirs_by_window}:
            self._root.make(metric)
        for (end_ms, metric), staged_dir in dirs_by_window.items():
            if (end_ms, metric) not in markers:
                snapshot_dir = f"{metric}/{self._run_ms:013d}-{end_ms}"
                markers[end_ms, metric] = f"{snapshot_dir}/{SUCCESS_MARKER}"
                self._root.move(staged_dir, snapshot_dir)
                self._root.touch(markers[end_ms, metric])
        return [markers[window] for window in dirs_by_window]

    def _announce(self, marker_paths: list[str]) -> None:
        file_name = f"closed-{hashlib.sha256(repr(marker_paths).encode()).hexdigest()[:32]}.parquet"
        if not self._events.has(file_name):
            pq.write_table(
                _build_close_events(marker_paths), buffer := pa.BufferOutputStream()
            )
            self._events.put(file_name, buffer.getvalue().to_pybytes())


def read_file_event_stream(spark: SparkSession, events_dir: str) -> DataFrame:
    """Stream file system events from the Parquet files under ``events_dir``, recursively."""
    HadoopFolder(spark, events_dir).make(".")
    reader = spark.readStream.schema(SCHEMAS["file_events"]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(events_dir)


def create_events_from_markers(spark: SparkSession, root: str) -> DataFrame:
    """Create a ``CLOSE`` event per marker under ``root``, to backfill a site without events."""
    root_dir = HadoopFolder(spark, root)
    return spark.createDataFrame(
        _build_close_events(
            [root_dir / marker for marker in root_dir.find(_SUCCESS_MARKER_GLOB)]
        )
    )


def read_snapshot_lines(snapshots_df: DataFrame) -> DataFrame:
    """Read the numbered lines of the files in each snapshot's ``folder`` for a micro-batch.

    Spark needs the directory names to list the files, so they are collected to the driver as one
    glob per site and metric. A directory deleted after its event was emitted yields no lines.
    """
    spark = snapshots_df.sparkSession
    dir_name = F.substring_index("folder", "/", -1)
    dirs_df = snapshots_df.groupBy(F.concat_ws("/", "root", "metric")).agg(
        F.collect_set(dir_name)
    )
    return _read_lines(
        spark,
        {parent: _build_glob_alternation(names) for parent, names in dirs_df.collect()},
    )


def load_snapshots(
    snapshots_df: DataFrame, lines_df: DataFrame | None = None
) -> DataFrame:
    """Load the rows of distinct snapshots from ``lines_df`` if given, else from their files."""
    lines_df = (
        read_snapshot_lines(snapshots_df)
        if lines_df is None
        else prefilter_snapshot_lines(snapshots_df, lines_df)
    )
    return snapshot_rows(snapshots_df, lines_df)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read all completed snapshots under ``root`` in one scan joined to the success markers."""
    lines_df = _read_lines(spark, {join_path(root, metric): "." for metric in METRICS})
    metrics_df = snapshot_rows(
        parse_snapshot_events(create_events_from_markers(spark, root)), lines_df
    )
    return metrics_df.select("metric", "window_start", "geohash_code", "value")


def _build_glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join(sorted(set(names))) + "}"


def _build_close_events(paths: Sequence[str]) -> pa.Table:
    digests = (hashlib.sha256(path.encode()).digest() for path in paths)
    return pa.table(
        {
            "event_id": pa.array(
                [int.from_bytes(d[:8], signed=True) for d in digests], pa.int64()
            ),
            "event_ts": pa.array(
                [datetime.now(UTC)] * len(paths), pa.timestamp("us", "UTC")
            ),
            "event_type": pa.array(["CLOSE"] * len(paths), pa.string()),
            "file_path": pa.array(paths, pa.string()),
        }
    )


def _read_lines(spark: SparkSession, globs_by_parent: Mapping[str, str]) -> DataFrame:
    """Read lines from the snapshot directories matching the glob for each ``<root>/<metric>``."""
    parents = [HadoopFolder(spark, path) for path in globs_by_parent]
    parents = [
        parent for parent in parents if parent.find(globs_by_parent[parent.path])
    ]
    if not parents:
        return create_empty_df(spark, SCHEMAS["snapshot_lines"])
    uri_lookup = pa.table(
        {"uri": [p.uri for p in parents], "parent": [p.path for p in parents]}
    )
    paths = [
        join_path(literal_path(parent.path), globs_by_parent[parent.path])
        for parent in parents
    ]
    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        F.regexp_replace("_metadata.file_path", "/[^/]*/[^/]*$", "").alias("uri"),
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line_text"),
    )
    # A file has at most one line per cell of its site, so each window partition fits in one task.
    line_no = F.row_number().over(Window.partitionBy("file_path").orderBy("place"))
    return (
        lines_df.join(spark.createDataFrame(uri_lookup), "uri")
        .withColumn("file_path", F.concat_ws("/", "parent", "folder", "file_name"))
        .select("file_path", line_no.cast("bigint").alias("line_no"), "line_text")
    )
