"""Queries that write, read and stream the metric snapshots produced by live sites."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import cells, snapshots
from ridegrid.plans.lineage import new_work_dir, checkpoint
from ridegrid.queries import inputs
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.snapshot_folders import SnapshotWriter, read_snapshots
from ridegrid.sources.warehouse import read_table
from ridegrid.streaming import snapshot_watch
from ridegrid.streaming.running import RunningJob


def _read_completed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_snapshot_events(read_table(spark, data_dir, "file_events"))


def _replay_file_events(
    spark: SparkSession, data_dir: str, start: Callable[..., RunningJob], job_name: str
) -> DataFrame:
    replay = ArchiveReplay.of_file_events(read_table(spark, data_dir, "file_events"))
    lines = read_table(spark, data_dir, "snapshot_lines")
    return replay.play(
        start(replay.stream("events"), new_work_dir(spark, job_name), lines)
    )


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshot directories for both metrics from archived messages and read them back."""
    root = new_work_dir(spark, "snapshots")
    writer = SnapshotWriter(spark, root, run_ms=time.time_ns() // 1_000_000)
    writer.write(inputs.live_metrics(spark, data_dir))
    return read_snapshots(spark, root)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the geohash and value from each well-formed snapshot line."""
    return snapshots.parse_snapshot_lines(read_table(spark, data_dir, "snapshot_lines"))


def locate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each distinct geohash in the snapshots."""
    return cells.add_cell_bounds(
        snapshot_scan(spark, data_dir).select("geohash_code").distinct()
    )


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each snapshot as it completes, adding metadata parsed from its path."""
    return _replay_file_events(
        spark, data_dir, snapshot_watch.start_snapshot_stream, "snapshot-rows"
    )


def map_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each site's two map layers whenever a newer snapshot completes."""
    return _replay_file_events(
        spark, data_dir, snapshot_watch.start_map_refresh, "site-maps"
    )


def snapshot_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into one history table, where a rerun replaces the earlier batch."""
    return _replay_file_events(
        spark, data_dir, snapshot_watch.start_history_upsert, "snapshot-history"
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges for which a site has no completed snapshot."""
    return snapshots.find_snapshot_gaps(_read_completed_snapshots(spark, data_dir))


def layer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed between consecutive snapshots so clients can fetch only the deltas."""
    latest_runs = checkpoint(
        snapshots.select_latest_runs(_read_completed_snapshots(spark, data_dir))
    )
    snapshot_rows = snapshots.snapshot_rows(
        latest_runs, read_table(spark, data_dir, "snapshot_lines")
    )
    return snapshots.layer_changes(
        checkpoint(snapshots.deduplicate_snapshot_values(snapshot_rows))
    )
