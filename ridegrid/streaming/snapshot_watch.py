"""Streaming jobs that consume file system events and ingest snapshots as they complete.

Each job reads the snapshot folders named in the events or, if ``lines`` is given, a table of their
contents with columns ``file_path``, ``line_no`` and ``line_text``. No job modifies its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.jobs.snapshot_history import SnapshotHistory
from ridegrid.operators.cells import geohashes_to_cells
from ridegrid.operators.layers import build_metric_layer
from ridegrid.operators.snapshots import SITE_METRIC_KEYS, parse_snapshot_events
from ridegrid.parameters import require_path
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.files import join_path
from ridegrid.sources.maps import LiveMapStore
from ridegrid.sources.snapshot_folders import load_snapshots
from ridegrid.sources.tables import AppendTable
from ridegrid.streaming.running import RunningJob, start_foreach_batch

_LINE_SCHEMA = "window_start timestamp, file_path string, line_no bigint, geohash_code string, value double"


def start_snapshot_stream(
    events: DataFrame, out: str, lines: DataFrame | None = None
) -> RunningJob:
    """Append each completed snapshot once to ``<out>/table``, with metadata parsed from its path.

    Events are deduplicated by folder with no watermark, since a duplicate can arrive at any time.
    """
    schema = f"root string, metric string, run_ms bigint, {_LINE_SCHEMA}"
    table = AppendTable(events.sparkSession, join_path(out, "table"), schema)
    return start_foreach_batch(
        parse_snapshot_events(events).dropDuplicates(["folder"]),
        out,
        lambda snapshots, batch_id: table.write(
            load_snapshots(snapshots, lines), batch_id
        ),
        table.read,
    )


def start_history_upsert(
    events: DataFrame, out: str, lines: DataFrame | None = None
) -> RunningJob:
    """Upsert completed snapshots into the ``SnapshotHistory`` at ``<out>/table``."""
    history = SnapshotHistory(events.sparkSession, join_path(out, "table"))
    return start_foreach_batch(
        parse_snapshot_events(events),
        out,
        lambda snapshots, _: history.load(snapshots, lines),
        history.read,
    )


def site_maps(spark: SparkSession, draw: str) -> LiveMapStore:
    """Return the map store that ``start_map_refresh`` maintains in the ``draw`` directory."""
    return LiveMapStore(spark, draw, f"root string, metric string, {_LINE_SCHEMA}")


def start_map_refresh(
    events: DataFrame,
    draw: str,
    lines: DataFrame | None = None,
    single_site: bool = False,
) -> RunningJob:
    """Refresh each site's two maps in ``draw`` from its latest snapshot; see ``LiveMapStore``.

    The latest completed snapshot is kept in streaming state, so a late event for an older snapshot
    never rolls a map back, even after a restart, and a duplicate event does not trigger a refresh.
    With ``single_site``, maps are named by metric only.
    """
    draw = require_path(draw, "folder to draw into")
    map_store = site_maps(events.sparkSession, draw)
    # current_timestamp() is constant within a micro-batch, even when it is replayed after a crash.
    latest = F.max(
        F.struct("window_start", "run_ms", "folder", (-F.col("batch")).alias("since"))
    )
    map_name = F.col("metric") if single_site else _build_map_name()
    updates = (
        parse_snapshot_events(events)
        .withColumn("batch", F.unix_micros(F.current_timestamp()))
        .groupBy(*SITE_METRIC_KEYS)
        .agg(latest.alias("newest"), F.max("batch").alias("batch"))
        .filter(F.col("newest.since") == -F.col("batch"))
        .select(*SITE_METRIC_KEYS, "newest.*", map_name.alias("map_name"))
    )

    def publish_layers(snapshots: DataFrame, batch_id: int) -> None:
        cells = checkpoint(geohashes_to_cells(load_snapshots(snapshots, lines))).dropna(
            subset=["cell"]
        )
        empty_maps = snapshots.join(
            cells.select("map_name").distinct(), "map_name", "left_anti"
        )
        map_store.publish(
            build_metric_layer(cells).unionByName(empty_maps, allowMissingColumns=True),
            batch_id,
        )

    return start_foreach_batch(
        updates, draw, publish_layers, map_store.read, mode="update"
    )


def _build_map_name() -> Column:
    """Build a map's folder name from its metric, sanitized root suffix and a hash for uniqueness."""
    root_suffix = F.right(F.regexp_replace("root", "[^A-Za-z0-9]+", "_"), F.lit(64))
    return F.concat_ws(
        "-", "metric", root_suffix, F.left(F.sha2("root", 256), F.lit(24))
    )
