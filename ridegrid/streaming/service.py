"""End-to-end streaming jobs that turn broker messages into snapshots or rendered map layers.

Both metrics come from a single stateful aggregation, so each message is read and parsed once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.layers import with_inverse_opacity, build_latest_layer
from ridegrid.operators.live import (
    compute_live_metrics,
    count_driver_minute_pings,
    with_cell_and_window,
)
from ridegrid.operators.snapshots import parse_snapshot_events
from ridegrid.parameters import require_path
from ridegrid.sources.brokers import MessageSource, read_order_stream, read_ping_stream
from ridegrid.sources.files import join_path
from ridegrid.sources.maps import LiveMapStore, get_map_file_path
from ridegrid.sources.snapshot_folders import (
    SnapshotWriter,
    read_file_event_stream,
    read_snapshots,
)
from ridegrid.streaming.feeds import parse_point_stream
from ridegrid.streaming.running import RunningJob, start_foreach_batch
from ridegrid.streaming.snapshot_watch import (
    site_maps,
    start_map_refresh,
    start_snapshot_stream,
)

_CELL_SCHEMA = (
    "metric string, window_start timestamp, geohash_code string, value double"
)


def start_live_metrics(
    source: MessageSource, topics: str, out: str, events: str | None = None
) -> RunningJob:
    """Write a ratio snapshot and a congestion snapshot for each ten-minute window.

    ``topics`` is a comma-separated list of driver topics. Snapshots are written to
    ``<out>/<metric>/<startup ms>-<window end ms>``. If an ``events`` directory is given, the job
    writes an event there for each completed snapshot, which ``start_map_refresh`` can consume.
    """
    out = require_path(out, "output folder")
    counts = _count_pings_per_minute(source, topics)
    spark = counts.sparkSession
    writer = SnapshotWriter(spark, out, time.time_ns() // 1_000_000, events)
    return start_foreach_batch(
        counts,
        out,
        lambda batch_df, _: writer.write(compute_live_metrics(batch_df)),
        lambda: read_snapshots(spark, out),
    )


def start_map_service(
    source: MessageSource, topics: str, out: str, map_dir: str
) -> RunningJob:
    """Write snapshots to ``out`` and refresh ``<map_dir>/maps/<metric>.txt`` as each one completes.

    The two stages share only the events in ``<out>/events``, so either can stop and resume
    independently. The job's ``read`` returns an audit report with one row per metric and window:
    the number of snapshot events, the number of cells ingested and their mean opacity, the map's
    path, and how many of the snapshot's rectangles are currently on the map.
    """
    map_dir = require_path(map_dir, "folder to draw into")
    events_dir = join_path(require_path(out, "output folder"), "events")
    spark = read_ping_stream(source, topics).sparkSession
    events = read_file_event_stream(spark, events_dir)
    metrics_job = start_live_metrics(source, topics, out, events_dir)
    refresh_job = start_map_refresh(events, map_dir, single_site=True)
    ingest_job = start_snapshot_stream(events, join_path(map_dir, "intake"))

    def build_audit_report() -> DataFrame:
        keys = ["metric", "window_start"]
        stored_events = spark.read.schema(events.schema).parquet(events_dir)
        ingested = with_inverse_opacity(ingest_job.read()).groupBy(*keys)
        map_path = F.format_string(get_map_file_path("%s"), "metric")
        current_maps = (
            refresh_job.read().select(*keys, map_path.alias("map_path")).distinct()
        )
        rendered_counts = (
            site_maps(spark, map_dir).statements().groupBy("map_path").count()
        )
        return (
            parse_snapshot_events(stored_events)
            .groupBy(*keys)
            .agg(F.count("*").alias("announcements"))
            .join(
                ingested.agg(F.count("*").alias("cells"), F.avg("opacity")),
                keys,
                "left",
            )
            .join(current_maps.join(rendered_counts, "map_path"), keys, "left")
            .select(
                *keys,
                "announcements",
                F.zeroifnull("cells").alias("cells"),
                F.col("avg(opacity)").alias("mean_opacity"),
                map_path.alias("map_path"),
                F.zeroifnull("count").alias("drawn_cells"),
            )
        )

    return RunningJob(
        metrics_job.queries + refresh_job.queries + ingest_job.queries,
        build_audit_report,
    )


def start_live_map(source: MessageSource, topics: str, out: str) -> RunningJob:
    """Keep one map layer per metric up to date in ``<out>``; see ``LiveMapStore``.

    Windows close in order, so each published layer is newer than the one it replaces.
    """
    out = require_path(out, "output folder")
    counts = _count_pings_per_minute(source, topics)
    map_store = LiveMapStore(counts.sparkSession, out, _CELL_SCHEMA)

    def publish_layers(batch_df: DataFrame, batch_id: int) -> None:
        layers = cells_to_geohashes(build_latest_layer(compute_live_metrics(batch_df)))
        map_store.publish(layers.withColumn("map_name", F.col("metric")), batch_id)

    return start_foreach_batch(counts, out, publish_layers, map_store.read)


def _count_pings_per_minute(source: MessageSource, topics: str) -> DataFrame:
    points = parse_point_stream(
        read_ping_stream(source, topics), read_order_stream(source)
    )
    return count_driver_minute_pings(with_cell_and_window(points))
