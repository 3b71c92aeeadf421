"""Queries that replay archived messages through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_DAY, window_start
from ridegrid.operators.messages import has_record_id
from ridegrid.parameters import DRIVER_TOPICS
from ridegrid.plans.lineage import new_work_dir
from ridegrid.queries import inputs
from ridegrid.sources import brokers
from ridegrid.sources.brokers import ORDERS, PINGS
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.warehouse import read_table
from ridegrid.streaming import drivers, metrics, orders
from ridegrid.streaming.incident_watch import start_road_incident_detection
from ridegrid.streaming.running import append_to_table, get_period_start
from ridegrid.streaming.service import start_live_metrics


def ping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the driver topics and write the raw messages, partitioned by hour."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, keys=True)
    raw_pings = brokers.read_ping_stream(replay.inbox).filter(has_record_id())
    output_dir = new_work_dir(spark, "raw-pings")
    return replay.play(
        append_to_table(raw_pings, output_dir, get_period_start("record_ts"))
    )


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the order topic and write the raw messages, partitioned by hour."""
    replay = inputs.build_message_replay(spark, data_dir, ORDERS, keys=True)
    raw_orders = brokers.read_order_stream(replay.inbox).filter(has_record_id())
    output_dir = new_work_dir(spark, "raw-orders")
    return replay.play(
        append_to_table(raw_orders, output_dir, get_period_start("record_ts"))
    )


def live_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live metrics service end to end and read back its snapshots."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    output_dir = new_work_dir(spark, "live-metrics")
    return replay.play(start_live_metrics(replay.inbox, DRIVER_TOPICS, output_dir))


def stream_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply, demand and their ratio from the ping and order streams."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    output_dir = new_work_dir(spark, "ratio")
    return replay.play(
        metrics.start_ratio_stream(
            replay.stream(PINGS), replay.stream(ORDERS), output_dir
        )
    )


def stream_sliding_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply/demand ratio over a 10-minute window that slides every 2 minutes."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    output_dir = new_work_dir(spark, "sliding-ratio")
    job = metrics.start_sliding_ratio_stream(
        replay.stream(PINGS), replay.stream(ORDERS), output_dir
    )
    return replay.play(job)


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion index from the ping stream."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    output_dir = new_work_dir(spark, "congestion-index")
    return replay.play(
        metrics.start_congestion_stream(replay.stream(PINGS), output_dir)
    )


def stream_event_time_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion index by event time, dropping pings that arrive too late."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    output_dir = new_work_dir(spark, "event-time-congestion")
    return replay.play(
        metrics.start_event_time_congestion_stream(replay.stream(PINGS), output_dir)
    )


def stream_live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driver dwell time in each cell with the historical baseline for that hour."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    history = inputs.load_cell_times(spark, data_dir)
    output_dir = new_work_dir(spark, "slowdown")
    return replay.play(
        metrics.start_history_comparison(replay.stream(PINGS), history, output_dir)
    )


def stream_ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive typed pings, deduplicating replayed and resent messages."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    output_dir = new_work_dir(spark, "ping-archive")
    return replay.play(drivers.start_ping_archive(replay.stream(PINGS), output_dir))


def stream_driver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each driver's last known position."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    output_dir = new_work_dir(spark, "driver-positions")
    return replay.play(drivers.start_driver_positions(replay.stream(PINGS), output_dir))


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize driver pings to measure supply as time online."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    output_dir = new_work_dir(spark, "driver-sessions")
    return replay.play(drivers.start_driver_sessions(replay.stream(PINGS), output_dir))


def stream_area_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a driver enters or leaves a service area."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS)
    service_areas = read_table(spark, data_dir, "service_areas")
    output_dir = new_work_dir(spark, "crossings")
    return replay.play(
        drivers.start_area_crossings(replay.stream(PINGS), service_areas, output_dir)
    )


def stream_unserved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no driver in the same cell shortly before or after the order time."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    output_dir = new_work_dir(spark, "unserved-orders")
    job = orders.start_unserved_orders(
        replay.stream(PINGS), replay.stream(ORDERS), output_dir
    )
    return replay.play(job)


def stream_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for cells whose order count spikes above their trailing one-hour baseline."""
    replay = inputs.build_message_replay(spark, data_dir, ORDERS)
    output_dir = new_work_dir(spark, "demand-spikes")
    return replay.play(orders.start_demand_spikes(replay.stream(ORDERS), output_dir))


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents and road closures from road pings.

    The historical baseline excludes the last day unless it is the only day of data.
    """
    history = inputs.rides(spark, data_dir)
    day = F.unix_seconds(window_start("record_ts", SECONDS_PER_DAY))
    first_day, last_day = history.agg(F.min(day), F.max(day)).first()
    if first_day != last_day:
        history = history.filter(day < last_day)
    replay = ArchiveReplay.of_messages(rides=read_table(spark, data_dir, "road_pings"))
    output_dir = new_work_dir(spark, "incidents")
    return replay.play(
        start_road_incident_detection(replay.stream("rides"), history, output_dir)
    )
