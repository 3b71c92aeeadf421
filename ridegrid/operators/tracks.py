"""Build clean, time-ordered driver tracks and derive movement metrics from them.

Many devices can share one driver id, so no step sorts all of a driver's rows. Tracks are
partitioned into time buckets; with at most one point per millisecond, bucket size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    is_clock_within,
    floor_div,
    window_start,
)
from ridegrid.functions.grid import CELLS
from ridegrid.functions.sphere import great_circle_metres, is_valid_coordinate
from ridegrid.operators.cells import assign_cells
from ridegrid.plans.ordered import with_previous

TRACK_BUCKET_MS = 15 * SECONDS_PER_MINUTE * 1000
MAX_CLOCK_ERROR_SECONDS = SECONDS_PER_HOUR
MAX_STEP_SECONDS = 300
MAX_SPEED = 50.0
STANDSTILL_SPEED = 1.0
MPS_TO_KMH = 3.6


def is_plausible_ping() -> Column:
    """Return whether a ping has a valid GPS fix and its clock skew is within tolerance."""
    lon, lat = F.col("lon"), F.col("lat")
    has_fix = is_valid_coordinate(lon, lat) & ((lon != 0) | (lat != 0))
    return has_fix & is_clock_within(
        F.col("ts_ms"), F.col("record_ts"), MAX_CLOCK_ERROR_SECONDS
    )


def is_driving_step() -> Column:
    """Return whether the step ending at a track point is within the duration and speed limits."""
    return (F.col("step_seconds") <= MAX_STEP_SECONDS) & (F.col("speed") <= MAX_SPEED)


def clean_track_points(pings: DataFrame) -> DataFrame:
    """Deduplicate plausible pings by driver and device timestamp, keeping the first to arrive."""
    return (
        pings.filter(is_plausible_ping())
        .groupBy("driver_id", "ts_ms")
        .agg(F.min(F.struct("record_ts", "record_id", "lon", "lat")).alias("first"))
        .select("driver_id", "ts_ms", "first.lon", "first.lat")
    )


def driver_tracks(pings: DataFrame) -> DataFrame:
    """Return track points with their cell and the time, distance and speed since the previous point."""
    ts_ms = F.col("ts_ms")
    points = with_previous(
        clean_track_points(pings),
        ["driver_id"],
        ["ts_ms"],
        ["lon", "lat"],
        floor_div(ts_ms, TRACK_BUCKET_MS),
    )
    previous_coords = F.col("previous.lon"), F.col("previous.lat")
    return (
        assign_cells(points)
        .withColumns(
            {
                "previous_cell": CELLS.key_at(*previous_coords),
                "step_seconds": (ts_ms - F.col("previous.ts_ms")) / 1000,
                "step_metres": great_circle_metres(
                    *previous_coords, F.col("lon"), F.col("lat")
                ),
            }
        )
        .withColumn("speed", F.col("step_metres") / F.col("step_seconds"))
    )


def find_suspect_drivers(
    tracks: DataFrame, min_jumps: int = 3, steps_per_jump: int = 20
) -> DataFrame:
    """Find drivers exceeding ``MAX_SPEED`` in at least ``min_jumps`` steps and one in ``steps_per_jump``."""
    steps, jumps = F.col("steps"), F.col("jumps")
    return (
        tracks.groupBy("driver_id")
        .agg(
            F.count("speed").alias("steps"),
            F.count_if(F.col("speed") > MAX_SPEED).alias("jumps"),
            F.max("speed").alias("max_speed"),
        )
        .filter((jumps >= min_jumps) & (jumps * steps_per_jump >= steps))
        .select(
            "driver_id", steps, jumps, (jumps / steps).alias("jump_share"), "max_speed"
        )
    )


def sessionize_cell_visits(tracks: DataFrame) -> DataFrame:
    """Sessionize tracks into continuous visits of a driver to one cell.

    Visits are first found within each time bucket. Only the first and last visit in a bucket can
    cross its boundary, so only those are merged in a per-driver partition.
    """
    is_same_visit = (F.col("cell") == F.col("previous_cell")) & (
        F.col("step_seconds") <= MAX_STEP_SECONDS
    )
    visit_start = F.when(is_same_visit, None).otherwise(F.col("ts_ms"))
    bucket_window = Window.partitionBy("driver_id", "stretch")
    running_window = bucket_window.orderBy("ts_ms").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_visits = (
        tracks.withColumn("entered_ms", F.max(visit_start).over(running_window))
        .groupBy("driver_id", "stretch", "entered_ms", "cell")
        .agg(F.max("ts_ms").alias("left_ms"), F.count("*").alias("points"))
    )
    entered_ms = F.col("entered_ms")
    left_ms = F.col("left_ms")
    is_complete = entered_ms.isNotNull() & (
        left_ms < F.max(left_ms).over(bucket_window)
    )
    merge_window = Window.partitionBy("driver_id", "whole_in").orderBy(left_ms)
    return (
        partial_visits.withColumn("whole_in", F.when(is_complete, F.col("stretch")))
        .withColumn("entered_ms", F.max(entered_ms).over(merge_window))
        .groupBy("driver_id", "whole_in", "entered_ms", "cell")
        .agg(F.max(left_ms).alias("left_ms"), F.sum("points").alias("points"))
        .select("driver_id", entered_ms, left_ms, "cell", "points")
        .withColumn("dwell_seconds", (left_ms - entered_ms) / 1000)
    )


def extract_cell_moves(tracks: DataFrame) -> DataFrame:
    """Return the driving steps that cross from one cell to another."""
    return tracks.filter(
        is_driving_step() & (F.col("cell") != F.col("previous_cell"))
    ).select(
        "driver_id",
        F.col("previous_cell").alias("from_cell"),
        F.col("cell").alias("to_cell"),
    )


def compute_cell_transitions(tracks: DataFrame) -> DataFrame:
    """Compute move counts, distinct drivers and the transition probability per cell pair."""
    outgoing_moves = F.sum("moves").over(Window.partitionBy("from_cell"))
    return (
        extract_cell_moves(tracks)
        .groupBy("from_cell", "to_cell")
        .agg(
            F.count("*").alias("moves"), F.count_distinct("driver_id").alias("drivers")
        )
        .withColumn("probability", F.col("moves") / outgoing_moves)
    )


def compute_cell_speed(tracks: DataFrame) -> DataFrame:
    """Compute the average speed and the share of time spent stopped, per window and cell."""
    total_seconds = F.sum("step_seconds")
    stopped_seconds = F.sum(
        F.when(F.col("speed") < STANDSTILL_SPEED, F.col("step_seconds")).otherwise(0.0)
    )
    return (
        tracks.filter(is_driving_step())
        .groupBy(
            window_start(F.timestamp_millis("ts_ms")).alias("window_start"), "cell"
        )
        .agg(
            F.count_distinct("driver_id").alias("drivers"),
            (MPS_TO_KMH * F.sum("step_metres") / total_seconds).alias("speed_kmh"),
            (stopped_seconds / total_seconds).alias("stopped_share"),
        )
    )
