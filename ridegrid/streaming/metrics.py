"""Streaming time series of the supply/demand ratio, the congestion index and related metrics.

Each job appends a window once, after the watermark passes the window's end. All state is held in
aggregations, so messages for a hot cell are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_MINUTE, utc_hour
from ridegrid.operators import live
from ridegrid.operators.cells import assign_cells, cells_to_geohashes
from ridegrid.operators.congestion import cell_congestion, pickup_hour
from ridegrid.operators.messages import CLOCK_TOLERANCE_SECONDS
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.joins import fits_broadcast
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.files import join_path
from ridegrid.streaming.feeds import (
    parse_ping_stream,
    parse_point_stream,
    get_rejected_pings,
    get_on_time_pings,
)
from ridegrid.streaming.running import RunningJob, append_to_table, get_period_start


def start_ratio_stream(
    ping_messages: DataFrame, order_messages: DataFrame, out: str
) -> RunningJob:
    """Compute supply, demand and their ratio per cell and ten-minute arrival-time window."""
    points_df = live.with_cell_and_window(
        parse_point_stream(ping_messages, order_messages)
    )
    return _append_windows(live.supply_demand_ratio(points_df), out)


def start_sliding_ratio_stream(
    ping_messages: DataFrame,
    order_messages: DataFrame,
    out: str,
    slide_seconds: int = 2 * SECONDS_PER_MINUTE,
) -> RunningJob:
    """Compute the supply/demand ratio over ten-minute windows sliding by ``slide_seconds``."""
    window = F.window(
        "record_ts", f"{WINDOW_SECONDS} seconds", f"{slide_seconds} seconds"
    )
    points_df = assign_cells(parse_point_stream(ping_messages, order_messages))
    return _append_windows(
        live.supply_demand_ratio(points_df.withColumn("window", window)), out
    )


def start_congestion_stream(ping_messages: DataFrame, out: str) -> RunningJob:
    """Compute the congestion index per cell and ten-minute arrival-time window."""
    dwell_df = _compute_dwell_times(
        live.with_cell_and_window(parse_ping_stream(ping_messages))
    )
    return _append_windows(live.compute_congestion_index(dwell_df), out)


def start_event_time_congestion_stream(
    ping_messages: DataFrame, out: str, tolerance: int = CLOCK_TOLERANCE_SECONDS
) -> RunningJob:
    """Compute the congestion index by event time, the time at which each ping was sent.

    Well-formed pings whose event and arrival times differ by more than ``tolerance`` seconds are
    written to ``<out>/untimely`` instead.
    """
    dwell_df = _compute_dwell_times(
        live.with_cell_and_window(
            get_on_time_pings(ping_messages, tolerance), "sent_at"
        )
    )
    out_of_tolerance_df = get_rejected_pings(ping_messages, tolerance).filter(
        F.col("reason") != "malformed"
    )
    return _append_windows(
        live.compute_congestion_index(dwell_df), out
    ).with_side_output(
        append_to_table(
            out_of_tolerance_df,
            join_path(out, "untimely"),
            get_period_start("record_ts"),
        )
    )


def start_history_comparison(
    ping_messages: DataFrame, times: DataFrame, out: str
) -> RunningJob:
    """Compare live dwell time per cell with the historical baseline for that hour of the day.

    ``times`` is historical output of ``compute_cell_times``. The baseline is computed once, at
    startup.
    """
    baseline_df = checkpoint(
        cell_congestion(times, pickup_hour()).select(
            "cell", "pickup_hour", F.col("avg_block_time").alias("usual_seconds")
        )
    )
    if fits_broadcast(baseline_df):
        baseline_df = F.broadcast(baseline_df)
    comparison_df = (
        _compute_dwell_times(
            live.with_cell_and_window(parse_ping_stream(ping_messages))
        )
        .groupBy("window", "cell")
        .agg(
            F.count("*").alias("drivers"),
            (SECONDS_PER_MINUTE * F.avg("minutes")).alias("live_seconds"),
        )
        .withColumn("pickup_hour", utc_hour(F.unix_seconds("window.start")))
        .join(baseline_df, ["cell", "pickup_hour"], "left")
        .select("window", "cell", "drivers", "live_seconds", "usual_seconds")
        .withColumn("slowdown", F.col("live_seconds") / F.col("usual_seconds"))
    )
    return _append_windows(comparison_df, out)


def _compute_dwell_times(pings_df: DataFrame) -> DataFrame:
    return live.compute_driver_dwell(live.count_driver_minute_pings(pings_df))


def _append_windows(cell_metrics_df: DataFrame, out: str) -> RunningJob:
    output_df = cells_to_geohashes(live.flatten_window(cell_metrics_df))
    return append_to_table(
        output_df, out, get_period_start("window_start", WINDOW_SECONDS), gather=True
    )
