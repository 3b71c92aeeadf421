"""Detect accidents and road closures in a stream of vehicle positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegrid.models.incidents import (
    TrafficBaseline,
    DetectionThresholds,
    compute_driver_passes,
    group_incidents,
)
from ridegrid.operators.cells import cells_to_geohashes, geohashes_to_cells
from ridegrid.operators.live import with_cell_and_window
from ridegrid.operators.messages import CLOCK_TOLERANCE_SECONDS
from ridegrid.operators.tracks import is_plausible_ping
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.files import join_path
from ridegrid.sources.tables import AppendTable
from ridegrid.streaming.feeds import (
    parse_ride_stream,
    get_rejected_pings,
    get_on_time_pings,
)
from ridegrid.streaming.running import (
    RunningJob,
    append_to_table,
    start_foreach_batch,
    get_period_start,
)

_FLAG_SCHEMA = (
    "window_start timestamp, geohash_code string, kind string, evidence double"
)


def start_incident_detection(
    ping_messages: DataFrame,
    history_df: DataFrame,
    out: str,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> RunningJob:
    """Detect anomalous cells from driver pings and append them to ``<out>/flags``.

    The traffic baseline is fitted at startup on ``history_df``, which holds parsed historical pings
    from the same fleet. Reading the job groups the flags written so far into incidents. Malformed
    messages and pings with too much clock skew to assign to a window go to ``<out>/quarantine``.
    """
    pings_df = get_on_time_pings(ping_messages, CLOCK_TOLERANCE_SECONDS).filter(
        is_plausible_ping()
    )
    rejected_df = get_rejected_pings(ping_messages, CLOCK_TOLERANCE_SECONDS)
    history_df = history_df.filter(is_plausible_ping())
    return _start_detection(
        with_cell_and_window(pings_df, "sent_at"), history_df, out, thresholds
    ).with_side_output(
        append_to_table(
            rejected_df, join_path(out, "quarantine"), get_period_start("record_ts")
        )
    )


def start_road_incident_detection(
    road_pings_df: DataFrame,
    history_df: DataFrame,
    out: str,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> RunningJob:
    """Detect incidents in a stream of road pings, as in ``start_incident_detection``.

    ``history_df`` is historical output of ``extract_ride_pings``.
    """
    return _start_detection(
        with_cell_and_window(parse_ride_stream(road_pings_df)),
        history_df,
        out,
        thresholds,
    )


def _start_detection(
    pings_df: DataFrame,
    history_df: DataFrame,
    out: str,
    thresholds: DetectionThresholds,
) -> RunningJob:
    baseline = TrafficBaseline(
        compute_driver_passes(with_cell_and_window(history_df)), thresholds
    )
    flags_table = AppendTable(
        pings_df.sparkSession, join_path(out, "flags"), _FLAG_SCHEMA
    )
    return start_foreach_batch(
        compute_driver_passes(pings_df),
        out,
        lambda passes_df, batch_id: flags_table.write(
            cells_to_geohashes(baseline.flag(passes_df)), batch_id
        ),
        lambda: group_incidents(
            checkpoint(geohashes_to_cells(flags_table.read())), thresholds
        ),
    )
