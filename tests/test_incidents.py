"""Tests for incident detection using synthetic traffic, injected incidents and incident calls."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.models.incidents import (
    TrafficBaseline,
    compute_driver_passes,
    group_incidents,
)
from ridegrid.operators.live import with_cell_and_window
from ridegrid.operators.messages import parse_pings
from ridegrid.plans.lineage import checkpoint
from ridegrid.queries import inputs, streams
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.streaming.incident_watch import start_incident_detection
from tests.building import BASE_TIME, make_df, ping, spot, write_tables
from tests.comparing import to_arrow_table, assert_same_rows, to_sorted_rows


def make_street_traffic(jammed=(), closed=(), days_ago=0):
    """Yield one hour of pings on a ten-cell street.

    The last cell is always slow, so it should not be flagged as an incident.
    """
    for window in range(6):
        for east in (east for east in range(10) if (window, east) not in closed):
            for car in range(25):
                is_slow = (window, east) in jammed or east == 9 or car < 4
                for seconds, cell_fraction in (
                    (0, 0.1),
                    (60, 0.13 if is_slow else 0.6),
                ):
                    offset_s = 600 * window + seconds - 86_400 * days_ago
                    yield ping(
                        100 * east + car, spot(east + cell_fraction, 0.5), offset_s
                    )


def match_alerts_to_incidents(incidents, calls):
    """Return a boolean call-by-incident matrix of matches within one cell and 20 minutes."""
    tolerance = pd.Timedelta("20min")
    call_time = calls.call_ts.dt.tz_localize(None)
    return pd.DataFrame(
        {
            row.incident_id: calls.lon.between(
                row.west - CELLS.width, row.east + CELLS.width
            )
            & calls.lat.between(row.south - CELLS.height, row.north + CELLS.height)
            & call_time.between(row.started - tolerance, row.ended + tolerance)
            for row in incidents.itertuples()
        }
    )


def test_detects_synthetic_incidents_and_extents_without_false_positives(
    spark, tmp_path
):
    jammed = {(window, east) for window in (1, 2, 3) for east in (1, 2)} - {(1, 2)}
    clock_skewed_ping = ping(7777, spot(0.5, 0.5), 1000, sent=0)
    messages = make_df(
        spark,
        "ping_messages",
        [*make_street_traffic(jammed, {(3, 6), (4, 6)}), clock_skewed_ping],
    )
    history = parse_pings(
        make_df(spark, "ping_messages", list(make_street_traffic(days_ago=7)))
    )
    replay = ArchiveReplay.of_messages(pings=messages)
    incidents = replay.play(
        start_incident_detection(replay.stream("pings"), history, str(tmp_path))
    )
    started = (F.unix_seconds("started") - BASE_TIME.timestamp()).alias("started")
    assert_same_rows(
        incidents.select(
            "kind", "confirmed", started, "minutes", "cells", "west", "east"
        ),
        [
            ("accident", True, 600.0, 30, 2, spot(1, 0)[0], spot(3, 0)[0]),
            ("closure", True, 1800.0, 20, 1, spot(6, 0)[0], spot(7, 0)[0]),
        ],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/table")
    assert_same_rows(quarantined.select("driver_id", "reason"), [(7777, "late")])


def test_detects_incident_in_final_window_of_road_pings(spark, tmp_path):
    messages = [*make_street_traffic(days_ago=7), *make_street_traffic(closed={(5, 6)})]
    pings = parse_pings(make_df(spark, "ping_messages", messages))
    rides = to_sorted_rows(
        pings.select("record_id", "record_ts", "driver_id", "lon", "lat")
    )
    incidents = streams.incident_detection(
        spark, write_tables(tmp_path, road_pings=rides)
    )
    assert_same_rows(
        incidents.select("kind", "minutes", "west"), [("closure", 10, spot(6, 0)[0])]
    )


@pytest.mark.parametrize(("size", "least_recall"), [("sf0.01", 0.0), ("sf0.1", 0.7)])
def test_false_positives_are_rare_at_both_fleet_sizes(
    spark, data_root, size, least_recall
):
    incidents = streams.incident_detection(spark, str(data_root / size)).where(
        "confirmed"
    )
    calls = pd.read_parquet(data_root / size / "incident_calls.parquet")
    matches = match_alerts_to_incidents(to_arrow_table(incidents).to_pandas(), calls)
    assert (~matches.any()).sum() <= 3
    assert matches.any(axis=1).sum() >= least_recall * len(calls)


def test_detects_jam_and_closure_injected_into_sample_rides(spark, data_root):
    pings = checkpoint(
        with_cell_and_window(inputs.rides(spark, str(data_root / "sf0.1")))
    )
    busiest_cells = [
        row.cell
        for row in pings.groupBy("cell").count().orderBy(F.desc("count")).take(30)
    ]
    closed_cell = min(busiest_cells)
    jammed_cell = max(busiest_cells)
    in_first_hour = F.col("ts_ms") < pings.agg(F.min("ts_ms")).first()[0] + 3_600_000
    # Simulate a closure by dropping one cell's pings, and a jam by pinning another's to its corner.
    is_jammed = F.col("cell") == jammed_cell
    corner = zip(("lon", "lat"), CELLS.corner(F.col("cell")))
    injected = pings.where(in_first_hour & (F.col("cell") != closed_cell)).withColumns(
        {
            axis: F.when(is_jammed, coord).otherwise(F.col(axis))
            for axis, coord in corner
        }
    )
    flags = TrafficBaseline(compute_driver_passes(pings.where(~in_first_hour))).flag(
        compute_driver_passes(injected)
    )
    incidents = group_incidents(checkpoint(flags)).where("confirmed AND minutes >= 40")
    detected = set(
        incidents.select("kind", CELLS.key_of(incidents.geohash_code)).collect()
    )
    assert {("closure", closed_cell), ("accident", jammed_cell)} <= detected
