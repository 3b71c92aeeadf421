"""Small, hand-computed test cases for analyses otherwise checked only against SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from ridegrid.operators.congestion import congestion_by_slot
from ridegrid.operators.trips import clean_trips
from ridegrid.queries import congestion, drivers, geography, snapshots
from tests.building import (
    BASE_TIME,
    BASE_TIME_MS,
    cell,
    make_file_event,
    make_df,
    geohash,
    ping,
    spot,
    trip,
    write_tables,
)
from tests.comparing import assert_same_rows

HOME = geohash(*spot(0.5, 0.5))
EAST = geohash(*spot(1.5, 0.5))
WITHIN_HOME = spot(0.1, 0.5), spot(0.3, 0.5)
HOME_TO_EAST = spot(0.5, 0.5), spot(1.3, 0.5)


def minutes_after_base_time(minutes):
    return (BASE_TIME + timedelta(minutes=minutes)).replace(tzinfo=None)


def make_snapshot_path(end_offset_minutes, run=0):
    return (
        f"site/ratio/{BASE_TIME_MS + run}-{BASE_TIME_MS + 60_000 * end_offset_minutes}"
    )


@pytest.mark.parametrize(
    ("unit", "number", "seconds"),
    [
        ("month", 1, 150.0),
        ("month_day", 1, 350.0),
        ("weekday", 1, 100.0),
        ("hour", 19, 400.0),
    ],
)
def test_congestion_by_slot_filters_trips_by_slot_number(spark, unit, number, seconds):
    duration_by_pickup = {
        "2024-01-01 08:00:00": 100,
        "2024-01-07 19:59:59": 200,
        "2024-02-01 19:00:00": 600,
    }
    raw_df = make_df(
        spark,
        "taxi_trips",
        [trip(*WITHIN_HOME, *timing) for timing in duration_by_pickup.items()],
    )
    result_df = congestion_by_slot(clean_trips(raw_df), unit, number)
    result_df = result_df.select("slot", "cell", "avg_block_time")
    assert_same_rows(result_df, [(number, cell(0, 0), seconds)])


def test_refit_reallocates_time_to_slower_cell(spark, tmp_path):
    trips = [trip(*WITHIN_HOME, seconds=100), trip(*HOME_TO_EAST, seconds=400)]
    home_time, east_time = 150.0, 200.0
    for _ in range(10):
        home_time, east_time = (
            100 + 400 * home_time / (home_time + east_time)
        ) / 2, 400 * east_time / (home_time + east_time)
    result_df = congestion.cell_time_refit(
        spark, write_tables(tmp_path, taxi_trips=trips)
    )
    assert (round(home_time), round(east_time)) == (101, 299)
    assert_same_rows(
        result_df, [(HOME, 2, 150.0, home_time), (EAST, 1, 200.0, east_time)]
    )


def test_delay_counts_only_time_above_night_baseline(spark, tmp_path):
    duration_by_pickup = {"05:59:59": 200, "06:00:00": 3800, "12:00:00": 100}
    trips = [
        trip(*HOME_TO_EAST, f"2024-03-05 {pickup}", seconds)
        for pickup, seconds in duration_by_pickup.items()
    ]
    trips.append(trip(*WITHIN_HOME, seconds=3700))
    result_df = congestion.congestion_delay(
        spark, write_tables(tmp_path, taxi_trips=trips)
    )
    assert_same_rows(
        result_df, [(HOME, 100.0, 3, 1.5, 0.75), (EAST, 100.0, 2, 0.5, 0.25)]
    )


def test_occupancy_samples_include_pickup_and_exclude_dropoff(spark, tmp_path):
    trips = [
        trip(spot(0.5, 0.5), spot(2.5, 0.5), seconds=1200),
        trip(*WITHIN_HOME, seconds=601),
    ]
    result_df = geography.cell_occupancy(
        spark, write_tables(tmp_path, taxi_trips=trips)
    )
    first_ts = datetime(2024, 3, 5, 8)
    second_ts = datetime(2024, 3, 5, 8, 10)
    assert_same_rows(
        result_df,
        [
            (first_ts, HOME, 2, 1.0),
            (second_ts, HOME, 1, 0.5),
            (second_ts, EAST, 1, 0.5),
        ],
    )


def test_pickup_hotspots_assign_bins_to_local_maxima(spark, tmp_path):
    counts = [1, 2, 4, 1, 2, 3]
    locations = [spot((i + 0.5) / 8, 0.05) for i in range(6)]
    trips = [
        trip(location, spot(5, 5))
        for location, count in zip(locations, counts)
        for _ in range(count)
    ]
    geohashes = [geohash(*location, 7) for location in locations]
    peaks = [(geohashes[2], 8)] * 4 + [(geohashes[5], 5)] * 2
    result_df = geography.pickup_hotspots(
        spark, write_tables(tmp_path, taxi_trips=trips)
    )
    assert_same_rows(
        result_df,
        [(*bin_fields, *peak) for *bin_fields, peak in zip(geohashes, counts, peaks)],
    )


def test_visit_ends_on_cell_change_or_ping_gap_over_five_minutes(spark, tmp_path):
    east_by_second = {0: 0.1, 300: 0.2, 601: 0.3, 610: 1.1, 620: 0.9}
    pings = [
        ping(1, spot(east, 0.5), second) for second, east in east_by_second.items()
    ]
    visits = [
        (0, 300, HOME, 2),
        (601, 601, HOME, 1),
        (610, 610, EAST, 1),
        (620, 620, HOME, 1),
    ]
    assert_same_rows(
        drivers.driver_cell_visits(spark, write_tables(tmp_path, ping_messages=pings)),
        [
            (
                1,
                BASE_TIME_MS + 1000 * start,
                BASE_TIME_MS + 1000 * end,
                *rest,
                end - start,
            )
            for start, end, *rest in visits
        ],
    )


def test_snapshot_gaps_consider_only_completed_snapshots(spark, tmp_path):
    completed_paths = [
        make_snapshot_path(10),
        make_snapshot_path(20),
        make_snapshot_path(20),
        make_snapshot_path(50),
        make_snapshot_path(65, run=1),
    ]
    events = [make_file_event(f"{path}/_SUCCESS") for path in completed_paths]
    events.append(make_file_event(f"{make_snapshot_path(30)}/_SUCCESS", kind="CREATE"))
    result_df = snapshots.snapshot_gaps(
        spark, write_tables(tmp_path, file_events=events)
    )
    gaps = [(20, 40, 2, False), (50, 55, 1, True)]
    expected = [
        (minutes_after_base_time(start), minutes_after_base_time(end), *rest)
        for start, end, *rest in gaps
    ]
    assert_same_rows(result_df.drop("root", "metric"), expected)


def test_layer_changes_diff_consecutive_snapshots(spark, tmp_path):
    lines_by_path = {
        make_snapshot_path(10): ["(a,1)", "(b,2)", "(c,3)"],
        make_snapshot_path(40): ["(a,1.0)", "(b,5)", "(d,4)"],
    }
    data_dir = write_tables(
        tmp_path,
        file_events=[make_file_event(f"{path}/_SUCCESS") for path in lines_by_path],
        snapshot_lines=[
            (f"{path}/part-0", *line)
            for path in lines_by_path
            for line in enumerate(lines_by_path[path], 1)
        ],
    )
    first_changes = [
        (key, "added", None, value) for key, value in zip("abc", (1.0, 2.0, 3.0))
    ]
    second_changes = [
        ("b", "changed", 2.0, 5.0),
        ("c", "removed", 3.0, None),
        ("d", "added", None, 4.0),
    ]
    assert_same_rows(
        snapshots.layer_changes(spark, data_dir).drop("root", "metric"),
        [(minutes_after_base_time(0), *row) for row in first_changes]
        + [(minutes_after_base_time(30), *row) for row in second_changes],
    )
