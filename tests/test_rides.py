"""Tests for frequent road segment mining, checked against a brute-force reference."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby
from statistics import fmean

import pytest

from ridegrid.parameters import CITY_BOUNDS
from ridegrid.plans import ordered
from ridegrid.queries.drivers import busy_road_stretches
from tests.building import geohash, make_road_ping, spot, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture
def pinned_plans(spark, monkeypatch):
    """Capture the optimized plan of every DataFrame checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


def make_ride(ride_id, grid_columns):
    """Build synthetic pings for a ride along one grid row, spaced ``ride_id`` seconds apart."""
    return [
        make_road_ping(ride_id, spot(x - 20, -40), ride_id * n)
        for n, x in enumerate(grid_columns)
    ]


def brute_force_frequent_segments(data_dir):
    pings = to_sorted_rows(
        run_sql(
            data_dir,
            f"""SELECT DISTINCT ride_id, record_ts, record_id, lon, lat FROM road_pings
                WHERE ride_id IS NOT NULL AND lon > {CITY_BOUNDS.min_lon} AND lon < {CITY_BOUNDS.max_lon}
                  AND lat > {CITY_BOUNDS.min_lat} AND lat < {CITY_BOUNDS.max_lat}""",
        )
    )
    durations = defaultdict(dict)
    for ride_id, track in groupby(sorted(pings), key=lambda row: row[0]):
        visits = groupby(track, key=lambda row: geohash(*row[3:]))
        path = [(cell, next(visit)[1]) for cell, visit in visits]
        for start in range(len(path)):
            for end in range(start + 2, len(path)):
                segment = ">".join(cell for cell, _ in path[start : end + 1])
                durations[segment].setdefault(
                    ride_id, (path[end][1] - path[start][1]).total_seconds()
                )
    min_support = max(5, len({row[0] for row in pings}) / 100)
    frequent = {
        segment: by_ride
        for segment, by_ride in durations.items()
        if len(by_ride) >= min_support
    }
    for segment, by_ride in frequent.items():
        if all(
            len(frequent[other]) < len(by_ride)
            for other in frequent
            if segment in other != segment
        ):
            yield segment, segment.count(">") + 1, len(by_ride), fmean(by_ride.values())


def test_frequent_segments_match_brute_force(spark, data_root, tmp_path):
    # Synthetic rides: ten along a 20-cell road, and ten that alternate between two cells within a second.
    pings = [
        make_road_ping(-n, spot(i - 20, -40), n * i)
        for n in range(1, 11)
        for i in range(20)
    ]
    pings += [
        make_road_ping(-n, spot(i % 2, -42), i // 3)
        for n in range(11, 21)
        for i in range(n - 5)
    ]
    data_dir = write_tables(
        tmp_path, data_root / "sf0.01", road_pings=pings + pings[:30]
    )
    expected = list(brute_force_frequent_segments(data_dir))
    assert max(row[1] for row in expected) >= 20
    assert_same_rows(busy_road_stretches(spark, data_dir), expected)


def test_segments_are_extended_without_rejoining_paths(spark, tmp_path, pinned_plans):
    pings = [row for ride_id in range(1, 6) for row in make_ride(ride_id, range(10))]
    result = busy_road_stretches(spark, write_tables(tmp_path, road_pings=pings))
    assert_same_rows(result.drop("stretch"), [(10, 5, 27.0)])
    assert pinned_plans and not any(
        re.search("Join.*place#", plan) for plan in pinned_plans
    )


def test_segments_span_block_boundaries_but_not_detours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ridegrid.operators.rides.BLOCK_PLACES", 3)
    routes = [range(18)] * 5 + [[*range(6), 20 + n, *range(6, 18)] for n in range(3)]
    routes += [[*range(5), 25, *range(2, 11)], [*range(9)] * 3, range(17, -1, -1)]
    pings = [
        row
        for ride_id, route in enumerate(routes, 1)
        for row in make_ride(ride_id, route)
    ]
    data_dir = write_tables(tmp_path, road_pings=pings + pings[::3])
    assert_same_rows(
        busy_road_stretches(spark, data_dir), brute_force_frequent_segments(data_dir)
    )


def test_only_long_rides_use_distributed_sort(spark, tmp_path, monkeypatch):
    sorted_ride_ids = set()
    original_with_previous = ordered.with_previous

    def with_previous_spy(df, *args):
        sorted_ride_ids.update(row.driver_id for row in df.collect())
        return original_with_previous(df, *args)

    monkeypatch.setattr(ordered, "with_previous", with_previous_spy)
    pings = [row for ride_id in range(2, 6) for row in make_ride(ride_id, range(3))]
    pings += make_ride(1, [n // 2000 for n in range(6000)])
    data_dir = write_tables(tmp_path, road_pings=pings * 2)
    assert_same_rows(
        busy_road_stretches(spark, data_dir), brute_force_frequent_segments(data_dir)
    )
    assert sorted_ride_ids == {1}


def test_null_timestamp_ping_sorts_first_and_yields_no_duration(spark, tmp_path):
    pings = [
        row for ride_id in range(1, 5) for row in make_ride(ride_id, range(6))
    ] + make_ride(9, range(2, 6))
    pings += [(-2, None, 9, *spot(-20, -40)), (-1, None, 9, *spot(-19, -40))]
    pings += [
        make_road_ping(None, spot(-18, -40)),
        make_road_ping(1, (None, None), 2),
        *make_ride(7, [0]),
    ]
    result = busy_road_stretches(spark, write_tables(tmp_path, road_pings=pings * 2))
    assert_same_rows(result.drop("stretch"), [(6, 5, 12.5)])


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert busy_road_stretches(spark, write_tables(tmp_path)).isEmpty()
