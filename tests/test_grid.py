"""Tests for the geohash grid against known geohashes and a reference implementation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, DISTRICTS, ZONES, GeohashGrid
from ridegrid.operators.cells import (
    assign_cells,
    add_cell_bounds,
    cells_to_geohashes,
    explode_neighbours,
)
from ridegrid.parameters import CITY_BOUNDS
from tests.building import make_df, geohash
from tests.comparing import assert_same_rows

KNOWN_GEOHASHES = [
    (-5.6, 42.6, "ezs42e", -5.60302734375, 42.5994873046875),
    (10.40744, 57.64911, "u4pruy", 10.404052734375, 57.645263671875),
    (-73.98, 40.75, "dr5rud", -73.98193359375, 40.748291015625),
    (0.0, 0.0, "s00000", 0.0, 0.0),
    (180.0, 90.0, "zzzzzz", 179.989013671875, 89.9945068359375),
    (-180.0, -90.0, "000000", -180.0, -90.0),
]


def points(spark, rows):
    return make_df(spark, "lon double, lat double", rows)


def test_known_geohashes_and_corners(spark):
    encoded_df = cells_to_geohashes(
        assign_cells(points(spark, [row[:2] for row in KNOWN_GEOHASHES]))
    )
    assert_same_rows(encoded_df, [row[:3] for row in KNOWN_GEOHASHES])
    corners_df = add_cell_bounds(encoded_df.select("geohash_code")).select(
        "geohash_code", "lon", "lat"
    )
    assert_same_rows(corners_df, [row[2:] for row in KNOWN_GEOHASHES], tolerance=0)


@pytest.mark.parametrize("length", [1, 4, 5, 6, 7, 12])
def test_geohashes_match_reference_on_and_near_cell_boundaries(spark, length):
    grid = GeohashGrid(length)
    rng = random.Random(length)
    rows = [(1e300, -1e300), (-math.inf, math.inf), (-5e-324, -0.0)]
    for _ in range(300):
        lon = rng.randrange(grid.columns) * grid.width - 180
        lat = rng.randrange(grid.rows) * grid.height - 90
        rows += [(lon, lat), (rng.uniform(-190, 190), rng.uniform(-95, 95))]
        rows += [
            (math.nextafter(lon, toward), math.nextafter(lat, toward))
            for toward in (-999, 999)
        ]
    keyed_df = points(spark, rows).withColumn(
        "key", grid.key_at(F.col("lon"), F.col("lat"))
    )
    encoded_df = keyed_df.withColumn("code", grid.code(F.col("key")))
    result = encoded_df.select(
        "lon", "lat", "code", grid.key_of(F.col("code")) == F.col("key")
    )
    assert_same_rows(
        result, [(*row, geohash(*row, length), True) for row in rows], tolerance=0
    )


def test_null_or_nan_coordinates_yield_null_geohash(spark):
    rows = [(None, 40.0), (-73.0, None), (math.nan, 40.0), (-73.0, math.nan)]
    encoded_df = cells_to_geohashes(assign_cells(points(spark, rows)))
    assert [row.geohash_code for row in encoded_df.collect()] == [None] * len(rows)


def test_parent_geohash_is_prefix_of_child(spark):
    cell = F.col("cell")
    parents = [grid.code(CELLS.parent(cell, grid)) for grid in (DISTRICTS, ZONES)]
    result = assign_cells(points(spark, [row[:2] for row in KNOWN_GEOHASHES])).select(
        *parents
    )
    assert_same_rows(result, [(row[2][:5], row[2][:4]) for row in KNOWN_GEOHASHES])


def test_decoding_pads_short_truncates_long_and_nulls_invalid_geohashes(spark):
    codes = ["0", "dr5rudzz", "DR5RUD", "dr5ruda", "dr5 ud", ""]
    decoded_df = add_cell_bounds(
        make_df(spark, "geohash_code string", [(code,) for code in codes])
    )
    expected = zip(codes, [-180.0, -73.98193359375, None, None, None, None])
    assert_same_rows(decoded_df.select("geohash_code", "lon"), expected)


def test_neighbours_wrap_at_antimeridian_but_not_at_pole(spark):
    neighbours_df = explode_neighbours(assign_cells(points(spark, [(180.0, 90.0)])))
    centre = F.col("centre")
    expected = [(column, row) for column in (32766, 32767, 0) for row in (32766, 32767)]
    assert_same_rows(
        neighbours_df.select(CELLS.column_of(centre), CELLS.row_of(centre)), expected
    )


def test_grid_span_of_city_bounds():
    assert [len(axis) for axis in CELLS.span(CITY_BOUNDS)] == [53, 79]
