"""Test the sampled cover on known examples, and the exact cover against rational arithmetic."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.operators.covers import compute_cell_times, exact_cover, sampled_cover
from ridegrid.queries import inputs
from tests.building import make_df, spot
from tests.comparing import assert_same_rows

EXPECTED_SAMPLED_CELLS = {
    (-73.98, 40.75): "",
    (-73.958, 40.75): "dr5rud dr5ruf dr5rv4",
    (-74.002, 40.75): "dr5ru4 dr5ru6 dr5rud",
    (-73.98, 40.762): "dr5rud dr5rue dr5rus dr5rut",
    (-73.958, 40.762): "dr5rud dr5rug dr5ruu",
    (-74.002, 40.762): "dr5rud dr5ru7",
    (-73.983, 40.782): "",
    (-73.88, 40.751): "dr5rud",
}


def lines(spark, rows):
    return make_df(
        spark, "pu_lon double, pu_lat double, do_lon double, do_lat double", rows
    )


def reference_crossed_cells(*coords):
    """Return the cells at a segment's endpoints, grid crossings and the midpoints between them."""
    cell_sizes = [Fraction(CELLS.width), Fraction(CELLS.height)] * 2
    x1, y1, x2, y2 = (
        Fraction(coord) / size + 16384 for coord, size in zip(coords, cell_sizes)
    )
    t_values = {Fraction(0), Fraction(1)}
    for start, end in ((x1, x2), (y1, y2)):
        edges = range(math.ceil(min(start, end)), math.ceil(max(start, end)))
        t_values |= {(edge - start) / (end - start) for edge in edges}
    t_values = sorted(t_values)
    t_values += [(a + b) / 2 for a, b in zip(t_values, t_values[1:])]
    return sorted(
        {
            int(x1 + t * (x2 - x1)) * CELLS.rows + int(y1 + t * (y2 - y1))
            for t in t_values
        }
    )


def test_sampled_cover_matches_known_examples(spark):
    cover_df = sampled_cover(
        lines(spark, [(-73.98, 40.75, *dropoff) for dropoff in EXPECTED_SAMPLED_CELLS])
    )
    geohashes = F.array_join(F.transform("cells", CELLS.code), " ")
    actual_df = cover_df.select("do_lon", "do_lat", geohashes)
    assert_same_rows(
        actual_df,
        [(*dropoff, cells) for dropoff, cells in EXPECTED_SAMPLED_CELLS.items()],
    )


def test_exact_cover_matches_rational_arithmetic_in_both_directions(spark):
    rng = random.Random(2)

    def random_offset():
        return rng.choice(
            [rng.uniform(-9, 9), rng.uniform(-9, 9), rng.randrange(-2, 3)]
        )

    pairs = [
        (
            spot(random_offset(), rng.uniform(-9, 9)),
            spot(random_offset(), random_offset()),
        )
        for _ in range(500)
    ]
    pairs += [
        (spot(0, 0), spot(east, north))
        for east in (-4, 0, 2)
        for north in (-2, 0, 2, 4)
    ]
    rows = [(*a, *b) for pair in pairs for a, b in (pair, pair[::-1])]
    cover_df = exact_cover(lines(spark, rows)).withColumn(
        "cells", F.sort_array("cells")
    )
    assert_same_rows(cover_df, [(*row, reference_crossed_cells(*row)) for row in rows])


@pytest.mark.parametrize("cover", [sampled_cover, exact_cover])
def test_block_times_sum_to_trip_duration(spark, tables, cover):
    cell_times_df = compute_cell_times(inputs.clean_trips(spark, tables), cover)
    totals = (
        cell_times_df.groupBy("trip_id", "duration")
        .agg(F.sum("block_time").alias("total"))
        .collect()
    )
    assert totals and all(row.total == pytest.approx(row.duration) for row in totals)
