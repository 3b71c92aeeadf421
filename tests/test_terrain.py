"""Check iterative grid and graph operators against single-machine reference algorithms."""

from __future__ import annotations

import heapq
import random
from itertools import count, product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.operators.flows import compute_cell_pagerank
from ridegrid.operators.terrain import (
    fill_gaps,
    detect_hot_spots,
    compute_travel_time_from_hub,
)
from ridegrid.operators.trips import clean_trips, with_origin_destination
from ridegrid.parameters import CITY_BOUNDS
from ridegrid.plans.blocks import with_connected_component
from ridegrid.queries import inputs
from tests.building import cell, make_df, geohash, spot, trip
from tests.comparing import assert_same_rows, to_sorted_rows

NEIGHBOR_OFFSETS = [
    east * CELLS.rows + north for east, north in product((-1, 0, 1), repeat=2)
]


def congestion(spark, rows):
    return make_df(spark, "cell bigint, trips bigint, avg_block_time double", rows)


def test_fill_gaps_matches_breadth_first_fill_of_entire_grid(spark):
    seeds = {cell(-20, -40): 50.0, cell(-19, -40): 70.0, cell(9, -30): 400.0}
    rows = [(cell_id, 5, time) for cell_id, time in seeds.items()]
    rows += [(cell(0, 0), 4, 9.0), (cell(-27, 0), 99, 9.0)]
    grid = {
        column * CELLS.rows + row for column, row in product(*CELLS.span(CITY_BOUNDS))
    }
    filled = {cell_id: (time, 0) for cell_id, time in seeds.items()}
    for iteration in count(1):
        neighbor_times = {
            cell_id: [
                filled[cell_id + offset][0]
                for offset in NEIGHBOR_OFFSETS
                if cell_id + offset in filled
            ]
            for cell_id in grid - filled.keys()
        }
        if not neighbor_times:
            break
        filled |= {
            cell_id: (mean(times), iteration)
            for cell_id, times in neighbor_times.items()
            if times
        }
    assert_same_rows(
        fill_gaps(congestion(spark, rows)), [(k, *v) for k, v in filled.items()]
    )


def test_travel_times_match_dijkstra_on_grid_with_missing_cells(spark):
    rng = random.Random(6)
    coords = [
        coord for coord in product(range(-45, 45), repeat=2) if rng.random() < 0.68
    ]
    times = {
        cell(*coord): rng.uniform(5, 500) for coord in [*coords, (0, 0), (0, 1), (1, 0)]
    }
    shortest_times, queue = {}, [(0.0, cell(0, 0))]
    while queue:
        seconds, node = heapq.heappop(queue)
        if node not in shortest_times:
            shortest_times[node] = seconds
            for neighbor in times.keys() & {
                node + 1,
                node - 1,
                node + CELLS.rows,
                node - CELLS.rows,
            }:
                heapq.heappush(
                    queue, (seconds + (times[node] + times[neighbor]) / 2, neighbor)
                )
    assert 1000 < len(shortest_times) < len(times)

    busiest_cells = (cell(0, 0), cell(1, 0))
    rows = [
        (cell_id, 2 if cell_id in busiest_cells else 1, time)
        for cell_id, time in times.items()
    ]
    expected = [
        (cell_id, geohash(*spot(0, 0)), shortest_times.get(cell_id))
        for cell_id in times
    ]
    assert_same_rows(compute_travel_time_from_hub(congestion(spark, rows)), expected)


@pytest.mark.parametrize(
    "steps", [[0], [62, 63, 64, 66]], ids=["space", "space and time"]
)
def test_connected_components_match_flood_fill(spark, steps):
    rng = random.Random(7)
    # Span the grid midpoint, which is a block boundary at every level.
    indices = range(16384 - 70, 16384 + 20)
    nodes = {
        (step, column * CELLS.rows + row)
        for step, column, row in product(steps, indices, indices)
        if rng.random() < 0.42 / len(steps)
    }
    expected, unvisited = [], set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for step, cell_id in component:
            neighbors = unvisited & {
                (step + dt, cell_id + offset)
                for dt in (-1, 0, 1)
                for offset in NEIGHBOR_OFFSETS
            }
            unvisited -= neighbors
            component.extend(neighbors)
        expected.append(sorted(component))

    cells_df = make_df(spark, "step bigint, cell bigint", sorted(nodes))
    components = {}
    for *node, component_id in to_sorted_rows(
        with_connected_component(cells_df, F.col("step") if steps[0] else None)
    ):
        components.setdefault(component_id, []).append(tuple(node))
    assert sorted(map(sorted, components.values())) == sorted(expected)


def test_uniform_congestion_has_no_hot_spots(spark):
    result_df = detect_hot_spots(
        congestion(spark, [(cell(east, 0), 1, 0.1) for east in range(7)])
    )
    assert {(row.z_score, row.spot) for row in result_df.collect()} == {(None, "none")}


def test_pagerank_matches_linear_system_solution(spark, tables):
    cycle_a = spot(-24, -45)
    cycle_b = spot(-23, -45)
    self_loop = spot(25, 30)
    rank_sink_trips = [
        trip(cycle_a, cycle_b),
        trip(cycle_b, cycle_a),
        trip(self_loop, self_loop),
    ]
    trips_df = clean_trips(
        inputs.load_raw_trips(spark, tables).union(
            make_df(spark, "taxi_trips", rank_sink_trips)
        )
    )
    edges = np.array(
        to_sorted_rows(
            with_origin_destination(trips_df).select("origin", "destination")
        )
    )
    cells, endpoint_indices = np.unique(edges, return_inverse=True)
    weights = np.zeros((len(cells), len(cells)))
    np.add.at(weights, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(cells)) - 0.85 * transition_matrix.T, np.full(len(cells), 0.15)
    )
    result_df = compute_cell_pagerank(trips_df).withColumn(
        "score", F.col("score") * len(cells)
    )
    assert_same_rows(result_df, zip(cells.tolist(), scores.tolist()), tolerance=1e-7)
