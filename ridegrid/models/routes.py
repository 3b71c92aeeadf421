"""Infer the cells that trips pass through, using edge costs learned from driver tracks.

Tracks are split into legs, and each leg is compared with the straight line between its endpoints.
The more often drivers cross the edge between two adjacent cells, relative to their straight lines,
the lower its cost (the ``toll`` column): roads get low costs and barriers high ones. A trip is
assumed to follow the least-cost path between its origin and destination cells, however long the
detour. Ties go to the path closest to the straight line, so without track data the route is the
line itself.

Tracks also provide a pace per cell, so slower cells are allocated more of a trip's duration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_HOUR, floor_div
from ridegrid.functions.grid import CELLS
from ridegrid.operators.covers import exact_cover
from ridegrid.operators.flows import CORRIDOR_KEYS
from ridegrid.operators.tracks import STANDSTILL_SPEED, is_driving_step
from ridegrid.operators.trips import (
    COORDINATE_FIELDS,
    filter_bbox,
    with_origin_destination,
)
from ridegrid.parameters import CITY_BOUNDS, Box
from ridegrid.plans.blocks import EDGE_NEIGHBOUR_OFFSETS
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.plans.workers import apply_per_group

DEFAULT_EDGE_COST = 100
ORIGIN_BLOCK_SIZE = 8

_UNREACHABLE_COST = 2**60


def learn_edge_costs(
    tracks: DataFrame,
    bbox: Box = CITY_BOUNDS,
    leg_seconds: int = SECONDS_PER_HOUR,
    prior_drivers: float = 2.0,
) -> DataFrame:
    """Return the ``low`` (west or south) cell, ``high`` cell and ``toll`` of each edge with data.

    A leg is the part of a driver's or ride's track within one period of ``leg_seconds``. The cost
    is the default cost times the square root of the ratio of expected to observed drivers, each
    smoothed by adding ``prior_drivers``. Counting distinct drivers prevents a single very active
    device from making an edge look like a road.
    """
    previous_ping = F.col("previous")
    current_ping = F.struct("ts_ms", "lon", "lat")
    leg = floor_div(F.col("ts_ms"), 1000 * leg_seconds).alias("leg")
    steps = checkpoint(
        tracks.where(
            is_driving_step() & (F.col("cell") != F.col("previous_cell"))
        ).select(
            "driver_id", leg, previous_ping.alias("start"), current_ping.alias("end")
        )
    )
    legs = steps.groupBy("driver_id", "leg").agg(F.min("start"), F.max("end"))
    segments = (
        steps.withColumn("driven", F.lit(True))
        .union(legs.withColumn("driven", F.lit(False)))
        .select("driver_id", "driven", "start.lon", "start.lat", "end.lon", "end.lat")
        .toDF("driver_id", "driven", *COORDINATE_FIELDS)
    )
    cell_pair = F.col("cell"), F.get("cells", F.col("place") + 1)
    avoidance_ratio = (F.col("expected") + prior_drivers) / (
        F.col("seen") + prior_drivers
    )
    return (
        exact_cover(filter_bbox(segments, bbox))
        .select(
            "driver_id",
            "driven",
            "cells",
            F.posexplode_outer("cells").alias("place", "cell"),
        )
        .where(F.abs(cell_pair[0] - cell_pair[1]).isin(1, CELLS.rows))
        .select(
            "driver_id",
            "driven",
            F.least(*cell_pair).alias("low"),
            F.greatest(*cell_pair).alias("high"),
        )
        .distinct()
        .groupBy("low", "high")
        .agg(
            F.count_if("driven").alias("seen"),
            F.count_if(~F.col("driven")).alias("expected"),
        )
        .select(
            "low",
            "high",
            F.ceil(DEFAULT_EDGE_COST * F.sqrt(avoidance_ratio)).alias("toll"),
        )
    )


def learn_paces(tracks: DataFrame, prior_metres: float = 5_000.0) -> DataFrame:
    """Compute each cell's ``pace``: moving drivers' time per metre relative to the city average.

    Estimates are shrunk toward the average; a cell's own data gets half weight once
    ``prior_metres`` have been driven in it.
    """
    cell_totals = checkpoint(
        tracks.where(is_driving_step() & (F.col("speed") >= STANDSTILL_SPEED))
        .groupBy("cell")
        .agg(
            F.sum("step_seconds").alias("seconds"), F.sum("step_metres").alias("metres")
        )
    )
    city_speed = cell_totals.agg(F.sum("metres") / F.sum("seconds")).scalar()
    pace = (F.col("seconds") * city_speed + prior_metres) / (
        F.col("metres") + prior_metres
    )
    return cell_totals.select("cell", pace.alias("pace"))


def infer_routes(corridors: DataFrame, edge_costs: DataFrame) -> DataFrame:
    """Return the ``cells`` of the least-cost path, in driving order, for distinct corridors.

    Corridors are grouped by origin into blocks of 8 by 8 cells, each handled by one task. Edge
    costs are replicated to every block; there are at most two per cell in the bounding box, so task
    size is bounded by the grid. The search extends one cell beyond all learned edges and endpoints.
    Edges farther out all have the default cost, so no least-cost path can use them.
    """
    column = CELLS.column_of(F.col("origin"))
    row = CELLS.row_of(F.col("origin"))
    block_key = CELLS.key(
        floor_div(column, ORIGIN_BLOCK_SIZE), floor_div(row, ORIGIN_BLOCK_SIZE)
    )
    corridors = checkpoint(corridors.withColumn("block", block_key))
    all_blocks = corridors.agg(F.collect_set("block")).scalar()
    replicated_costs = edge_costs.withColumn("blocks", all_blocks)
    replicated_costs = replicated_costs.select(
        F.explode("blocks"), "low", "high", "toll"
    )
    routing_input = corridors.select(
        "block", *CORRIDOR_KEYS, F.lit(0).alias("toll")
    ).union(replicated_costs)
    schema = "origin bigint, destination bigint, cells array<bigint>"
    return apply_per_group(routing_input, ["block"], _route_block, schema)


def routed_cell_times(
    trips: DataFrame, edge_costs: DataFrame, paces: DataFrame
) -> DataFrame:
    """Return one row per trip and ``step`` of its inferred route, with the cell's ``block_time``.

    The duration is split in proportion to the cells' paces; a missing pace defaults to the average.
    """
    od_trips = checkpoint(
        with_origin_destination(trips).select("trip_id", "duration", *CORRIDOR_KEYS)
    )
    routes = infer_routes(od_trips.select(*CORRIDOR_KEYS).distinct(), edge_costs)
    steps = routes.select(*CORRIDOR_KEYS, F.posexplode("cells").alias("step", "cell"))
    pace = F.coalesce("pace", F.lit(1.0))
    time_share = pace / F.sum(pace).over(Window.partitionBy(*CORRIDOR_KEYS))
    steps_with_pace = skew_safe_join(steps, checkpoint(paces), ["cell"], "left")
    step_shares = checkpoint(
        steps_with_pace.select(*steps.columns, time_share.alias("share"))
    )
    return skew_safe_join(od_trips, step_shares, CORRIDOR_KEYS).select(
        "trip_id",
        "step",
        "cell",
        (F.col("duration") * F.col("share")).alias("block_time"),
    )


def _route_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Route one block's corridors. Rows with a zero ``toll`` are corridors; the rest are edges."""
    edge_costs = pdf["toll"].to_numpy()
    is_corridor = edge_costs == 0
    endpoints = np.stack(
        np.divmod(pdf[list(CORRIDOR_KEYS)].to_numpy(), CELLS.rows), axis=-1
    )
    grid_offset = endpoints.min(axis=(0, 1)) - 1
    endpoints -= grid_offset
    od_pairs = endpoints[is_corridor]
    shape = endpoints.max(axis=(0, 1)) + 2
    low = endpoints[~is_corridor, 0]
    high = endpoints[~is_corridor, 1]

    # cost_grid[axis, x, y] is the cost of the edge between a cell and its predecessor on that axis.
    cost_grid = np.full((2, *shape), DEFAULT_EDGE_COST, dtype=np.int64)
    cost_grid[(high - low).argmax(axis=1), *high.T] = edge_costs[~is_corridor]
    origins, origin_indices = np.unique(od_pairs[:, 0], axis=0, return_inverse=True)
    positions, step_counts = _backtrack_routes(
        od_pairs,
        origin_indices.ravel(),
        _compute_shortest_path_costs(origins, cost_grid),
        cost_grid,
    )
    cells = (positions + grid_offset) @ np.array([CELLS.rows, 1])
    paths = [
        cells[last_step::-1, route_index]
        for route_index, last_step in enumerate(step_counts)
    ]
    return pdf.loc[is_corridor, list(CORRIDOR_KEYS)].assign(cells=paths)


def _compute_shortest_path_costs(
    origins: np.ndarray, cost_grid: np.ndarray
) -> np.ndarray:
    """Compute each origin's minimum cost to every cell, relaxing rows and columns to convergence."""
    path_costs = np.full(
        (len(origins), *cost_grid.shape[1:]), _UNREACHABLE_COST, dtype=np.int64
    )
    path_costs[np.arange(len(origins)), *origins.T] = 0
    while True:
        previous_costs = path_costs
        for axis in (1, 2):
            prefix_sums = cost_grid[axis - 1].cumsum(axis=axis - 1, dtype=np.int64)
            path_costs = (
                np.minimum.accumulate(path_costs - prefix_sums, axis) + prefix_sums
            )
            path_costs = (
                np.flip(
                    np.minimum.accumulate(
                        np.flip(path_costs + prefix_sums, axis), axis
                    ),
                    axis,
                )
                - prefix_sums
            )
        if np.array_equal(previous_costs, path_costs):
            return path_costs


def _backtrack_routes(
    od_pairs: np.ndarray,
    origin_indices: np.ndarray,
    path_costs: np.ndarray,
    cost_grid: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack all routes from destination to origin; return their positions and step counts."""
    origins = od_pairs[:, 0]
    directions = od_pairs[:, 1] - od_pairs[:, 0]
    moves = np.array(EDGE_NEIGHBOUR_OFFSETS)[:, None]
    positions = [od_pairs[:, 1]]
    step_counts = np.zeros(len(od_pairs), dtype=int)
    while (active := (positions[-1] != origins).any(axis=1).nonzero()[0]).size:
        current = positions[-1][active]
        active_origin_indices = origin_indices[active]
        neighbours = np.clip(current + moves, 0, np.array(cost_grid.shape[1:]) - 1)
        edge_costs = cost_grid[
            np.abs(moves).argmax(axis=2),
            *np.moveaxis(np.maximum(current, neighbours), 2, 0),
        ]
        on_shortest_path = (
            path_costs[active_origin_indices, *np.moveaxis(neighbours, 2, 0)]
            + edge_costs
            == path_costs[active_origin_indices, *current.T]
        )
        cross_terms = (neighbours - origins[active]) * directions[active, ::-1]
        line_deviation = np.where(
            on_shortest_path, np.abs(cross_terms[..., 0] - cross_terms[..., 1]), np.inf
        )
        positions.append(positions[-1].copy())
        positions[-1][active] = neighbours[
            line_deviation.argmin(axis=0), np.arange(active.size)
        ]
        step_counts[active] += 1
    return np.stack(positions), step_counts
