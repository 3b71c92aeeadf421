"""Fleet rebalancing: minimum-cost moves from cells with a driver surplus to those with a deficit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, ZONES
from ridegrid.plans.workers import apply_per_group

_PLAN_KEYS = ("start", "zone")
_MOVE_SCHEMA = (
    "start bigint, from_cell bigint, to_cell bigint, moved bigint, grid_steps int"
)


def rebalance_fleet(supply_demand: DataFrame) -> DataFrame:
    """Return the moves that fill as much of the deficit as possible in the fewest total grid steps.

    Takes the output of ``compute_distinct_supply_ratio``. Each window and zone is solved
    independently. A zone has 1024 cells, which bounds the problem size regardless of fleet size.
    """
    net_supply = F.col("spare")
    zone_window = Window.partitionBy(*_PLAN_KEYS)
    imbalanced_cells = (
        supply_demand.select(
            F.unix_seconds("window_start").alias("start"),
            CELLS.parent(F.col("cell"), ZONES).alias("zone"),
            "cell",
            (F.col("drivers") - F.col("ride_orders")).alias("spare"),
        )
        .where(net_supply != 0)
        .withColumn(
            "mixed",
            (F.max(net_supply).over(zone_window) > 0)
            & (F.min(net_supply).over(zone_window) < 0),
        )
        .where("mixed")
    )
    return apply_per_group(
        imbalanced_cells, _PLAN_KEYS, _rebalance_zone, _MOVE_SCHEMA
    ).select(
        F.timestamp_seconds("start").alias("window_start"),
        "from_cell",
        "to_cell",
        "moved",
        "grid_steps",
    )


def _rebalance_zone(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("cell")
    cell_ids = cells["cell"].to_numpy()
    net_supply = cells["spare"].to_numpy()
    is_source = net_supply > 0
    is_sink = net_supply < 0
    grid_steps = sum(
        np.abs(coords[is_source, None] - coords[is_sink])
        for coords in np.divmod(cell_ids, CELLS.rows)
    )
    flow = solve_min_cost_transport(
        net_supply[is_source], -net_supply[is_sink], grid_steps
    )
    source_idx, sink_idx = flow.nonzero()
    return pd.DataFrame(
        {
            "start": cells["start"].iloc[0],
            "from_cell": cell_ids[is_source][source_idx],
            "to_cell": cell_ids[is_sink][sink_idx],
            "moved": flow[source_idx, sink_idx],
            "grid_steps": grid_steps[source_idx, sink_idx],
        }
    )


def solve_min_cost_transport(
    surplus: np.ndarray, deficit: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each sink, using successive shortest paths.

    An augmenting path may cancel earlier flow, which is what makes the solution optimal.
    """
    if surplus.sum() < deficit.sum():
        return solve_min_cost_transport(deficit, surplus, cost.T).T
    surplus, deficit = surplus.copy(), deficit.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while deficit.any():
        sink_dist, sink_pred, source_pred = _find_shortest_paths(surplus, flow, cost)
        for target in sorted(deficit.nonzero()[0], key=sink_dist.__getitem__):
            sinks, sources = [target], [sink_pred[target]]
            while source_pred[sources[-1]] >= 0:
                sinks.append(source_pred[sources[-1]])
                sources.append(sink_pred[sinks[-1]])
            reverse_edges = sources[:-1], sinks[1:]
            amount = min(deficit[target], surplus[sources[-1]], *flow[reverse_edges])
            if amount:
                flow[sources, sinks] += amount
                flow[reverse_edges] -= amount
                deficit[target] -= amount
                surplus[sources[-1]] -= amount
    return flow


def _find_shortest_paths(
    surplus: np.ndarray, flow: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph from all sources with remaining surplus.

    Returns each sink's distance, each sink's predecessor source, and each source's predecessor
    sink (via a reverse edge), or -1 if it has none.
    """
    source_dist = np.where(surplus > 0, 0.0, np.inf)
    sink_dist = np.full(cost.shape[1], np.inf)
    sink_pred = np.full(cost.shape[1], -1)
    source_pred = np.full(cost.shape[0], -1)
    sources = surplus.nonzero()[0]
    while len(sources):
        forward_dist = source_dist[sources, None] + cost[sources]
        sinks = (forward_dist.min(axis=0) < sink_dist).nonzero()[0]
        if not len(sinks):
            break
        sink_dist[sinks] = forward_dist[:, sinks].min(axis=0)
        sink_pred[sinks] = sources[forward_dist[:, sinks].argmin(axis=0)]
        reverse_dist = np.where(
            flow[:, sinks] > 0, sink_dist[sinks] - cost[:, sinks], np.inf
        )
        sources = (reverse_dist.min(axis=1) < source_dist).nonzero()[0]
        source_dist[sources] = reverse_dist[sources].min(axis=1)
        source_pred[sources] = sinks[reverse_dist[sources].argmin(axis=1)]
    return sink_dist, sink_pred, source_pred
