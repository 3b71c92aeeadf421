"""Block-partitioned algorithms that propagate values between neighbouring grid cells.

Propagating one cell per shuffle would need as many shuffles as the grid is wide. Instead, the grid
is partitioned into fixed-size square blocks. Each task runs many iterations within its block, and
only propagation across block boundaries needs another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import floor_div
from ridegrid.functions.grid import CELLS
from ridegrid.plans.lineage import checkpoint, checkpoint_with_stats
from ridegrid.plans.workers import apply_per_group

BLOCK_SIZE = 32
HALO_WIDTH = 16
MERGE_BITS = 6

EDGE_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))
ALL_NEIGHBOUR_OFFSETS = (*EDGE_NEIGHBOUR_OFFSETS, (1, 1), (1, -1), (-1, 1), (-1, -1))

Rasters = dict[str, np.ndarray]

_CELL_BITS = CELLS.column_bits + CELLS.row_bits


def iter_neighbour_views(
    raster: np.ndarray, offsets: tuple[tuple[int, int], ...]
) -> Iterator[np.ndarray]:
    """Yield a raster of each cell's neighbour for every offset, with NaN for out-of-bounds cells."""
    padded = np.pad(raster, 1, constant_values=np.nan)
    size = len(raster)
    for dx, dy in offsets:
        yield padded[1 + dx : 1 + dx + size, 1 + dy : 1 + dy + size]


def apply_per_block(
    cells_df: DataFrame, update_fn: Callable[[Rasters, np.ndarray], None]
) -> DataFrame:
    """Apply ``update_fn`` to each block, padded with a halo of ``HALO_WIDTH`` cells.

    ``cells_df`` must have one row per ``cell``, and all other columns must be doubles. ``update_fn``
    receives one raster per column (NaN for null), which it updates in place, and a mask of the cells
    that exist. Up to ``HALO_WIDTH`` neighbour-to-neighbour iterations give the same result as on the
    unpartitioned grid.
    """
    value_cols = [name for name in cells_df.columns if name != "cell"]
    size = BLOCK_SIZE + 2 * HALO_WIDTH

    def process_block(block: pd.DataFrame) -> pd.DataFrame:
        column, row = np.divmod(block["cell"].to_numpy(), CELLS.rows)
        x = column - block["block_column"].iloc[0] * BLOCK_SIZE + HALO_WIDTH
        y = row - block["block_row"].iloc[0] * BLOCK_SIZE + HALO_WIDTH
        is_interior = (np.minimum(x, y) >= HALO_WIDTH) & (
            np.maximum(x, y) < HALO_WIDTH + BLOCK_SIZE
        )
        exists = np.zeros((size, size), dtype=bool)
        exists[x, y] = True
        rasters = {name: np.full((size, size), np.nan) for name in value_cols}
        for name, raster in rasters.items():
            raster[x, y] = block[name]
        if is_interior.any():
            update_fn(rasters, exists)
        updated = {
            name: raster[x[is_interior], y[is_interior]]
            for name, raster in rasters.items()
        }
        return block.loc[is_interior, ["cell"]].assign(**updated)

    def explode_block_indices(index: Column) -> Column:
        return F.explode(
            F.sequence(
                floor_div(index - HALO_WIDTH, BLOCK_SIZE),
                floor_div(index + HALO_WIDTH, BLOCK_SIZE),
            )
        )

    replicated_df = cells_df.withColumn(
        "block_column", explode_block_indices(CELLS.column_of(F.col("cell")))
    )
    replicated_df = replicated_df.withColumn(
        "block_row", explode_block_indices(CELLS.row_of(F.col("cell")))
    )
    schema = ", ".join(["cell bigint", *[f"{name} double" for name in value_cols]])
    return apply_per_group(
        replicated_df, ["block_column", "block_row"], process_block, schema
    )


def with_connected_component(
    cells_df: DataFrame, time_step: Column | None = None
) -> DataFrame:
    """Add a ``component`` column that labels each connected component of adjacent cells.

    If ``time_step`` is given (an integer such as a window index), adjacency also extends to the
    previous and next step. ``cells_df`` must be unique by cell, or by cell and time step, and is
    scanned several times.

    Edges are resolved within small blocks first. The remaining edges connect components across block
    boundaries and are resolved in blocks 64 times as wide, so three levels cover the globe.
    """
    time_lags = [0] if time_step is None else [0, 1]
    time_step = F.lit(0) if time_step is None else time_step

    def encode_node_id(step: Column, cell: Column) -> Column:
        return F.shiftleft(step.cast("bigint"), _CELL_BITS) + cell

    labelled_df = cells_df.withColumn(
        "component", encode_node_id(time_step, F.col("cell"))
    )
    offsets = [
        [lag, dx, dy]
        for lag in time_lags
        for dx, dy in (*ALL_NEIGHBOUR_OFFSETS, (0, 0))
    ]
    lag, dx, dy = (F.col("offset")[axis] for axis in range(3))
    neighbour_id = encode_node_id(time_step - lag, CELLS.shifted(F.col("cell"), dx, dy))
    edges_df = (
        labelled_df.withColumn("offset", F.explode(F.lit(offsets)))
        .select(F.col("component").alias("high"), neighbour_id.alias("low"))
        .where(F.col("low") < F.col("high"))
        .join(labelled_df.select(F.col("component").alias("low")), "low", "left_semi")
    )
    for bits in count(MERGE_BITS, MERGE_BITS):
        block_key = _block_key(F.col("low"), bits)
        is_same_block = block_key == _block_key(F.col("high"), bits)
        label_mapping_df = apply_per_group(
            edges_df.where(is_same_block).withColumn("block", block_key),
            ["block"],
            _merge_components,
            "old bigint, new bigint",
        )
        label_mapping_df = checkpoint_with_stats(label_mapping_df)
        labelled_df = _relabel(labelled_df, "component", label_mapping_df)
        cross_block_df = _relabel(
            _relabel(edges_df.where(~is_same_block), "low", label_mapping_df),
            "high",
            label_mapping_df,
        )
        edges_df = checkpoint(cross_block_df.distinct())
        if edges_df.isEmpty():
            return labelled_df


def _block_key(node_id: Column, bits: int) -> Column:
    cell = node_id.bitwiseAND((1 << _CELL_BITS) - 1)
    axes = (
        F.shiftrightunsigned(node_id, _CELL_BITS),
        CELLS.column_of(cell),
        CELLS.row_of(cell),
    )
    return F.array(*[F.shiftright(axis, bits) for axis in axes])


def _relabel(df: DataFrame, column: str, label_mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        label_mapping_df.withColumnRenamed("old", column), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _merge_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a block's edge list to the smallest node ID in its connected component."""
    node_ids, endpoints = np.unique(
        edges[["low", "high"]].to_numpy(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(node_ids))
    while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"old": node_ids, "new": node_ids[root]})
