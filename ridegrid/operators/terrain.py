"""Spatial analysis of the grid: hot spots, congested regions, gap filling, peaks and travel times.

``congestion`` always has one row per ``cell`` with its ``trips`` and ``avg_block_time``.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, STREET_BINS
from ridegrid.operators.cells import explode_neighbours
from ridegrid.parameters import CONGESTION_THRESHOLD_SECONDS, CITY_BOUNDS, Box
from ridegrid.plans.blocks import (
    ALL_NEIGHBOUR_OFFSETS,
    EDGE_NEIGHBOUR_OFFSETS,
    HALO_WIDTH,
    Rasters,
    iter_neighbour_views,
    apply_per_block,
    with_connected_component,
)
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint, checkpoint_with_stats


def detect_hot_spots(congestion: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Smooth each cell with its neighbours and test the result with the Getis-Ord Gi* statistic."""
    congestion = checkpoint(congestion)
    block_time = F.col("avg_block_time")
    num_cells, mean, stddev = congestion.agg(
        F.count("*"), F.avg(block_time), F.stddev_pop(block_time)
    ).first()
    num_neighbours = F.col("neighbours")
    z_score = F.col("z_score")
    std_error = F.lit(stddev) * F.sqrt(
        num_neighbours * (num_cells - num_neighbours) / max(num_cells - 1, 1)
    )
    spot_type = (
        F.when(z_score > critical_z, "hot")
        .when(z_score < -critical_z, "cold")
        .otherwise("none")
    )
    return (
        explode_neighbours(congestion)
        .groupBy("centre")
        .agg(
            F.max(F.when(F.col("cell") == F.col("centre"), F.col("cell"))).alias(
                "cell"
            ),
            F.count("*").alias("neighbours"),
            F.avg(block_time).alias("smoothed_time"),
        )
        .filter(F.col("cell").isNotNull())
        .withColumn(
            "z_score",
            F.try_divide(num_neighbours * (F.col("smoothed_time") - mean), std_error),
        )
        .withColumn("spot", spot_type)
        .drop("centre")
    )


def find_congested_regions(
    congestion: DataFrame, threshold: int = CONGESTION_THRESHOLD_SECONDS
) -> DataFrame:
    """Group adjacent congested cells into connected regions, each labelled by its lowest geohash."""
    congested = checkpoint(congestion.filter(F.round("avg_block_time", 6) > threshold))
    labelled_cells = checkpoint(with_connected_component(congested))
    regions = labelled_cells.groupBy("component").agg(
        F.min(CELLS.code(F.col("cell"))).alias("region"),
        F.count("*").alias("region_cells"),
        (F.sum(F.col("trips") * F.col("avg_block_time")) / F.sum("trips")).alias(
            "region_time"
        ),
    )
    return skew_safe_join(
        labelled_cells.select("component", "cell"), regions, ["component"]
    ).drop("component")


def fill_gaps(
    congestion: DataFrame, box: Box = CITY_BOUNDS, min_trips: int = 5
) -> DataFrame:
    """Impute ``block_time`` for every cell in a bounding box by iterative neighbour averaging.

    Cells with at least ``min_trips`` trips are the seeds. ``fill_round`` is 0 for seeds, and
    otherwise the distance in cells to the nearest seed. The result is empty if there are no seeds.
    """
    columns, rows = CELLS.span(box)
    column = F.col("id")
    cell_keys = F.sequence(
        CELLS.key(column, F.lit(rows[0])), CELLS.key(column, F.lit(rows[-1]))
    )
    grid = congestion.sparkSession.range(columns.start, columns.stop)
    observed = congestion.filter(F.col("trips") >= min_trips).select(
        "cell",
        F.col("avg_block_time").alias("block_time"),
        F.lit(0.0).alias("fill_round"),
    )
    cells = checkpoint(
        grid.select(F.explode(cell_keys).alias("cell")).join(observed, "cell", "left")
    )
    for first_round in count(1, HALO_WIDTH):
        filled, total = cells.agg(F.count("block_time"), F.count("*")).first()
        if filled in (0, total):
            return cells.dropna().withColumn(
                "fill_round", F.col("fill_round").cast("int")
            )
        cells = checkpoint(
            apply_per_block(
                cells, partial(_fill_from_neighbours, first_round=first_round)
            )
        )


def _fill_from_neighbours(
    rasters: Rasters, cell_mask: np.ndarray, first_round: int
) -> None:
    block_time = rasters["block_time"]
    for fill_round in range(first_round, first_round + HALO_WIDTH):
        neighbour_times = np.stack(
            list(iter_neighbour_views(block_time, ALL_NEIGHBOUR_OFFSETS))
        )
        frontier = (
            cell_mask & np.isnan(block_time) & ~np.isnan(neighbour_times).all(axis=0)
        )
        block_time[frontier] = np.nanmean(neighbour_times[:, frontier], axis=0)
        rasters["fill_round"][frontier] = fill_round


def compute_travel_time_from_hub(congestion: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest cell to every cell; null if unreachable.

    Moves are between cells that share an edge, and cost the mean of the two crossing times.
    """
    congestion = checkpoint(congestion.withColumn("code", CELLS.code(F.col("cell"))))
    hub = congestion.agg(F.min_by("code", F.struct(-F.col("trips"), "code"))).first()[0]
    cells = congestion.select(
        "cell",
        "avg_block_time",
        F.when(F.col("code") == hub, 0.0).alias("travel_seconds"),
    )
    travel_seconds = F.col("travel_seconds")
    while True:
        cells = checkpoint(
            apply_per_block(cells.withColumn("before", travel_seconds), _relax_edges)
        )
        if cells.filter(~travel_seconds.eqNullSafe(F.col("before"))).isEmpty():
            return cells.select(
                "cell", F.lit(hub).cast("string").alias("hub"), travel_seconds
            )


def _relax_edges(rasters: Rasters, cell_mask: np.ndarray) -> None:
    block_time = rasters["avg_block_time"]
    travel_seconds = rasters["travel_seconds"]
    costs = [
        (block_time + neighbour) / 2
        for neighbour in iter_neighbour_views(block_time, EDGE_NEIGHBOUR_OFFSETS)
    ]
    while True:
        previous_seconds = travel_seconds[cell_mask]
        for neighbour, cost in zip(
            iter_neighbour_views(travel_seconds, EDGE_NEIGHBOUR_OFFSETS), costs
        ):
            np.fmin(travel_seconds, neighbour + cost, out=travel_seconds)
        if np.array_equal(previous_seconds, travel_seconds[cell_mask], equal_nan=True):
            return


def find_pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Count pickups per street-level bin and assign each bin to a local peak by hill climbing.

    Pointer jumping replaces each bin's parent with its grandparent on every iteration, so the
    number of iterations is logarithmic in the path length.
    """
    bins = (
        trips.groupBy(STREET_BINS.key_at(F.col("pu_lon"), F.col("pu_lat")).alias("bin"))
        .agg(F.count("*").alias("pickups"))
        .withColumn("code", STREET_BINS.code(F.col("bin")))
    )
    is_centre = F.col("bin") == F.col("centre")
    pointers = checkpoint(
        explode_neighbours(bins, "bin", STREET_BINS)
        .groupBy("centre")
        .agg(
            F.max(F.when(is_centre, F.col("code"))).alias("bin_code"),
            F.max(F.when(is_centre, F.col("pickups"))).alias("pickups"),
            F.min_by("code", F.struct(-F.col("pickups"), "code")).alias("peak_code"),
        )
        .filter(F.col("bin_code").isNotNull())
        .drop("centre")
    )
    while True:
        parent_pointers = pointers.select("bin_code", "peak_code").toDF(
            "peak_code", "beyond"
        )
        pointers = checkpoint_with_stats(
            pointers.join(parent_pointers, "peak_code").select(
                "bin_code",
                "pickups",
                F.col("beyond").alias("peak_code"),
                (F.col("beyond") != F.col("peak_code")).alias("climbed"),
            )
        )
        if pointers.filter("climbed").isEmpty():
            break
    totals = pointers.groupBy("peak_code").agg(
        F.sum("pickups").alias("hotspot_pickups")
    )
    return skew_safe_join(pointers, totals, ["peak_code"]).select(
        "bin_code", "pickups", "peak_code", "hotspot_pickups"
    )
