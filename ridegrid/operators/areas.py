"""Match points and trips to service areas: bounding boxes that may touch, overlap or nest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, GeohashGrid
from ridegrid.operators.congestion import cell_congestion
from ridegrid.operators.covers import compute_cell_times
from ridegrid.operators.live import DEMAND, SUPPLY, ratio
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint

BOUND_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")
MAX_TILES_ACROSS = 128
BITS_PER_LEVEL = 4


def area_contains(lon: Column, lat: Column) -> Column:
    """Check whether a point lies strictly inside the area bounds in the same row."""
    min_lon, max_lon, min_lat, max_lat = map(F.col, BOUND_COLUMNS)
    return (lon > min_lon) & (lon < max_lon) & (lat > min_lat) & (lat < max_lat)


def _tile_index_at_level(index: Column) -> Column:
    return F.call_function("shiftright", index, F.col("level") * BITS_PER_LEVEL)


class AreaIndex:
    """Spatial index that matches points to areas with an equi-join instead of a cross join.

    Each area is indexed by the tiles it overlaps, at the finest level where it spans at most
    ``MAX_TILES_ACROSS`` tiles. A very large area therefore neither inflates the index nor makes it
    less selective for small areas. Areas with null, NaN or reversed bounds match no points.
    """

    def __init__(self, areas: DataFrame, grid: GeohashGrid = CELLS) -> None:
        min_lon, max_lon, min_lat, max_lat = map(F.col, BOUND_COLUMNS)
        west = grid.column_at(min_lon)
        east = grid.column_at(max_lon)
        south = grid.row_at(min_lat)
        north = grid.row_at(max_lat)
        span_ratio = (F.greatest(east - west, north - south) + 1) / MAX_TILES_ACROSS
        level = F.greatest(F.ceil(F.log2(span_ratio) / BITS_PER_LEVEL), F.lit(0)).cast(
            "int"
        )
        self._grid = grid
        self._tiles = checkpoint(
            areas.select("area_id", *BOUND_COLUMNS)
            .dropna(subset=BOUND_COLUMNS)
            .filter((min_lon < max_lon) & (min_lat < max_lat))
            .withColumn("level", level)
            .withColumn(
                "tile_column",
                F.explode(
                    F.sequence(_tile_index_at_level(west), _tile_index_at_level(east))
                ),
            )
            .withColumn(
                "tile_row",
                F.explode(
                    F.sequence(_tile_index_at_level(south), _tile_index_at_level(north))
                ),
            )
        )
        self._levels = sorted(self._tiles.agg(F.collect_set("level")).first()[0]) or [0]
        self._small = fits_broadcast(self._tiles)

    def match(self, points: DataFrame, lon: Column, lat: Column) -> DataFrame:
        """Return one row per point and containing area, with the area's ID and bounds."""
        join_keys = ["level", "tile_column", "tile_row"]
        probes = points.withColumn("level", F.explode(F.lit(self._levels))).withColumns(
            {
                "tile_column": _tile_index_at_level(self._grid.column_at(lon)),
                "tile_row": _tile_index_at_level(self._grid.row_at(lat)),
            }
        )
        candidates = skew_safe_join(probes, self._tiles, join_keys, small=self._small)
        return candidates.filter(area_contains(lon, lat)).drop(*join_keys)


def congestion_by_area(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute cell congestion per area from the trips that start and end inside it."""
    pickup_matches = AreaIndex(areas).match(trips, F.col("pu_lon"), F.col("pu_lat"))
    intra_area_trips = pickup_matches.filter(
        area_contains(F.col("do_lon"), F.col("do_lat"))
    )
    return cell_congestion(compute_cell_times(intra_area_trips), "area_id")


def area_supply_demand(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Count pings, distinct drivers and orders per area and window; add the supply-demand ratio."""
    return (
        AreaIndex(areas)
        .match(points, F.col("lon"), F.col("lat"))
        .groupBy("area_id", "window")
        .agg(
            F.count_if(F.col("side") == SUPPLY).alias("supply"),
            F.count_distinct("driver_id").alias("drivers"),
            F.count_if(F.col("side") == DEMAND).alias("demand"),
        )
        .withColumn("ratio", ratio())
    )


def detect_area_crossings(steps: DataFrame, index: AreaIndex) -> DataFrame:
    """Return the areas that each ping enters or exits, given the driver's ``previous`` position.

    An exit is an entry with the two positions swapped, so a single join detects both.
    """
    current_position = F.struct("lon", "lat")
    previous_position = F.struct("previous.lon", "previous.lat")
    crossing_structs = [
        F.struct(
            F.lit(crossing).alias("crossing"),
            inside.alias("within"),
            outside.alias("beyond"),
        )
        for crossing, inside, outside in (
            ("enter", current_position, previous_position),
            ("exit", previous_position, current_position),
        )
    ]
    probes = steps.select(
        "record_id", "driver_id", "record_ts", F.inline(F.array(*crossing_structs))
    )
    both_inside = F.coalesce(
        area_contains(F.col("beyond.lon"), F.col("beyond.lat")), F.lit(False)
    )
    return (
        index.match(probes, F.col("within.lon"), F.col("within.lat"))
        .filter(~both_inside)
        .select("record_id", "area_id", "driver_id", "record_ts", "crossing")
    )
