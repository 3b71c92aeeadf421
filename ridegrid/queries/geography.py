"""Spatial queries over the city grid: flows, regions, travel times and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import covers, flows, terrain
from ridegrid.operators.cells import cells_to_geohashes, encode_geohashes
from ridegrid.operators.congestion import cell_congestion
from ridegrid.queries import inputs


def _load_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_congestion(inputs.load_cell_times(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and travel times for each origin-destination cell pair."""
    od_matrix_df = flows.build_origin_destination_matrix(
        inputs.clean_trips(spark, data_dir)
    )
    return encode_geohashes(od_matrix_df, *flows.CORRIDOR_KEYS)


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's net vehicle inflow or outflow over the day."""
    return cells_to_geohashes(flows.net_flow(inputs.clean_trips(spark, data_dir)))


def cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of occupied taxis in each cell, sampled every ten minutes."""
    return cells_to_geohashes(
        flows.compute_occupancy(inputs.clean_trips(spark, data_dir))
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's PageRank in the trip graph, which estimates the long-run fleet distribution."""
    return cells_to_geohashes(
        flows.compute_cell_pagerank(inputs.clean_trips(spark, data_dir))
    )


def congestion_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed congestion map with significant hot (slow) and cold (fast) spots."""
    return cells_to_geohashes(
        terrain.detect_hot_spots(_load_congestion(spark, data_dir))
    )


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent congested cells into labelled regions."""
    return cells_to_geohashes(
        terrain.find_congested_regions(_load_congestion(spark, data_dir))
    )


def congestion_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citywide congestion map, with gaps imputed from cells that have enough data."""
    return cells_to_geohashes(terrain.fill_gaps(_load_congestion(spark, data_dir)))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest cell to every other cell."""
    cell_times_df = covers.compute_cell_times(
        inputs.clean_trips(spark, data_dir), covers.exact_cover
    )
    return cells_to_geohashes(
        terrain.compute_travel_time_from_hub(cell_congestion(cell_times_df))
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street-level pickup hotspots and their catchment areas."""
    return terrain.find_pickup_hotspots(inputs.clean_trips(spark, data_dir))
