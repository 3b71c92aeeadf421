"""Queries for driver GPS tracks, order matching and dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import supply, tracks
from ridegrid.operators.cells import cells_to_geohashes, encode_geohashes
from ridegrid.operators.matching import match_orders
from ridegrid.operators.nearest import find_nearest_driver
from ridegrid.operators.rebalancing import rebalance_fleet
from ridegrid.operators.rides import find_frequent_segments
from ridegrid.queries import inputs


def _with_endpoint_geohashes(moves_df: DataFrame) -> DataFrame:
    column_mapping = {"from_cell": "from_code", "to_cell": "to_code"}
    return encode_geohashes(moves_df, *column_mapping).withColumnsRenamed(
        column_mapping
    )


def driver_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cleaned track with the duration, distance and speed of every step."""
    step_cols = ("step_seconds", "step_metres", "speed")
    tracks_df = inputs.load_tracks(spark, data_dir)
    return cells_to_geohashes(
        tracks_df.select("driver_id", "ts_ms", "lon", "lat", "cell", *step_cols)
    )


def suspect_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers with implausible position jumps, which suggest shared IDs or faulty devices."""
    return tracks.find_suspect_drivers(inputs.load_tracks(spark, data_dir))


def driver_cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed dwell time for each driver visit to a cell."""
    return cells_to_geohashes(
        tracks.sessionize_cell_visits(inputs.load_tracks(spark, data_dir))
    )


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-to-cell transition counts and probabilities from driver tracks."""
    return _with_endpoint_geohashes(
        tracks.compute_cell_transitions(inputs.load_tracks(spark, data_dir))
    )


def cell_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed and stopped-time share per cell and ten-minute window, independent of ping rate."""
    return cells_to_geohashes(
        tracks.compute_cell_speed(inputs.load_tracks(spark, data_dir))
    )


def busy_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road segments that many rides traverse end to end, with their travel times."""
    return find_frequent_segments(inputs.rides(spark, data_dir))


def order_nearest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest driver to each order at the time it arrived."""
    return find_nearest_driver(
        inputs.pings(spark, data_dir), inputs.orders(spark, data_dir)
    )


def order_wait_for_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's wait time until the next driver ping in its cell."""
    pings_df = inputs.pings(spark, data_dir)
    orders_df = inputs.orders(spark, data_dir)
    return cells_to_geohashes(supply.compute_wait_for_supply(pings_df, orders_df))


def order_driver_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders one-to-one with drivers in the same minute and cell, closest pairs first."""
    return cells_to_geohashes(
        match_orders(inputs.pings(spark, data_dir), inputs.orders(spark, data_dir))
    )


def fleet_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest moves that relocate surplus drivers to cells with more orders than drivers."""
    pings_df = inputs.pings(spark, data_dir)
    orders_df = inputs.orders(spark, data_dir)
    return _with_endpoint_geohashes(
        rebalance_fleet(supply.compute_distinct_supply_ratio(pings_df, orders_df))
    )
