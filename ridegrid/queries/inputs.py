"""Loaders that build the shared query inputs from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import covers, live, messages, trips
from ridegrid.operators.rides import extract_ride_pings
from ridegrid.operators.tracks import driver_tracks
from ridegrid.sources.brokers import ORDERS, PINGS
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.warehouse import read_table

_FEED_TABLES = {PINGS: "ping_messages", ORDERS: "order_messages"}


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def load_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.parse_trips(load_raw_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trips within the report year and the city bounds."""
    return trips.clean_trips(load_raw_trips(spark, data_dir)).select(
        "trip_id", *trips.TYPED_COLUMNS
    )


def load_cell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return covers.compute_cell_times(clean_trips(spark, data_dir))


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_pings(read_table(spark, data_dir, _FEED_TABLES[PINGS]))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_orders(read_table(spark, data_dir, _FEED_TABLES[ORDERS]))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.union_pings_and_orders(pings(spark, data_dir), orders(spark, data_dir))


def load_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    windowed_points = live.with_cell_and_window(points(spark, data_dir))
    return live.flatten_window(live.supply_demand_ratio(windowed_points))


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    windowed_points = live.with_cell_and_window(points(spark, data_dir))
    return live.compute_live_metrics(live.count_driver_minute_pings(windowed_points))


def load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_tracks(pings(spark, data_dir))


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_ride_pings(read_table(spark, data_dir, "road_pings"))


def build_message_replay(
    spark: SparkSession, data_dir: str, *feeds: str, keys: bool = False
) -> ArchiveReplay:
    """Build a replay of the given feeds' archived messages as input for a streaming job.

    No metric uses the message key, so ``msg_key`` is dropped unless ``keys`` is true.
    """
    tables = {feed: read_table(spark, data_dir, _FEED_TABLES[feed]) for feed in feeds}
    drop_cols = [] if keys else ["msg_key"]
    return ArchiveReplay.of_messages(
        **{feed: table.drop(*drop_cols) for feed, table in tables.items()}
    )
