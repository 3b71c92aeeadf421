"""Batch queries that backfill the live metrics and their intermediate tables from archived messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridegrid.jobs.feed_check import check_feeds
from ridegrid.operators import areas, cells, live, messages, supply
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.plans.lineage import new_work_dir
from ridegrid.queries import inputs
from ridegrid.sources.files import HadoopFolder, join_path
from ridegrid.sources.reports import report_malformed_counts
from ridegrid.sources.warehouse import read_table


def _with_window_start_and_geohash(df: DataFrame) -> DataFrame:
    return cells_to_geohashes(live.flatten_window(df))


def _load_minute_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.count_driver_minute_pings(
        live.with_cell_and_window(inputs.pings(spark, data_dir))
    )


def _materialize_typed_feed(
    raw_df: DataFrame, parse: Callable[..., DataFrame], feed: str
) -> DataFrame:
    """Parse a feed, materialize it as Parquet and report how many malformed messages were dropped."""
    spark = raw_df.sparkSession
    observation = Observation()
    output_dir = new_work_dir(spark, f"typed-{feed}")
    parsed_df = parse(raw_df, observation)
    parsed_df.write.parquet(join_path(output_dir, "table"))
    report_malformed_counts(HadoopFolder(spark, output_dir), feed, observation.get)
    return spark.read.schema(parsed_df.schema).parquet(join_path(output_dir, "table"))


def pings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse driver messages into typed pings, dropping malformed ones and reporting their count."""
    return _materialize_typed_feed(
        read_table(spark, data_dir, "ping_messages"), messages.parse_pings, "pings"
    )


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order messages into typed orders, dropping malformed ones and reporting their count."""
    return _materialize_typed_feed(
        read_table(spark, data_dir, "order_messages"), messages.parse_orders, "orders"
    )


def supply_demand_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union pings (side 0) and orders (side 1) into one table of points."""
    return inputs.points(spark, data_dir).select(
        "side", "record_id", "record_ts", "lon", "lat"
    )


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping and order to the grid cell that contains it."""
    points = inputs.points(spark, data_dir).select("side", "record_id", "lon", "lat")
    return cells_to_geohashes(cells.assign_cells(points))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping and order to a 10-minute tumbling window by arrival time."""
    return live.with_tumbling_window(inputs.points(spark, data_dir)).select(
        "side",
        "record_id",
        "record_ts",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def cell_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per cell and 10-minute window."""
    return _with_window_start_and_geohash(
        live.count_cell_supply(live.with_cell_and_window(inputs.pings(spark, data_dir)))
    )


def cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per cell and 10-minute window."""
    return _with_window_start_and_geohash(
        live.count_cell_demand(
            live.with_cell_and_window(inputs.orders(spark, data_dir))
        )
    )


def supply_demand_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply, demand and their ratio per cell and 10-minute window."""
    return cells_to_geohashes(inputs.load_ratios(spark, data_dir))


def driver_minute_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per window, cell, driver and event-time (device clock) minute."""
    return _with_window_start_and_geohash(_load_minute_pings(spark, data_dir))


def driver_cell_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's dwell time per cell and 10-minute window."""
    return _with_window_start_and_geohash(
        live.compute_driver_dwell(_load_minute_pings(spark, data_dir))
    )


def cell_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live congestion index per cell and 10-minute window."""
    dwell = live.compute_driver_dwell(_load_minute_pings(spark, data_dir))
    return _with_window_start_and_geohash(live.compute_congestion_index(dwell))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and return health metrics per topic and 10-minute window."""
    raw_pings = read_table(spark, data_dir, "ping_messages")
    raw_orders = read_table(spark, data_dir, "order_messages")
    return check_feeds(raw_pings, raw_orders, new_work_dir(spark, "malformed-messages"))


def area_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply, demand and their ratio per service area and 10-minute window."""
    points = live.with_tumbling_window(inputs.points(spark, data_dir))
    service_areas = read_table(spark, data_dir, "service_areas")
    return live.flatten_window(areas.area_supply_demand(points, service_areas))


def neighbourhood_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply/demand ratio over each cell and its eight neighbours."""
    neighbourhood_ratios = supply.neighbourhood_ratio(
        inputs.load_ratios(spark, data_dir)
    )
    return cells_to_geohashes(neighbourhood_ratios.drop("supply", "demand"))


def distinct_supply_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of distinct drivers to distinct orders per cell, unaffected by ping rates or duplicates."""
    pings = inputs.pings(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    return cells_to_geohashes(supply.compute_distinct_supply_ratio(pings, orders))


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's runs of consecutive windows in which demand exceeded supply."""
    return cells_to_geohashes(
        supply.find_shortage_episodes(inputs.load_ratios(spark, data_dir))
    )
