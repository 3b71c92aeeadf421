"""Supply and demand metrics beyond the raw ratio of pings to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    window_start,
)
from ridegrid.operators.cells import assign_cells, explode_neighbours
from ridegrid.operators.live import DEMAND, SUPPLY, ratio, union_pings_and_orders
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.lineage import checkpoint

WAIT_BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE


def has_shortage() -> Column:
    """Return whether a row of ``supply_demand_ratio`` has more orders than pings."""
    return F.col("demand") > F.col("supply")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Drop duplicate order messages replayed by the broker."""
    return orders.select("record_id", "record_ts", "lon", "lat").distinct()


def get_latest_positions(
    pings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each driver's latest reported position per arrival-time window."""
    start = window_start(F.col("record_ts"), window_seconds).alias("window_start")
    return (
        pings.groupBy(start, "driver_id")
        .agg(F.max(F.struct("ts_ms", "record_id", "lon", "lat")).alias("last"))
        .select("window_start", "driver_id", "last.lon", "last.lat")
    )


def compute_distinct_supply_ratio(pings: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the driver-to-order ratio, deduplicating drivers per window and orders globally."""
    fallback_key = F.when(F.col("order_id").isNull(), F.col("record_id"))
    first_messages = (
        orders.groupBy("order_id", fallback_key)
        .agg(F.min(F.struct("record_ts", "record_id", "lon", "lat")).alias("first"))
        .select(
            window_start("first.record_ts").alias("window_start"),
            "first.lon",
            "first.lat",
        )
    )
    return (
        assign_cells(
            union_pings_and_orders(get_latest_positions(pings), first_messages)
        )
        .groupBy("window_start", "cell")
        .agg(
            F.count_if(F.col("side") == SUPPLY).alias("drivers"),
            F.count_if(F.col("side") == DEMAND).alias("ride_orders"),
        )
        .withColumn("ratio", ratio("drivers", "ride_orders"))
    )


def neighbourhood_ratio(ratios: DataFrame) -> DataFrame:
    """Add supply, demand and their ratio aggregated over each cell and its eight neighbours."""
    is_centre = F.col("cell") == F.col("centre")
    measures = ("supply", "demand", "ratio")
    return (
        explode_neighbours(ratios)
        .groupBy("window_start", "centre")
        .agg(
            *[F.max(F.when(is_centre, F.col(name))).alias(name) for name in measures],
            F.sum("supply").alias("near_supply"),
            F.sum("demand").alias("near_demand"),
        )
        .filter(F.col("ratio").isNotNull())
        .withColumnRenamed("centre", "cell")
        .withColumn("near_ratio", ratio("near_supply", "near_demand"))
    )


def find_shortage_episodes(ratios: DataFrame, min_windows: int = 2) -> DataFrame:
    """Find runs of consecutive windows in which a cell's demand exceeded its supply."""
    start = F.unix_seconds("window_start")
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("window_start"))
    return (
        ratios.filter(has_shortage())
        .withColumn("run", floor_div(start, WINDOW_SECONDS) - row_number)
        .groupBy("cell", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.timestamp_seconds(F.max(start) + WINDOW_SECONDS).alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("supply").alias("supply"),
            F.sum("demand").alias("demand"),
            F.min("ratio").alias("worst_ratio"),
        )
        .filter(F.col("windows") >= min_windows)
        .drop("run")
    )


def compute_wait_for_supply(
    pings: DataFrame, orders: DataFrame, max_wait_seconds: int = 30 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Match each order to the first driver seen in its cell within ``max_wait_seconds``.

    This is a forward as-of join, so no order is ever paired with more than one ping. Both feeds are
    reduced to one timeline of distinct timestamps per cell, which is split into time buckets and
    scanned in descending order. Each bucket is seeded with the earliest ping from later buckets.
    """
    record_micros = F.unix_micros("record_ts").alias("at")
    order_events = assign_cells(orders).select("record_id", "cell", record_micros)
    ping_events = assign_cells(pings).select("driver_id", "cell", record_micros)
    timeline = checkpoint(
        union_pings_and_orders(ping_events, order_events)
        .groupBy("cell", "at")
        .agg(
            F.min("driver_id").alias("driver_id"),
            (F.max("side") == DEMAND).alias("ordered"),
        )
        .withColumn(
            "stretch", floor_div(F.col("at"), WAIT_BUCKET_SECONDS * MICROS_PER_SECOND)
        )
    )
    ping = F.when(F.col("driver_id").isNotNull(), F.struct("at", "driver_id"))
    cell_window = Window.partitionBy("cell").orderBy(F.desc("stretch"))
    seed_pings = (
        timeline.groupBy("cell", "stretch")
        .agg(F.min(ping).alias("ping"), F.max("ordered").alias("needed"))
        .withColumn(
            "ping",
            F.min("ping").over(cell_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("needed") & F.col("ping").isNotNull())
        .select("cell", "stretch", "ping.*", F.lit(False).alias("ordered"))
    )
    bucket_window = Window.partitionBy("cell", "stretch").orderBy(F.desc("at"))
    wait_seconds = (F.col("answer.at") - F.col("at")) / MICROS_PER_SECOND
    matches = (
        timeline.unionByName(seed_pings)
        .withColumn(
            "answer",
            F.min(ping).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(F.col("ordered") & (wait_seconds <= max_wait_seconds))
        .select("cell", "at", "answer.driver_id", wait_seconds.alias("wait_seconds"))
    )
    return (
        order_events.distinct()
        .join(matches, ["cell", "at"], "left")
        .select("record_id", "cell", "driver_id", "wait_seconds")
    )
