"""Live metrics per cell and window: the supply-to-demand ratio and the congestion index.

The same transformations run on batch archives and on watermarked streams. Rows carry the ``window``
struct from ``with_tumbling_window`` until ``flatten_window`` replaces it with ``window_start``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_MINUTE, truncating_div
from ridegrid.operators.cells import assign_cells
from ridegrid.parameters import WINDOW_SECONDS

SUPPLY, DEMAND = 0, 1
METRICS = ("congestion", "ratio")


def with_tumbling_window(
    df: DataFrame, time_col: str = "record_ts", window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add each row's tumbling ``window``. Windows are aligned to the UTC hour."""
    return df.withColumn("window", F.window(time_col, f"{window_seconds} seconds"))


def with_cell_and_window(points: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """Add each point's ``cell`` and ten-minute ``window``, using arrival time by default."""
    return with_tumbling_window(assign_cells(points), time_col)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start``, preserving column order."""
    window_start = F.col("window.start").alias("window_start")
    return df.select(
        *[window_start if name == "window" else name for name in df.columns]
    )


def union_pings_and_orders(pings: DataFrame, orders: DataFrame) -> DataFrame:
    """Union pings and orders, tagging each row as supply or demand in ``side``."""
    return pings.withColumn("side", F.lit(SUPPLY)).unionByName(
        orders.withColumn("side", F.lit(DEMAND)), allowMissingColumns=True
    )


def ratio(supply_col: str = "supply", demand_col: str = "demand") -> Column:
    """Return supply divided by demand, or the supply itself when demand is zero."""
    return F.col(supply_col) / F.greatest(F.col(demand_col), F.lit(1))


def count_cell_supply(pings: DataFrame) -> DataFrame:
    """Count pings (not distinct drivers) per window and cell."""
    return pings.groupBy("window", "cell").agg(F.count("*").alias("supply"))


def count_cell_demand(orders: DataFrame) -> DataFrame:
    """Count order messages per window and cell."""
    return orders.groupBy("window", "cell").agg(F.count("*").alias("demand"))


def supply_demand_ratio(points: DataFrame) -> DataFrame:
    """Compute supply, demand and their ratio per window and cell.

    Expects the output of ``union_pings_and_orders``. Counting both sides in one aggregation is
    equivalent to a full outer join of their counts but needs only one shuffle.
    """
    return (
        points.groupBy("window", "cell")
        .agg(
            F.count_if(F.col("side") == SUPPLY).alias("supply"),
            F.count_if(F.col("side") == DEMAND).alias("demand"),
        )
        .withColumn("ratio", ratio())
    )


def count_driver_minute_pings(pings: DataFrame) -> DataFrame:
    """Count pings per window, cell, driver and minute of the device timestamp."""
    minute = truncating_div(F.col("ts_ms"), SECONDS_PER_MINUTE * 1000).alias("minute")
    return pings.groupBy("window", "cell", "driver_id", minute).agg(
        F.count("*").alias("pings")
    )


def compute_driver_dwell(minute_counts: DataFrame) -> DataFrame:
    """Compute dwell metrics per window, cell and driver: active minutes, pings and ping rate."""
    return (
        minute_counts.groupBy("window", "cell", "driver_id")
        .agg(
            F.count("*").alias("minutes"),
            F.sum("pings").alias("pings"),
            F.max("pings").alias("peak_pings"),
        )
        .withColumn("rate", F.col("pings") / F.col("minutes"))
    )


def compute_congestion_index(driver_dwell: DataFrame) -> DataFrame:
    """Compute the inverse of the drivers' mean ping rate. It lies in (0, 1]; lower is slower."""
    return driver_dwell.groupBy("window", "cell").agg(
        F.count("*").alias("drivers"),
        (F.count("*") / F.sum("rate")).alias("congestion_index"),
    )


def compute_live_metrics(minute_counts: DataFrame) -> DataFrame:
    """Compute both metrics in a single pass, as ``(metric, window_start, cell, value)`` rows.

    Expects ``count_driver_minute_pings`` applied to the output of ``union_pings_and_orders``, where
    rows with a null ``driver_id`` hold the order counts.
    """
    has_driver = F.col("driver_id").isNotNull()
    cell_metrics = (
        compute_driver_dwell(minute_counts)
        .groupBy("window", "cell")
        .agg(
            F.sum(F.when(has_driver, F.col("pings")).otherwise(0)).alias("supply"),
            F.sum(F.when(has_driver, 0).otherwise(F.col("pings"))).alias("demand"),
            (F.count("driver_id") / F.sum(F.when(has_driver, F.col("rate")))).alias(
                "congestion"
            ),
        )
        .withColumn("ratio", ratio())
    )
    return (
        flatten_window(cell_metrics)
        .unpivot(["window_start", "cell"], list(METRICS), "metric", "value")
        .filter(F.col("value").isNotNull())
        .select("metric", "window_start", "cell", "value")
    )
