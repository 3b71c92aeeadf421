"""Approximate aggregations with known error, computed from bounded-size sketches or a sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_HOUR, window_start
from ridegrid.operators.cells import assign_cells, cells_to_geohashes
from ridegrid.operators.congestion import ZOOM_LEVELS, pickup_hour
from ridegrid.operators.covers import compute_cell_times

# A sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def driver_sketches(pings: DataFrame) -> DataFrame:
    """Compute the ping count and a HyperLogLog ``sketch`` of driver IDs per cell and hour."""
    hour_start = window_start(F.col("record_ts"), SECONDS_PER_HOUR).alias("hour_start")
    # Pre-aggregate by driver so that a plain hash aggregate handles most of the ping volume.
    return cells_to_geohashes(
        assign_cells(pings)
        .groupBy("cell", hour_start, "driver_id")
        .count()
        .groupBy("cell", "hour_start")
        .agg(
            F.sum("count").alias("pings"),
            F.hll_sketch_agg("driver_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_drivers(
    sketches: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS, hours: int = 1
) -> DataFrame:
    """Estimate distinct drivers per tile and window of ``hours`` hours by merging the sketches."""
    return (
        sketches.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            F.left("geohash_code", "zoom").alias("tile"),
            window_start(F.col("hour_start"), hours * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.sum("pings").alias("pings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("drivers"),
        )
    )


def estimate_block_time_quantiles(
    cell_times: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p50, p90 and p99 crossing times per cell and hour, within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        "block_time", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        cell_times.groupBy("cell", pickup_hour())
        .agg(F.count("*").alias("trips"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_congestion_from_sample(
    trips: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate congestion, with standard errors, from a trip-level sample.

    Sampling uses a hash of ``trip_id``, so it is deterministic across runs and is applied before
    any text is parsed.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("trip_id", F.lit(seed)), 11) / 2**53
    )
    return (
        compute_cell_times(trips.filter(normalized_hash < fraction))
        .groupBy("cell")
        .agg(
            F.count("*").alias("sampled_trips"),
            F.avg("block_time").alias("est_block_time"),
            (F.stddev_samp("block_time") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
