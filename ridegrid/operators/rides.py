"""Build ride paths from road pings and mine the segments that rides frequently share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import MICROS_PER_SECOND, truncating_div
from ridegrid.functions.grid import CELLS
from ridegrid.functions.sphere import is_inside_box
from ridegrid.operators.cells import assign_cells
from ridegrid.operators.messages import drop_malformed
from ridegrid.parameters import CITY_BOUNDS, Box
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import (
    checkpoint,
    checkpoint_with_stats,
    checkpoint_small_partitions,
)
from ridegrid.plans.ordered import with_previous_chunked, with_rank

MIN_SEGMENT_CELLS = 3

# Maximum pings for a ride to be sorted without chunking, and path positions per block of a ride.
MAX_SHORT_RIDE_PINGS = 4_096
BLOCK_PLACES = 1_024

_PING_SORT_KEYS = ("record_ts", "record_id")


def extract_ride_pings(
    road_pings: DataFrame, bounds: Box = CITY_BOUNDS, tally: str | None = None
) -> DataFrame:
    """Return pings that have a ride id and lie within ``bounds``, with the driver ping columns.

    ``ride_id`` becomes ``driver_id``, so tracks and traffic models can use either source. All other
    pings count as malformed; see ``drop_malformed`` for ``tally``.
    """
    is_valid = F.col("ride_id").isNotNull() & is_inside_box(
        F.col("lon"), F.col("lat"), bounds
    )
    driver_columns = {
        "driver_id": F.col("ride_id"),
        "ts_ms": F.unix_millis("record_ts"),
    }
    validated = road_pings.withColumn("valid", F.coalesce(is_valid, F.lit(False)))
    return drop_malformed(validated, tally).withColumns(driver_columns).drop("ride_id")


def build_ride_paths(pings: DataFrame) -> DataFrame:
    """Return each ride's cell sequence: ``driver_id``, ``place``, ``cell`` and ``entered``."""
    cell_pings = checkpoint(
        assign_cells(pings).select("driver_id", *_PING_SORT_KEYS, "cell")
    )
    cell_entries = with_previous_chunked(
        cell_pings,
        ["driver_id"],
        _PING_SORT_KEYS,
        ["cell"],
        whole_rows=MAX_SHORT_RIDE_PINGS,
        drop_copies=True,
    ).filter(~F.col("cell").eqNullSafe(F.col("previous.cell")))
    cell_entries = checkpoint_small_partitions(
        cell_entries.select(
            "driver_id", F.struct(*_PING_SORT_KEYS).alias("ping"), "cell"
        )
    )
    return with_rank(cell_entries, ["driver_id"], "ping").select(
        "driver_id",
        F.col("rank").alias("place"),
        "cell",
        F.unix_micros("ping.record_ts").alias("entered"),
    )


def find_frequent_segments(
    pings: DataFrame, min_rides: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find contiguous sequences of three or more cells that many rides traverse in full.

    A segment is frequent if at least ``min_rides`` rides and ``min_percent`` percent of all rides
    contain it. Only closed segments are returned: those not contained in a longer segment with the
    same ride count. ``avg_seconds`` is measured from entering the first cell to entering the last,
    on each ride's earliest traversal.

    Every sub-segment of a frequent segment is frequent (the Apriori property), so each pass doubles
    the segment length and extends only the previous pass's longest frequent segments. A long ride
    is never held in memory in full.
    """
    paths = checkpoint_with_stats(build_ride_paths(pings))
    total_rides = paths.filter(F.col("place") == 0).count()
    is_frequent = (F.col("rides") >= min_rides) & (
        100 * F.col("rides") >= min_percent * total_rides
    )
    seeds = paths.withColumns({"cells": F.array("cell"), "reached": F.col("entered")})
    seed_length = 1
    max_length = MIN_SEGMENT_CELLS + 1
    results = []
    while True:
        extended = checkpoint_small_partitions(
            _with_lookahead(seeds, max_length - seed_length)
        )
        frequent = checkpoint_small_partitions(
            _explode_prefixes(extended, max(seed_length + 1, MIN_SEGMENT_CELLS))
            .groupBy("cells", "driver_id")
            .agg(
                F.min_by(
                    (F.col("reached") - F.col("entered")) / MICROS_PER_SECOND, "place"
                ).alias("seconds")
            )
            .groupBy("cells")
            .agg(F.count("*").alias("rides"), F.avg("seconds").alias("avg_seconds"))
            .filter(is_frequent)
        )
        results.append(frequent)
        longest = frequent.filter(F.size("cells") == max_length).select("cells")
        if longest.isEmpty():
            break
        seeds = skew_safe_join(
            _explode_prefixes(extended, max_length), longest, ["cells"], "left_semi"
        )
        seed_length = max_length
        max_length = 2 * max_length

    frequent = reduce(DataFrame.union, results)
    num_cells = F.size("cells")
    subsegment = F.explode(
        F.array(F.slice("cells", 1, num_cells - 1), F.slice("cells", 2, num_cells - 1))
    )
    subsumed = frequent.select(subsegment.alias("cells"), "rides")
    return frequent.join(subsumed, ["cells", "rides"], "left_anti").select(
        F.array_join(F.transform("cells", CELLS.code), ">").alias("stretch"),
        num_cells.alias("cells"),
        "rides",
        "avg_seconds",
    )


def _with_lookahead(segments: DataFrame, lookahead: int) -> DataFrame:
    """Add ``ahead``, the next cells (at most ``lookahead``), to segments of equal length.

    The segment starting at the next position ends one cell further on, so ``ahead`` collects the
    last cell of each consecutive following segment. Long rides are sorted in blocks that overlap
    by ``lookahead`` positions.
    """
    position = F.col("place")
    primary_block = truncating_div(position, BLOCK_PLACES)
    first_block = truncating_div(
        F.greatest(position - lookahead, F.lit(0)), BLOCK_PLACES
    )
    block_window = Window.partitionBy("driver_id", "block").orderBy("place")
    run_window = Window.partitionBy("driver_id", "block", "run").orderBy("place")
    segment_end = F.struct(F.element_at("cells", -1).alias("cell"), "reached")
    return (
        segments.withColumn("block", F.explode(F.sequence(first_block, primary_block)))
        .withColumn("run", position - F.row_number().over(block_window))
        .withColumn(
            "ahead",
            F.collect_list(segment_end).over(run_window.rowsBetween(1, lookahead)),
        )
        .filter((F.col("block") == primary_block) & (F.size("ahead") > 0))
        .select("driver_id", "place", "cells", "entered", "ahead")
    )


def _explode_prefixes(segments: DataFrame, min_length: int) -> DataFrame:
    """Explode segments and their lookahead into prefixes of at least ``min_length`` cells.

    ``reached`` is the time at which the prefix's last cell was entered.
    """
    min_added = min_length - F.size("cells")
    max_added = F.size("ahead")
    num_added = F.col("added")
    return (
        segments.filter(min_added <= max_added)
        .withColumn("added", F.explode(F.sequence(min_added, max_added)))
        .select(
            "driver_id",
            "place",
            F.concat("cells", F.slice("ahead.cell", 1, num_added)).alias("cells"),
            "entered",
            F.element_at("ahead.reached", num_added).alias("reached"),
        )
    )
