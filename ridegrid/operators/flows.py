"""Fleet movement metrics: origin-destination flows, hourly net flow, occupancy and PageRank."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import floor_div, utc_hour
from ridegrid.functions.grid import CELLS
from ridegrid.operators.trips import with_origin_destination
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.lineage import checkpoint, checkpoint_iterations
from ridegrid.plans.quantiles import compute_exact_quantiles
from ridegrid.session import get_shuffle_partition_count

CORRIDOR_KEYS = ("origin", "destination")
ITERATIONS_PER_CHECK = 16


def count_corridor_trips(trips: DataFrame) -> DataFrame:
    """Count trips per corridor (origin-destination cell pair), including same-cell trips."""
    return (
        with_origin_destination(trips)
        .groupBy(*CORRIDOR_KEYS)
        .agg(F.count("*").alias("trips"))
    )


def build_origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute each corridor's trip count, mean and exact median duration, and origin share."""
    duration_stats = compute_exact_quantiles(
        with_origin_destination(trips),
        CORRIDOR_KEYS,
        "duration",
        {"median_duration": 0.5},
    )
    return duration_stats.select(
        *CORRIDOR_KEYS,
        F.col("size").alias("trips"),
        F.col("mean").alias("avg_duration"),
        "median_duration",
        (F.col("size") / F.sum("size").over(Window.partitionBy("origin"))).alias(
            "origin_share"
        ),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups for all 24 hours of each cell, with a running total."""

    def build_event(cell_col: str, time_col: str, pickup_count: int) -> Column:
        return F.struct(
            F.col(cell_col).alias("cell"),
            utc_hour(F.col(time_col)).alias("hour"),
            F.lit(pickup_count).alias("pickups"),
            F.lit(1 - pickup_count).alias("dropoffs"),
        )

    def get_hourly_count(field: str) -> Column:
        return F.zeroifnull(F.try_element_at("by_hour", "hour_of_day")[field]).alias(
            field
        )

    events = F.array(
        build_event("origin", "pickup_time", 1),
        build_event("destination", "dropoff_time", 0),
    )
    counts = F.struct(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    cumulative_window = Window.partitionBy("cell").orderBy("hour_of_day")
    return (
        with_origin_destination(trips)
        .select(F.inline(events))
        .groupBy("cell", "hour")
        .agg(counts.alias("counts"))
        .groupBy("cell")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "counts"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "cell",
            "hour_of_day",
            get_hourly_count("pickups"),
            get_hourly_count("dropoffs"),
        )
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def compute_occupancy(
    trips: DataFrame, interval_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count occupied taxis per cell at fixed intervals, linearly interpolating their positions."""
    first_snapshot = (
        floor_div(F.col("pickup_time") + interval_seconds - 1, interval_seconds)
        * interval_seconds
    )
    snapshot_times = F.sequence(
        first_snapshot, F.col("dropoff_time") - 1, F.lit(interval_seconds)
    )
    progress = (F.col("mark") - F.col("pickup_time")) / F.col("duration")
    lon = F.col("pu_lon") + progress * (F.col("do_lon") - F.col("pu_lon"))
    lat = F.col("pu_lat") + progress * (F.col("do_lat") - F.col("pu_lat"))
    total_vehicles = F.sum("vehicles").over(Window.partitionBy("at_time"))
    return (
        trips.filter(first_snapshot < F.col("dropoff_time"))
        .withColumn("mark", F.explode(snapshot_times))
        .groupBy(
            F.timestamp_seconds("mark").alias("at_time"),
            CELLS.key_at(lon, lat).alias("cell"),
        )
        .agg(F.count("*").alias("vehicles"))
        .withColumn("town_share", F.col("vehicles") / total_vehicles)
    )


def compute_cell_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 5e-8
) -> DataFrame:
    """Compute trip-weighted PageRank: the long-run distribution of vehicles over cells.

    The iteration runs on corridors, so even a hot cell has at most one edge per destination. It
    stops when an iteration changes no ``score`` by more than the relative ``tolerance``.

    Absorbing cells and closed two-cell cycles converge slowest: their error shrinks only by the
    damping factor per iteration. Since that rate is known, this error component is subtracted
    after each batch of iterations (power extrapolation), which halves the work.
    """
    edges = _build_pagerank_edges(checkpoint(count_corridor_trips(trips)), damping)
    is_teleport_edge = F.col("share").isNull()
    score = F.col("score")
    node_count, dangling_count = edges.agg(
        F.count_if(is_teleport_edge), F.count_if("dead_end")
    ).first()
    if node_count == 0:
        return edges.select("cell", F.col("share").alias("score"))

    iteration_aggs = [
        F.max("dead_end").alias("dead_end"),
        F.max("jump").alias("jump"),
        F.max(F.when(is_teleport_edge, F.col("last"))).alias("last_but_one"),
        F.max(F.when(is_teleport_edge, score)).alias("last"),
        F.sum(F.coalesce(score * F.col("share"), "jump")).alias("score"),
    ]
    # Extrapolation amplifies the other error components, so use it only if a batch of iterations
    # shrinks them by a larger factor.
    extrapolation_factor = (
        damping**2 if 2 * damping**ITERATIONS_PER_CHECK < 1 - damping**2 else 0
    )
    extrapolated_score = score - extrapolation_factor * F.col("last_but_one")
    scores = edges.filter(is_teleport_edge).select(
        "cell", F.lit(1 / node_count).alias("score")
    )
    dangling_mass = dangling_count / node_count
    max_change = math.inf
    edges = edges.repartition(get_shuffle_partition_count(trips.sparkSession), "cell")
    while max_change > tolerance:
        teleport_score = (1 - damping + damping * dangling_mass) / node_count
        scores = scores.withColumns({"jump": F.lit(teleport_score), "last": score})
        for _ in range(ITERATIONS_PER_CHECK):
            contributions = edges.join(
                scores.drop("dead_end").hint("shuffle_hash"), "cell"
            )
            scores = contributions.groupBy(F.col("destination").alias("cell")).agg(
                *iteration_aggs
            )
        scores = checkpoint_iterations(scores)
        total_score, dangling_mass, max_change = scores.agg(
            F.sum(extrapolated_score),
            F.sum(F.when(F.col("dead_end"), extrapolated_score).otherwise(0.0))
            / F.sum(extrapolated_score),
            F.max(F.abs(1 - F.col("last") / score)),
        ).first()
        scores = scores.select(
            "cell", (extrapolated_score / total_score).alias("score")
        )
    return scores


def _build_pagerank_edges(corridors: DataFrame, damping: float) -> DataFrame:
    """Build edges weighted by the ``share`` of its score a ``cell`` passes to a ``destination``.

    Every cell also gets a self-loop with a null share. It carries the cell's teleport term, and its
    ``dead_end`` flag marks dangling nodes, which have no outgoing trips.
    """
    share = damping * F.col("trips") / F.sum("trips").over(Window.partitionBy("origin"))
    trip_edges = corridors.select(
        F.col("origin").alias("cell"), "destination", share.alias("share")
    )
    teleport_edges = (
        corridors.select(F.posexplode(F.array(*CORRIDOR_KEYS)).alias("end", "cell"))
        .groupBy("cell")
        .agg(F.col("cell").alias("destination"), (F.min("end") == 1).alias("dead_end"))
    )
    return checkpoint(trip_edges.unionByName(teleport_edges, allowMissingColumns=True))
