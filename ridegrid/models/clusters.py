"""K-means clustering of cells by hourly trip profile and of orders by location."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.functions.sphere import is_inside_box
from ridegrid.operators.congestion import pickup_hour
from ridegrid.operators.supply import deduplicate_orders
from ridegrid.parameters import CITY_BOUNDS, Box
from ridegrid.plans.lineage import checkpoint

# Maps each feature column to the scale factor that makes it comparable to the others.
Scales = Mapping[str, float]
Centroid = tuple[float, ...]

# Kilometres per degree of longitude and of latitude in the city.
CITY_KM_PER_DEGREE = (84.3, 111.2)

BINS_PER_DEVIATION = 64
POINTS_PER_TASK = 250_000
MIN_TASKS = 4
CENTROID_DECIMALS = 9

# A run has converged when no centroid moves by more than this fraction of the standard deviation.
CONVERGENCE_TOLERANCE = 1e-3
# Weakly clustered data has many poor local optima. While the target is not met, k-means restarts
# until FRUITLESS_RUNS consecutive runs bring no improvement.
FEWEST_RUNS, FRUITLESS_RUNS = 3, 20

_UNLIMITED_ITERATIONS = 2**31 - 1

log = logging.getLogger("ridegrid")


def cluster_by_hourly_profile(
    times: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 50,
    target_unexplained: float = 0.85,
) -> DataFrame:
    """Cluster cells with at least ``min_trips`` trips by their share of trips in each hour of the day.

    ``cluster_id`` is the cluster's lowest geohash, and ``distance`` is the Euclidean distance to
    its mean profile. Logs a warning if no run brings the fraction of unexplained variance down to
    ``target_unexplained``.
    """
    scales = {f"share_{hour}": 1.0 for hour in range(24)}
    hourly_shares = [
        (
            F.sum(F.when(F.col("pickup_hour") == hour, F.col("count"))) / F.sum("count")
        ).alias(name)
        for hour, name in enumerate(scales)
    ]
    profiles = checkpoint(
        times.groupBy("cell", pickup_hour())
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("trips"), F.lit(1).alias("weight"), *hourly_shares)
        .filter(F.col("trips") >= min_trips)
        .fillna(0)
    )
    centroids = _fill_empty_clusters(
        profiles,
        scales,
        _fit_kmeans(profiles, scales, num_clusters, target_unexplained),
        num_clusters,
    )
    assignments = checkpoint(_assign_nearest_centroid(profiles, scales, centroids))
    cluster_means = assignments.groupBy("cluster").agg(
        F.min(CELLS.code(F.col("cell"))).alias("cluster_id"),
        F.array(*map(F.avg, scales)).alias("mean"),
    )
    squared_diffs = F.zip_with(
        F.array(*scales), "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The means are small enough to broadcast: one row per cluster.
    return assignments.join(F.broadcast(cluster_means), "cluster").select(
        "cell", "trips", "cluster_id", distance.alias("distance")
    )


def find_staging_points(
    orders: DataFrame,
    num_points: int = 20,
    box: Box = CITY_BOUNDS,
    km_per_degree: tuple[float, float] = CITY_KM_PER_DEGREE,
    target_unexplained: float = 0.05,
) -> DataFrame:
    """Cluster the orders in a bounding box into staging points, numbered from west to east.

    K-means runs on fine spatial bins, whose count does not grow with order volume. Individual
    orders are then used only to refine each point to its cluster's exact mean and to compute the
    counts. See ``cluster_by_hourly_profile`` for ``target_unexplained``.
    """
    scales = dict(zip(("lon", "lat"), km_per_degree))
    orders_in_box = orders.filter(is_inside_box(F.col("lon"), F.col("lat"), box))
    locations = checkpoint(deduplicate_orders(orders_in_box).select("lon", "lat"))
    variance = locations.agg(_total_variance(scales)).first()[0]
    bin_km = 2.0 ** round(math.log2(variance or 1) / 2) / BINS_PER_DEVIATION
    snapped_coords = [
        (F.round(F.col(n) * km / bin_km) * bin_km / km).alias(n)
        for n, km in scales.items()
    ]
    bins = checkpoint(
        locations.groupBy(*snapped_coords).agg(F.count("*").alias("weight"))
    )
    initial_clusters = _summarize_clusters(
        locations, scales, _fit_kmeans(bins, scales, num_points, target_unexplained)
    )
    cluster_means = [
        tuple(row.mean if row.lowest != row.highest else row.lowest)
        for row in initial_clusters
    ]
    centroids = _fill_empty_clusters(locations, scales, cluster_means, num_points)
    centroid = F.lit([list(c) for c in centroids]).cast("array<array<double>>")[
        F.col("cluster")
    ]
    return (
        _assign_nearest_centroid(locations, scales, centroids)
        .groupBy("cluster")
        .agg(F.count("*").alias("ride_orders"), F.avg("squared").alias("mean_sq_km"))
        .select(
            (F.col("cluster") + 1).alias("point_no"),
            centroid[0].alias("lon"),
            centroid[1].alias("lat"),
            "ride_orders",
            "mean_sq_km",
        )
    )


def _total_variance(scales: Scales) -> Column:
    return sum(F.var_pop(F.col(name) * scale) for name, scale in scales.items())


def _fit_kmeans(
    points: DataFrame, scales: Scales, num_clusters: int, target_unexplained: float
) -> list[Centroid]:
    """Return the centroids from the best of several seeded k-means runs, each run to convergence.

    Points are repartitioned and sorted first so that the result does not depend on input order.
    """
    num_rows, total_weight, variance = points.agg(
        F.count("*"), F.sum("weight"), _total_variance(scales)
    ).first()
    if num_rows == 0:
        return []
    features = F.array(*[F.col(name) * scale for name, scale in scales.items()]).alias(
        "features"
    )
    training_df = checkpoint(
        points.select(features, "weight")
        .repartition(max(num_rows // POINTS_PER_TASK, MIN_TASKS), "features")
        .sortWithinPartitions("features", "weight")
        .withColumn("features", array_to_vector("features"))
    )
    tolerance = CONVERGENCE_TOLERANCE * math.sqrt(variance)
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        maxIter=_UNLIMITED_ITERATIONS,
        tol=tolerance,
        solver="row",
    )
    best_model, best_run, best_unexplained = None, 0, math.inf
    for run in count(1):
        model = kmeans.setSeed(run - 1).fit(training_df)
        unexplained = (
            model.summary.trainingCost / (variance * total_weight) if variance else 0.0
        )
        if unexplained < best_unexplained:
            best_model, best_run, best_unexplained = model, run, unexplained
        if best_unexplained <= target_unexplained and run >= FEWEST_RUNS:
            break
        if run >= best_run + FRUITLESS_RUNS:
            log.warning(
                "k-means leaves %.3f of the variance; the goal was %.3f",
                best_unexplained,
                target_unexplained,
            )
            break
    return [
        tuple(
            round(float(x) / scale, CENTROID_DECIMALS)
            for x, scale in zip(centroid, scales.values())
        )
        for centroid in best_model.clusterCenters()
    ]


def _assign_nearest_centroid(
    points: DataFrame, scales: Scales, centroids: list[Centroid]
) -> DataFrame:
    """Add the nearest centroid's index, ``cluster``, and the ``squared`` distance to it.

    Ties go to the lowest index.
    """

    def squared_distance(centroid: Centroid) -> Column:
        dimensions = zip(scales.items(), centroid)
        terms = [
            f"pow(({name} - {coord}D) * {scale}D, 2)"
            for (name, scale), coord in dimensions
        ]
        return F.expr(" + ".join(terms))

    return (
        points.withColumn(
            "to_centres",
            F.array(*map(squared_distance, centroids)).cast("array<double>"),
        )
        .withColumn("squared", F.array_min("to_centres"))
        .withColumn(
            "cluster", F.array_position("to_centres", F.col("squared")).cast("int") - 1
        )
        .drop("to_centres")
    )


def _summarize_clusters(
    points: DataFrame, scales: Scales, centroids: list[Centroid]
) -> list[Row]:
    """Collect one row of summary statistics per non-empty cluster."""
    return (
        _assign_nearest_centroid(points, scales, centroids)
        .groupBy("cluster")
        .agg(
            F.array(
                *[F.round(F.avg(name), CENTROID_DECIMALS) for name in scales]
            ).alias("mean"),
            F.min(F.array(*scales)).alias("lowest"),
            F.max(F.array(*scales)).alias("highest"),
            F.max("squared").alias("reach"),
        )
        .collect()
    )


def _fill_empty_clusters(
    points: DataFrame, scales: Scales, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Return ``num_clusters`` sorted centroids with no empty clusters, or one per distinct point if fewer.

    K-means can produce empty clusters. When it does, the cluster with the largest radius is split
    by replacing its centroid with two of its own points, whose clusters can never be empty.
    """
    while True:
        centroids = sorted(centroids)
        non_empty = _summarize_clusters(points, scales, centroids)
        splittable = [row for row in non_empty if row.lowest != row.highest]
        if len(non_empty) == num_clusters or not splittable:
            return sorted(centroids[row.cluster] for row in non_empty)
        widest = max(splittable, key=lambda row: (row.reach, row.cluster))
        centroids = [centroids[row.cluster] for row in non_empty if row is not widest]
        centroids += [tuple(widest.lowest), tuple(widest.highest)]
