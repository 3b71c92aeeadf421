"""Approximation, forecasting and clustering queries, tested for accuracy as they have no SQL equivalent.

Models and their holdout scores are saved to a new directory under the cluster's shared directory,
and the path is logged.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import DISTRICTS
from ridegrid.models import (
    clusters,
    demand,
    districts,
    durations,
    profiles,
    routes,
    shortages,
)
from ridegrid.operators import estimates
from ridegrid.operators.cells import cells_to_geohashes, encode_geohashes
from ridegrid.operators.tracks import driver_tracks
from ridegrid.plans.lineage import new_work_dir, checkpoint
from ridegrid.queries import inputs
from ridegrid.sources.files import join_path
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.reports import report_scores
from ridegrid.streaming.deliveries import start_busy_corridors

# Train/test cutoffs: models are trained on earlier data and evaluated on the rest.
TRIPS_HELD_OUT_FROM = date(2024, 10, 1)
DEMAND_HELD_OUT_FROM = date(2024, 12, 4)
WINDOWS_HELD_OUT_FROM = datetime(2025, 1, 10, 22, tzinfo=UTC)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a driver sketch per cell and hour, then estimate distinct drivers at three zoom levels."""
    path = new_work_dir(spark, "driver-sketches")
    sketches = estimates.driver_sketches(inputs.pings(spark, data_dir))
    sketches.write.parquet(path)
    return estimates.estimate_distinct_drivers(
        spark.read.schema(sketches.schema).parquet(path)
    )


def approx_block_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of crossing time per cell and hour of day."""
    return cells_to_geohashes(
        estimates.estimate_block_time_quantiles(inputs.load_cell_times(spark, data_dir))
    )


def approx_busy_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the busiest cell-to-cell corridors from the trip stream using bounded state."""
    replay = ArchiveReplay.of_deliveries(inputs.load_raw_trips(spark, data_dir))
    output_dir = new_work_dir(spark, "busy-corridors")
    return replay.play(start_busy_corridors(replay.stream("trips"), output_dir))


def sampled_congestion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-cell congestion from a 10% sample of trips, with standard errors."""
    return cells_to_geohashes(
        estimates.estimate_congestion_from_sample(inputs.clean_trips(spark, data_dir))
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model and return the predicted and actual duration of each holdout trip."""
    output_dir = new_work_dir(spark, "duration-model")
    predictions, scores = durations.train_duration_model(
        inputs.clean_trips(spark, data_dir),
        TRIPS_HELD_OUT_FROM,
        join_path(output_dir, "model"),
    )
    report_scores(scores, join_path(output_dir, "scores"), "trip duration model")
    return predictions


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per district for the last four weeks of the year."""
    valid_trips = inputs.clean_trips(spark, data_dir)
    forecast, scores = demand.forecast_demand(valid_trips, DEMAND_HELD_OUT_FROM)
    report_scores(scores, new_work_dir(spark, "demand-scores"), "demand forecast")
    return encode_geohashes(forecast, "district", grid=DISTRICTS)


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast crossing time per cell and hour of day, separately for weekdays and weekends."""
    cell_times = inputs.load_cell_times(spark, data_dir)
    forecast, scores = profiles.forecast_congestion(cell_times, TRIPS_HELD_OUT_FROM)
    report_scores(
        scores, new_work_dir(spark, "congestion-scores"), "congestion forecast"
    )
    return cells_to_geohashes(forecast)


def shortage_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per holdout window and cell, the probability that demand exceeds supply in the next window."""
    output_dir = new_work_dir(spark, "shortage-model")
    predictions, scores = shortages.train_shortage_model(
        inputs.load_ratios(spark, data_dir),
        WINDOWS_HELD_OUT_FROM,
        join_path(output_dir, "model"),
    )
    report_scores(scores, join_path(output_dir, "scores"), "shortage model")
    return cells_to_geohashes(predictions)


def cell_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells by their hourly traffic profile."""
    return cells_to_geohashes(
        clusters.cluster_by_hourly_profile(inputs.load_cell_times(spark, data_dir))
    )


def driver_staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 driver staging points close to order locations."""
    return clusters.find_staging_points(inputs.orders(spark, data_dir))


def travel_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into districts so that trips tend to start and end in the same district."""
    return cells_to_geohashes(
        districts.detect_travel_districts(inputs.clean_trips(spark, data_dir))
    )


def route_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip's route from road pings and allocate its duration to the cells on that route."""
    ride_tracks = checkpoint(driver_tracks(inputs.rides(spark, data_dir)))
    paces = routes.learn_paces(
        ride_tracks.unionByName(inputs.load_tracks(spark, data_dir))
    )
    edge_costs = routes.learn_edge_costs(ride_tracks)
    return cells_to_geohashes(
        routes.routed_cell_times(inputs.clean_trips(spark, data_dir), edge_costs, paces)
    )
