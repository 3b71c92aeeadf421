"""Historical congestion queries for the reporting year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import DISTRICTS
from ridegrid.operators import areas, congestion, covers, layers, map_requests, trips
from ridegrid.operators.cells import cells_to_geohashes, encode_geohashes
from ridegrid.plans.lineage import new_work_dir
from ridegrid.queries import inputs
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.reports import report_rejected_inputs
from ridegrid.sources.warehouse import read_table
from ridegrid.streaming.deliveries import start_daily_congestion

ROAD_WORKS_START = date(2024, 7, 1)


def cell_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean crossing time in seconds and the trip count for each cell."""
    return cells_to_geohashes(
        congestion.cell_congestion(inputs.load_cell_times(spark, data_dir))
    )


def cell_congestion_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion and exact cell bounds using the exact cover, which drops no trips or cells."""
    cell_times_df = covers.compute_cell_times(
        inputs.clean_trips(spark, data_dir), covers.exact_cover
    )
    layer_df = layers.with_threshold_opacity(congestion.cell_congestion(cell_times_df))
    return cells_to_geohashes(layers.with_cell_bounds(layer_df, exact=True))


def congestion_by_calendar_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion for each month, day of the month, weekday and hour."""
    return cells_to_geohashes(
        congestion.congestion_by_every_slot(inputs.clean_trips(spark, data_dir))
    )


def congestion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion by month of the year."""
    return cells_to_geohashes(
        congestion.congestion_by_slot(inputs.clean_trips(spark, data_dir), "month")
    )


def congestion_by_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion by day of the month."""
    valid_trips_df = inputs.clean_trips(spark, data_dir)
    return cells_to_geohashes(
        congestion.congestion_by_slot(valid_trips_df, "month_day")
    )


def congestion_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion by ISO weekday (Monday is 1)."""
    return cells_to_geohashes(
        congestion.congestion_by_slot(inputs.clean_trips(spark, data_dir), "weekday")
    )


def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion by hour of the day."""
    return cells_to_geohashes(
        congestion.congestion_by_slot(inputs.clean_trips(spark, data_dir), "hour")
    )


def daily_congestion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion per day and cell, upserted incrementally from a stream of trip deliveries."""
    replay = ArchiveReplay.of_deliveries(inputs.load_raw_trips(spark, data_dir))
    output_dir = new_work_dir(spark, "daily-congestion")
    return replay.play(start_daily_congestion(replay.stream("trips"), output_dir))


def congestion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a congestion map for each valid request, and report invalid requests with a reason."""
    requests_df = read_table(spark, data_dir, "map_requests")
    invalid_df = map_requests.invalid_requests(requests_df)
    report_rejected_inputs(
        invalid_df, new_work_dir(spark, "invalid-requests"), "map requests"
    )
    raw_trips_df = map_requests.filter_trips_for_requests(
        inputs.load_raw_trips(spark, data_dir), requests_df
    )
    valid_trips_df = trips.filter_bbox(
        trips.filter_min_duration(trips.parse_trips(raw_trips_df))
    )
    return cells_to_geohashes(
        map_requests.compute_requested_maps(valid_trips_df, requests_df)
    )


def congestion_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a congestion map for each service area, using trips that start and end inside it."""
    valid_trips_df = trips.filter_date_range(
        trips.filter_min_duration(inputs.load_typed_trips(spark, data_dir))
    )
    service_areas_df = read_table(spark, data_dir, "service_areas")
    return cells_to_geohashes(
        areas.congestion_by_area(
            valid_trips_df.select(*trips.TYPED_COLUMNS), service_areas_df
        )
    )


def congestion_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's weekly congestion profile by weekday and hour."""
    return cells_to_geohashes(
        congestion.compute_weekly_profile(inputs.load_cell_times(spark, data_dir))
    )


def congestion_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 95th percentile of each cell's crossing time."""
    return cells_to_geohashes(
        congestion.compute_reliability(inputs.load_cell_times(spark, data_dir))
    )


def congestion_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's congestion before and after the start of the road works."""
    cell_times_df = inputs.load_cell_times(spark, data_dir)
    return cells_to_geohashes(
        congestion.compare_congestion_periods(cell_times_df, ROAD_WORKS_START)
    )


def congestion_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily congestion per cell with trailing 7-day and 28-day means."""
    return cells_to_geohashes(
        congestion.compute_rolling_trend(inputs.load_cell_times(spark, data_dir))
    )


def congestion_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a district was much slower than its median for that weekday."""
    anomalies_df = congestion.detect_anomalous_days(
        inputs.load_cell_times(spark, data_dir)
    )
    return encode_geohashes(anomalies_df, "district", grid=DISTRICTS)


def worst_cells_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest cells for each hour of the day."""
    return cells_to_geohashes(
        congestion.rank_slowest_cells_by_hour(inputs.load_cell_times(spark, data_dir))
    )


def congestion_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell congestion by direction of travel, split into AM and PM."""
    return cells_to_geohashes(
        congestion.compute_congestion_by_direction(inputs.clean_trips(spark, data_dir))
    )


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle-hours of delay per cell relative to the night-time free-flow baseline."""
    return cells_to_geohashes(
        congestion.compute_delay_vs_night_baseline(
            inputs.load_cell_times(spark, data_dir)
        )
    )


def cell_time_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit crossing times iteratively, allocating more of each trip's duration to slower cells."""
    return cells_to_geohashes(
        congestion.refit_cell_times(inputs.clean_trips(spark, data_dir))
    )
