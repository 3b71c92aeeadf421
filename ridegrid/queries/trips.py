"""Queries that load, cast, clean and audit trips, and map them to grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import DISTRICTS
from ridegrid.functions.text import DECIMAL_PATTERN
from ridegrid.jobs.trip_tables import CleanTrips, quarantine_trips
from ridegrid.operators import covers, trip_audits, trips
from ridegrid.operators.cells import cells_to_geohashes, encode_geohashes
from ridegrid.plans.lineage import new_work_dir
from ridegrid.queries import inputs
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.reports import report_rejected_inputs
from ridegrid.sources.trip_files import parse_trip_lines
from ridegrid.sources.warehouse import read_table
from ridegrid.streaming.deliveries import start_trip_merge

_TYPED = ("trip_id", *trips.TYPED_COLUMNS)

_MILES_BY_PAYMENT_TYPE = f"""
SELECT payment_type, count(*) AS trips, count(miles) AS measured_trips, sum(miles) AS total_miles
FROM (SELECT payment_type,
             CASE WHEN trip_distance RLIKE :decimal THEN try_cast(trip_distance AS DOUBLE) END AS n,
             CASE WHEN abs(n) < double('Infinity') THEN n END AS miles
      FROM {trips.SQL_VIEW})
GROUP BY payment_type"""


def trips_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse other fleets' CSV files into one raw table and report files with missing columns."""
    parsed = parse_trip_lines(read_table(spark, data_dir, "trip_file_lines"))
    report_rejected_inputs(
        parsed.refused, new_work_dir(spark, "refused-files"), "trip files"
    )
    return parsed.trips


def trips_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw trips as the ``tripdata`` view and aggregate trips and miles by payment type."""
    trips.register_trips_view(inputs.load_raw_trips(spark, data_dir))
    return spark.sql(_MILES_BY_PAYMENT_TYPE, {"decimal": rf"\A{DECIMAL_PATTERN}\z"})


def trips_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with parsed times and coordinates. Unparseable values become null."""
    return inputs.load_typed_trips(spark, data_dir).select(*_TYPED, *trips.TEXT_FIELDS)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered duration of each trip in seconds."""
    return inputs.load_typed_trips(spark, data_dir).select(
        "trip_id", *trips.TIME_FIELDS, "duration"
    )


def filter_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips lasting at least five seconds, regardless of location or date."""
    return trips.filter_min_duration(inputs.load_typed_trips(spark, data_dir)).select(
        *_TYPED
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up after the report year starts and dropped off before it ends."""
    return trips.filter_date_range(inputs.load_typed_trips(spark, data_dir)).select(
        *_TYPED
    )


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose pickup and dropoff are both inside the city bounding box."""
    return trips.filter_bbox(inputs.load_typed_trips(spark, data_dir)).select(*_TYPED)


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report year's valid trips to a typed table and read it back."""
    table = CleanTrips(spark, new_work_dir(spark, "clean-trips"))
    table.rebuild(inputs.load_raw_trips(spark, data_dir))
    return table.read()


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells found by sampling points along each trip's straight-line path."""
    return cells_to_geohashes(
        inputs.load_cell_times(spark, data_dir).select("trip_id", "cell")
    )


def trip_cell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds each trip spends in each of its sampled cells."""
    cell_times_df = inputs.load_cell_times(spark, data_dir)
    return cells_to_geohashes(
        cell_times_df.select("trip_id", "cell", "pickup_time", "block_time")
    )


def trip_cells_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that each trip's straight-line path intersects."""
    cover_df = covers.exact_cover(inputs.clean_trips(spark, data_dir))
    return cells_to_geohashes(covers.explode_cells(cover_df).select("trip_id", "cell"))


def trips_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips excluded from the map and return counts by delivery and reason."""
    return quarantine_trips(
        inputs.load_raw_trips(spark, data_dir), new_work_dir(spark, "rejects")
    )


def trips_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries incrementally, so a redelivered trip replaces its earlier version."""
    replay = ArchiveReplay.of_deliveries(inputs.load_raw_trips(spark, data_dir))
    job = start_trip_merge(replay.stream("trips"), new_work_dir(spark, "merged-trips"))
    merged_df = replay.play(job)
    return merged_df.select(
        "trip_id", "delivered_on", "fare_amount", "first_delivered_on", "copies"
    )


def cover_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sampled cell cover with the exact cover, grouped by direction of travel."""
    return trip_audits.compute_cover_accuracy(inputs.clean_trips(spark, data_dir))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that are unusually long for their origin and destination districts."""
    outliers_df = trip_audits.find_duration_outliers(
        inputs.clean_trips(spark, data_dir)
    )
    return encode_geohashes(outliers_df, "origin", "destination", grid=DISTRICTS)
