"""Parse and filter raw trip records into the typed trips used by all historical analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, GeohashGrid
from ridegrid.functions.sphere import great_circle_metres, is_inside_box
from ridegrid.functions.text import to_decimal, to_epoch_seconds
from ridegrid.parameters import (
    MIN_TRIP_SECONDS,
    REPORT_YEAR,
    CITY_BOUNDS,
    Box,
    Period,
    to_midnight_epoch,
)
from ridegrid.plans.lineage import with_columns_no_pushdown

# Map each typed column name to its source column in the trip file.
TIME_FIELDS = {
    "pickup_time": "tpep_pickup_datetime",
    "dropoff_time": "tpep_dropoff_datetime",
}
COORDINATE_FIELDS = {
    "pu_lon": "pickup_longitude",
    "pu_lat": "pickup_latitude",
    "do_lon": "dropoff_longitude",
    "do_lat": "dropoff_latitude",
}
TEXT_FIELDS = ("payment_type", "trip_distance")

RAW_COLUMNS = (*TIME_FIELDS.values(), *COORDINATE_FIELDS.values(), *TEXT_FIELDS)
TYPED_COLUMNS = (*TIME_FIELDS, "duration", *COORDINATE_FIELDS)
SQL_VIEW = "tripdata"


def register_trips_view(raw_trips: DataFrame, name: str = SQL_VIEW) -> None:
    """Register raw trips as a session-scoped temporary view for ``spark.sql``."""
    raw_trips.createOrReplaceTempView(name)


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration`` in seconds, which is negative if the drop-off precedes the pickup."""
    return trips.withColumn("duration", F.col("dropoff_time") - F.col("pickup_time"))


def parse_trips(raw_trips: DataFrame) -> DataFrame:
    """Add epoch times, coordinates and the duration; unparseable fields become null."""
    times = {
        name: to_epoch_seconds(F.col(field)) for name, field in TIME_FIELDS.items()
    }
    coordinates = {
        name: to_decimal(F.col(field)) for name, field in COORDINATE_FIELDS.items()
    }
    return with_duration(with_columns_no_pushdown(raw_trips, times | coordinates))


def has_min_duration(seconds: int) -> Column:
    return F.col("duration") >= seconds


def within_period(period: Period) -> Column:
    starts_after = F.col("pickup_time") > to_midnight_epoch(period.start)
    return starts_after & (F.col("dropoff_time") < to_midnight_epoch(period.end))


def raw_pickup_between(start: date | str, end: date | str) -> Column:
    """Return whether the raw pickup string is in ``[start, end)``.

    Valid timestamps sort lexicographically. Unlike a filter on the parsed time, this predicate is
    pushed down to the scan, so trips outside the range are never parsed.
    """
    pickup = F.col(TIME_FIELDS["pickup_time"])
    return (pickup >= str(start)) & (pickup < str(end))


def within_box(box: Box) -> Column:
    starts_inside = is_inside_box(F.col("pu_lon"), F.col("pu_lat"), box)
    return starts_inside & is_inside_box(F.col("do_lon"), F.col("do_lat"), box)


def filter_min_duration(trips: DataFrame, seconds: int = MIN_TRIP_SECONDS) -> DataFrame:
    """Drop implausibly short trips, such as a meter switched on and off again."""
    return trips.filter(has_min_duration(seconds))


def filter_date_range(trips: DataFrame, period: Period = REPORT_YEAR) -> DataFrame:
    """Keep trips that start and end strictly inside a period.

    If the raw timestamp columns are present, prefilter on them to allow predicate pushdown.
    """
    if set(TIME_FIELDS.values()) <= set(trips.columns):
        pickup, dropoff = map(F.col, TIME_FIELDS.values())
        trips = trips.filter(
            (pickup >= str(period.start)) & (dropoff < str(period.end))
        )
    return trips.filter(within_period(period))


def filter_bbox(trips: DataFrame, box: Box = CITY_BOUNDS) -> DataFrame:
    """Keep trips whose pickup and drop-off are both strictly inside a bounding box."""
    return trips.filter(within_box(box))


def clean_trips(
    raw_trips: DataFrame,
    period: Period = REPORT_YEAR,
    box: Box = CITY_BOUNDS,
    min_seconds: int = MIN_TRIP_SECONDS,
) -> DataFrame:
    """Parse raw trips and filter by duration, period and bounding box. Duplicates are kept."""
    if min_seconds >= 0:
        raw_trips = raw_trips.filter(raw_pickup_between(period.start, period.end))
    return (
        parse_trips(raw_trips)
        .transform(filter_min_duration, min_seconds)
        .transform(filter_date_range, period)
        .transform(filter_bbox, box)
    )


def with_origin_destination(trips: DataFrame, grid: GeohashGrid = CELLS) -> DataFrame:
    """Add ``origin`` and ``destination``: the grid keys of the pickup and drop-off."""
    return trips.withColumns(
        {
            "origin": grid.key_at(F.col("pu_lon"), F.col("pu_lat")),
            "destination": grid.key_at(F.col("do_lon"), F.col("do_lat")),
        }
    )


def beeline_metres() -> Column:
    """Return the great-circle distance from a trip's pickup to its drop-off."""
    return great_circle_metres(*map(F.col, COORDINATE_FIELDS))
