"""Process a batch of congestion map requests in a single pass over the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_slot,
    floor_div,
)
from ridegrid.functions.shading import threshold_opacity
from ridegrid.functions.text import matches_pattern, to_epoch_day
from ridegrid.operators.covers import compute_cell_times
from ridegrid.operators.trips import raw_pickup_between
from ridegrid.parameters import SLOT_PATTERN, SLOT_UNITS
from ridegrid.plans.joins import skew_safe_join

DAYS_PER_SPAN = 16


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's parsed arguments and a ``problem`` error code, which is null if valid."""
    slot = F.col("slot")
    threshold = F.col("threshold")
    slot_suffix = F.regexp_extract(slot, SLOT_PATTERN, 2)
    parsed_requests = requests.withColumns(
        {
            "start_day": to_epoch_day(F.col("start_date")),
            "end_day": to_epoch_day(F.col("end_date")),
            "threshold_seconds": F.when(
                matches_pattern(threshold, "[0-9]+"), threshold.try_cast("int")
            ),
            "slot_number": F.regexp_extract(slot, SLOT_PATTERN, 1).try_cast("int"),
            "slot_unit": F.when(matches_pattern(slot, SLOT_PATTERN), slot_suffix),
        }
    )
    slot_is_valid = F.when(slot.isNull() | (slot == ""), True)
    for suffix, unit in SLOT_UNITS.items():
        in_range = F.col("slot_number").between(unit.first, unit.last)
        slot_is_valid = slot_is_valid.when(
            (F.col("slot_unit") == suffix) & in_range, True
        )
    error_code = (
        F.when(F.col("start_day").isNull(), "bad_start_date")
        .when(F.col("end_day").isNull(), "bad_end_date")
        .when(F.col("start_day") >= F.col("end_day"), "start_not_before_end")
        .when(F.zeroifnull("threshold_seconds") < 1, "bad_threshold")
        .when(~slot_is_valid.otherwise(False), "bad_slot")
    )
    return parsed_requests.withColumn("problem", error_code)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their original columns and ``problem``."""
    validated_requests = validate_requests(requests)
    return validated_requests.filter(F.col("problem").isNotNull()).select(
        *requests.columns, "problem"
    )


def filter_trips_for_requests(raw_trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter raw trips to pickups between the earliest start and latest end of valid requests."""
    valid_requests = validate_requests(requests).filter(F.col("problem").isNull())
    start_date, end_date = valid_requests.agg(
        F.min("start_date"), F.max("end_date")
    ).first()
    return (
        raw_trips.filter(raw_pickup_between(start_date, end_date))
        if start_date
        else raw_trips.limit(0)
    )


def compute_requested_maps(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the congestion map for each valid request from cleaned trips not filtered by date.

    Trips are pre-aggregated per cell at the finest grain a request can filter on: the pickup hour
    and the midnights before and after the trip. Requests are then joined to these aggregates on
    ``span``, a multi-day bucket, so each request matches only the buckets it overlaps.
    """
    pickup_time = F.col("pickup_time")
    hourly_totals = (
        compute_cell_times(trips)
        .groupBy(
            (floor_div(pickup_time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            floor_div(pickup_time - 1, SECONDS_PER_DAY).alias("midnight_before"),
            (floor_div(F.col("dropoff_time"), SECONDS_PER_DAY) + 1).alias(
                "midnight_after"
            ),
            "cell",
        )
        .agg(F.count("*").alias("trips"), F.sum("block_time").alias("seconds"))
        .withColumn("span", floor_div(F.col("midnight_before"), DAYS_PER_SPAN))
    )
    start_day = F.col("start_day")
    end_day = F.col("end_day")
    spans = F.sequence(
        floor_div(start_day, DAYS_PER_SPAN), floor_div(end_day, DAYS_PER_SPAN)
    )
    request_spans = (
        validate_requests(requests)
        .filter(F.col("problem").isNull())
        .select(
            "request_id",
            start_day,
            end_day,
            "threshold_seconds",
            "slot_unit",
            "slot_number",
        )
        .withColumn("span", F.explode(spans))
    )
    in_slot = F.when(F.col("slot_unit").isNull(), True)
    for suffix, unit in SLOT_UNITS.items():
        slot_matches = calendar_slot(F.col("hour_start"), unit.name) == F.col(
            "slot_number"
        )
        in_slot = in_slot.when(F.col("slot_unit") == suffix, slot_matches)
    opacity = threshold_opacity(F.col("avg_block_time"), F.col("threshold_seconds"))
    return (
        skew_safe_join(hourly_totals, request_spans, ["span"])
        .filter(
            (start_day <= F.col("midnight_before"))
            & (end_day >= F.col("midnight_after"))
            & in_slot
        )
        .groupBy("request_id", "threshold_seconds", "cell")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("seconds") / F.sum("trips")).alias("avg_block_time"),
        )
        .withColumn("opacity", opacity)
        .drop("threshold_seconds")
    )
