"""Streaming jobs that process incoming deliveries of trip data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.jobs.trip_tables import DailyCongestion, MergedTrips
from ridegrid.operators.cells import encode_geohashes
from ridegrid.operators.flows import CORRIDOR_KEYS
from ridegrid.operators.trips import RAW_COLUMNS, clean_trips, with_origin_destination
from ridegrid.parameters import REPORT_YEAR, CITY_BOUNDS, Box, Period
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.files import join_path
from ridegrid.sources.tables import OverwriteTable
from ridegrid.streaming.running import RunningJob, start_foreach_batch

_SUMMARY_SCHEMA = "origin bigint, destination bigint, trips bigint, all_trips bigint"


def start_trip_merge(raw_df: DataFrame, out: str) -> RunningJob:
    """Merge deliveries into ``MergedTrips`` at ``<out>/table``, regardless of batch boundaries."""
    table = MergedTrips(raw_df.sparkSession, join_path(out, "table"))
    return start_foreach_batch(
        raw_df, out, lambda batch_df, _: table.apply(batch_df), table.read
    )


def start_daily_congestion(
    raw_df: DataFrame, out: str, period: Period = REPORT_YEAR, box: Box = CITY_BOUNDS
) -> RunningJob:
    """Incrementally update ``DailyCongestion`` at ``<out>/table``, regardless of batch boundaries."""
    table = DailyCongestion(raw_df.sparkSession, join_path(out, "table"), period, box)
    deliveries_df = raw_df.select("trip_id", *RAW_COLUMNS)
    return start_foreach_batch(
        deliveries_df, out, lambda batch_df, _: table.apply(batch_df), table.read
    )


def start_busy_corridors(
    raw_df: DataFrame,
    out: str,
    share: float = 0.001,
    period: Period = REPORT_YEAR,
    box: Box = CITY_BOUNDS,
) -> RunningJob:
    """Track the busiest corridors in a Misra-Gries summary of about ``4 / share`` rows.

    Counts are never overestimated, and are underestimated by at most ``share / 4`` of all trips.
    Reading the job returns the corridors whose count is at least ``share`` of all trips.
    """
    table = OverwriteTable(
        raw_df.sparkSession, join_path(out, "table"), _SUMMARY_SCHEMA
    )
    capacity = math.ceil(4 / share)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = table.read(batch_df.sparkSession)
        total_trips = batch_df.count() + (
            summary_df.agg(F.max("all_trips")).first()[0] or 0
        )
        top_corridors_df = checkpoint(
            batch_df.withColumn("trips", F.lit(1))
            .unionByName(summary_df.drop("all_trips"))
            .groupBy(*CORRIDOR_KEYS)
            .agg(F.sum("trips").alias("trips"))
            .orderBy(F.desc("trips"), *CORRIDOR_KEYS)
            .limit(capacity)
        )
        row_count, min_trips = top_corridors_df.agg(
            F.count("*"), F.min("trips")
        ).first()
        # Decrementing every retained count by at least the largest evicted count bounds the error.
        adjusted_trips = F.col("trips") - (min_trips if row_count == capacity else 0)
        count_columns = {
            "trips": adjusted_trips,
            "all_trips": F.lit(total_trips).cast("bigint"),
        }
        table.write(top_corridors_df.withColumns(count_columns), batch_id)

    def read_busy_corridors() -> DataFrame:
        busy_df = table.read().filter(F.col("trips") >= share * F.col("all_trips"))
        return encode_geohashes(busy_df, *CORRIDOR_KEYS).drop("all_trips")

    corridors_df = with_origin_destination(clean_trips(raw_df, period, box)).select(
        *CORRIDOR_KEYS
    )
    return start_foreach_batch(corridors_df, out, update_summary, read_busy_corridors)
