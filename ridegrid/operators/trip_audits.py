"""Data quality checks on trips: rejection reasons, cell cover accuracy and duration outliers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.grid import DISTRICTS
from ridegrid.operators.covers import exact_cover, sampled_cover, build_sampling_columns
from ridegrid.operators.trips import (
    COORDINATE_FIELDS,
    TIME_FIELDS,
    has_min_duration,
    parse_trips,
    with_origin_destination,
    within_box,
    within_period,
)
from ridegrid.parameters import MIN_TRIP_SECONDS, REPORT_YEAR, CITY_BOUNDS, Box, Period
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.plans.quantiles import compute_exact_quantiles

VERDICT_USED = "used"


def _any_null(*column_names: str) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in column_names))


def with_verdict(
    raw_trips: DataFrame, period: Period = REPORT_YEAR, box: Box = CITY_BOUNDS
) -> DataFrame:
    """Add ``verdict`` to each raw trip: its first rejection reason, or ``used`` if there is none."""
    verdict = (
        F.when(_any_null(*TIME_FIELDS), "bad_time")
        .when(_any_null(*COORDINATE_FIELDS), "bad_position")
        .when(~has_min_duration(MIN_TRIP_SECONDS), "too_short")
        .when(~within_period(period), "outside_dates")
        .when(~within_box(box), "outside_box")
        .when(build_sampling_columns()["samples"] == 0, "no_cells")
        .otherwise(VERDICT_USED)
    )
    return parse_trips(raw_trips).select(*raw_trips.columns, verdict.alias("verdict"))


def compute_verdict_shares(
    raw_trips: DataFrame, rejected_trips: DataFrame
) -> DataFrame:
    """Compute trip counts and shares per delivery and verdict from all trips and the rejected subset."""
    used_verdict = F.lit(VERDICT_USED).alias("verdict")
    count_deltas = (
        raw_trips.select("delivered_on", used_verdict, F.lit(1).alias("trips"))
        .union(rejected_trips.select("delivered_on", used_verdict, F.lit(-1)))
        .union(rejected_trips.select("delivered_on", "verdict", F.lit(1)))
    )
    delivery_total = F.sum("trips").over(Window.partitionBy("delivered_on"))
    return (
        count_deltas.groupBy("delivered_on", "verdict")
        .agg(F.sum("trips").alias("trips"))
        .filter(F.col("trips") > 0)
        .withColumn("share", F.col("trips") / delivery_total)
    )


def compute_cover_accuracy(trips: DataFrame) -> DataFrame:
    """Compare sampled and exact covers by direction, counting lost trips and missed or extra cells."""
    covers = exact_cover(
        sampled_cover(trips).withColumnRenamed("cells", "sampled_cells")
    )
    sampled = F.col("sampled")
    exact = F.col("exact")
    shared = F.col("shared")
    return (
        covers.select(
            F.signum(F.col("do_lon") - F.col("pu_lon")).cast("int").alias("lon_sign"),
            F.signum(F.col("do_lat") - F.col("pu_lat")).cast("int").alias("lat_sign"),
            F.size("sampled_cells").alias("sampled"),
            F.size("cells").alias("exact"),
            F.size(F.array_intersect("sampled_cells", "cells")).alias("shared"),
        )
        .groupBy("lon_sign", "lat_sign")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(sampled == 0).alias("lost_trips"),
            F.count_if((shared == sampled) & (shared == exact)).alias("matching_trips"),
            F.sum(shared).alias("shared_cells"),
            F.sum(exact - shared).alias("missed_cells"),
            F.sum(sampled - shared).alias("extra_cells"),
        )
    )


def find_duration_outliers(
    trips: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 10
) -> DataFrame:
    """Find trips whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their group.

    Trips are grouped by origin and destination district.
    """
    route_keys = ["origin", "destination"]
    durations = checkpoint(
        with_origin_destination(trips, DISTRICTS).select(
            "trip_id", *route_keys, "duration"
        )
    )
    upper_limit = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    limits = checkpoint(
        compute_exact_quantiles(
            durations, route_keys, "duration", {"q1": 0.25, "q3": 0.75}
        )
        .filter(F.col("size") >= min_group_size)
        .select(*route_keys, upper_limit.alias("upper_limit"))
    )
    return (
        skew_safe_join(durations, limits, route_keys)
        .filter(F.col("duration") > F.col("upper_limit"))
        .select("trip_id", *route_keys, "duration", "upper_limit")
    )
