"""Historical congestion: the time trips spend in each cell, overall and by various dimensions.

``cell_times`` always refers to the output of ``covers.compute_cell_times``. Hot cells do not cause
skew here, because each task partially aggregates their rows before the shuffle. Window functions
run only on aggregated rows, so partition sizes are bounded by the calendar or by the grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    SECONDS_PER_HOUR,
    calendar_slot,
    utc_date,
    utc_hour,
    utc_weekday,
)
from ridegrid.functions.grid import CELLS, DISTRICTS, GeohashGrid
from ridegrid.operators.covers import (
    compute_cell_times,
    exact_cover,
    explode_cells,
    sampled_cover,
)
from ridegrid.parameters import SLOT_UNITS, to_midnight_epoch
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint, checkpoint_iterations
from ridegrid.plans.quantiles import compute_exact_quantiles
from ridegrid.session import get_shuffle_partition_count

ZOOM_LEVELS = (4, 5, 6)
MIN_DELAY_SECONDS = 1e-6


def pickup_date() -> Column:
    return utc_date(F.col("pickup_time")).alias("pickup_date")


def pickup_hour() -> Column:
    return utc_hour(F.col("pickup_time")).alias("pickup_hour")


def cell_congestion(cell_times: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate trip count and mean ``block_time`` by ``group_cols`` and cell. Higher is slower."""
    return cell_times.groupBy(*group_cols, "cell").agg(
        F.count("*").alias("trips"), F.avg("block_time").alias("avg_block_time")
    )


def congestion_by_slot(
    trips: DataFrame, unit: str, slot_number: int | None = None
) -> DataFrame:
    """Compute congestion per ``slot`` of a calendar unit, optionally filtered to ``slot_number``.

    Each trip is assigned entirely to the slot of its pickup time.
    """
    trips = trips.withColumn("slot", calendar_slot(F.col("pickup_time"), unit))
    if slot_number is not None:
        trips = trips.filter(F.col("slot") == slot_number)
    return cell_congestion(compute_cell_times(trips), "slot")


def congestion_by_every_slot(trips: DataFrame) -> DataFrame:
    """Compute congestion by month, day of month, weekday and hour in a single pass."""
    units = [unit.name for unit in SLOT_UNITS.values()]
    trips_with_slots = trips.withColumns(
        {unit: calendar_slot(F.col("pickup_time"), unit) for unit in units}
    )
    unit_name = F.coalesce(*[F.when(F.col(unit).isNotNull(), unit) for unit in units])
    return (
        compute_cell_times(trips_with_slots)
        .groupingSets([[unit, "cell"] for unit in units], *units, "cell")
        .agg(F.count("*").alias("trips"), F.avg("block_time").alias("avg_block_time"))
        .withColumns({"unit": unit_name, "slot": F.coalesce(*units)})
        .select("unit", "slot", "cell", "trips", "avg_block_time")
    )


def compute_weekly_profile(cell_times: DataFrame) -> DataFrame:
    """Compute congestion by weekday and hour, relative to each cell's overall mean and traffic."""
    cell_window = Window.partitionBy("cell")
    trip_count = F.col("trips")
    avg_block_time = F.col("avg_block_time")
    total_trips = F.sum(trip_count).over(cell_window)
    weekday = utc_weekday(F.col("pickup_time")).alias("weekday")
    return cell_congestion(cell_times, weekday, pickup_hour()).select(
        "cell",
        "weekday",
        "pickup_hour",
        trip_count,
        avg_block_time,
        (
            avg_block_time
            / (F.sum(trip_count * avg_block_time).over(cell_window) / total_trips)
        ).alias("relative_time"),
        (trip_count / total_trips).alias("traffic_share"),
    )


def compute_reliability(cell_times: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile crossing time per cell.

    Their ratio, ``planning_ratio``, indicates how much buffer time a traveller needs.
    """
    quantiles = compute_exact_quantiles(
        cell_times, ["cell"], "block_time", {"median_time": 0.5, "p95_time": 0.95}
    )
    return quantiles.select(
        "cell",
        F.col("size").alias("trips"),
        "median_time",
        "p95_time",
        (F.col("p95_time") / F.col("median_time")).alias("planning_ratio"),
    )


def compare_congestion_periods(cell_times: DataFrame, cutoff_date: date) -> DataFrame:
    """Compare each cell's congestion before ``cutoff_date`` with that on or after it.

    A ``change_ratio`` above 1 means the cell got slower.
    """
    is_before = F.col("pickup_time") < to_midnight_epoch(cutoff_date)
    return (
        cell_times.groupBy("cell")
        .agg(
            F.count_if(is_before).alias("trips_before"),
            F.count_if(~is_before).alias("trips_after"),
            F.avg(F.when(is_before, F.col("block_time"))).alias("avg_before"),
            F.avg(F.when(~is_before, F.col("block_time"))).alias("avg_after"),
        )
        .withColumn("change_ratio", F.col("avg_after") / F.col("avg_before"))
    )


def compute_rolling_trend(
    cell_times: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily congestion with trip-weighted rolling means over trailing calendar days."""
    date_window = Window.partitionBy("cell").orderBy(F.unix_date("pickup_date"))
    rolling_cols = []
    for days in window_days:
        rolling_window = date_window.rangeBetween(1 - days, 0)
        trip_count = F.sum("trips").over(rolling_window)
        total_seconds = F.sum(F.col("trips") * F.col("avg_block_time")).over(
            rolling_window
        )
        rolling_cols += [
            trip_count.alias(f"trips_{days}d"),
            (total_seconds / trip_count).alias(f"avg_{days}d"),
        ]
    return cell_congestion(cell_times, pickup_date()).select(
        "cell", "pickup_date", F.col("avg_block_time").alias("avg_day"), *rolling_cols
    )


def detect_anomalous_days(
    cell_times: DataFrame, ratio_threshold: float = 1.5, min_dates: int = 5
) -> DataFrame:
    """Return the days on which a district was unusually slow.

    A day is flagged if its mean crossing time exceeds ``ratio_threshold`` times the district's
    median for that weekday.
    """
    district = CELLS.parent(F.col("cell"), DISTRICTS).alias("district")
    weekday_window = Window.partitionBy("district", F.weekday("pickup_date"))
    return (
        cell_times.groupBy(district, pickup_date())
        .agg(
            F.count("*").alias("crossings"), F.avg("block_time").alias("avg_block_time")
        )
        .withColumns(
            {
                "usual_time": F.median("avg_block_time").over(weekday_window),
                "dates": F.count("*").over(weekday_window),
            }
        )
        .withColumn("excess", F.col("avg_block_time") / F.col("usual_time"))
        .filter(
            (F.col("dates") >= min_dates) & (F.round("excess", 6) > ratio_threshold)
        )
        .drop("dates")
    )


def rank_slowest_cells_by_hour(
    cell_times: DataFrame, top_n: int = 10, min_trips: int = 5
) -> DataFrame:
    """Return the ``top_n`` slowest cells for each hour of the day, breaking ties by geohash."""
    rank_window = Window.partitionBy("pickup_hour").orderBy(
        F.round("avg_block_time", 6).desc(), CELLS.code(F.col("cell"))
    )
    return (
        cell_congestion(cell_times, pickup_hour())
        .filter(F.col("trips") >= min_trips)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("pickup_hour", "place", "cell", "trips", "avg_block_time")
    )


def compute_congestion_by_direction(trips: DataFrame) -> DataFrame:
    """Compute congestion by dominant travel direction and AM/PM, to show commuter patterns.

    Uses the exact cover because the sampled cover has a directional bias.
    """
    delta_lon = F.col("do_lon") - F.col("pu_lon")
    delta_lat = F.col("do_lat") - F.col("pu_lat")
    direction = F.when(
        F.abs(delta_lat) >= F.abs(delta_lon),
        F.when(delta_lat > 0, "north").otherwise("south"),
    ).otherwise(F.when(delta_lon > 0, "east").otherwise("west"))
    half_day = F.when(utc_hour(F.col("pickup_time")) < 12, "am").otherwise("pm")
    moving_trips = trips.filter((delta_lon != 0) | (delta_lat != 0)).withColumns(
        {"half_day": half_day, "direction": direction}
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("cell", "half_day"))
    return cell_congestion(
        compute_cell_times(moving_trips, exact_cover), "half_day", "direction"
    ).select(
        "cell",
        "half_day",
        "direction",
        "trips",
        "avg_block_time",
        share.alias("direction_share"),
    )


def compute_delay_vs_night_baseline(
    cell_times: DataFrame, day_start_hour: int = 6
) -> DataFrame:
    """Compute each cell's daytime delay in vehicle hours, against its mean night crossing time."""
    is_night = (utc_hour(F.col("pickup_time")) < day_start_hour).alias("night")
    block_time_counts = checkpoint(
        cell_times.groupBy("cell", is_night, "block_time").agg(
            F.count("*").alias("trips")
        )
    )
    trip_count = F.col("trips")
    free_flow_times = checkpoint(
        block_time_counts.filter("night")
        .groupBy("cell")
        .agg(
            (F.sum(trip_count * F.col("block_time")) / F.sum(trip_count)).alias(
                "free_flow_time"
            )
        )
    )
    delay = F.col("block_time") - F.col("free_flow_time")
    delay_seconds = F.sum(
        F.when(delay >= MIN_DELAY_SECONDS, delay * trip_count).otherwise(0.0)
    )
    cell_delays = checkpoint(
        skew_safe_join(
            block_time_counts.filter(~F.col("night")), free_flow_times, ["cell"]
        )
        .groupBy("cell", "free_flow_time")
        .agg(
            F.sum(trip_count).alias("day_trips"),
            (delay_seconds / SECONDS_PER_HOUR).alias("delay_hours"),
        )
    )
    total_delay = cell_delays.agg(F.sum("delay_hours")).scalar()
    return cell_delays.withColumn(
        "delay_share", F.try_divide("delay_hours", total_delay)
    )


def zoom_layers(trips: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Compute congestion per tile at several zoom levels, counting each trip once per tile.

    A straight line never re-enters a tile, so the number of tile entries equals the number of
    distinct trips. Entries can be detected within each row, which avoids a shuffle by trip.
    """
    grids = [GeohashGrid(zoom) for zoom in zooms]
    cell = F.col("cell")
    previous_cell = F.col("previous")
    trip_cells = (
        sampled_cover(trips)
        .select(
            F.try_divide("duration", F.size("cells")).alias("block_time"),
            "cells",
            F.posexplode_outer("cells").alias("step", "cell"),
        )
        .filter(cell.isNotNull())
        .withColumn("previous", F.get("cells", F.col("step") - 1))
    )
    entry_counts = [
        F.count_if(
            ~CELLS.parent(cell, grid).eqNullSafe(CELLS.parent(previous_cell, grid))
        )
        for grid in grids
    ]
    cell_totals = trip_cells.groupBy("cell").agg(
        F.sum("block_time").alias("seconds"), F.array(*entry_counts).alias("entries")
    )

    def build_tile_struct(zoom_index: int, grid: GeohashGrid) -> Column:
        bounds = grid.bounds(CELLS.parent(cell, grid))
        return F.struct(
            F.lit(grid.length).alias("zoom"),
            F.substring("code", 1, grid.length).alias("tile"),
            F.col("entries")[zoom_index].alias("trips"),
            F.struct(*[edge.alias(name) for name, edge in bounds.items()]).alias(
                "edges"
            ),
        )

    return (
        cell_totals.withColumn("code", CELLS.code(cell))
        .select(
            "seconds",
            F.inline(
                F.array(
                    *[
                        build_tile_struct(*indexed_grid)
                        for indexed_grid in enumerate(grids)
                    ]
                )
            ),
        )
        .groupBy("zoom", "tile", "edges")
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("cells"),
            (F.sum("seconds") / F.sum("trips")).alias("avg_time"),
        )
        .select("zoom", "tile", "trips", "cells", "avg_time", "edges.*")
    )


def refit_cell_times(trips: DataFrame, iterations: int = 10) -> DataFrame:
    """Refine cell times by iteratively reallocating trip durations in proportion to the estimates.

    Trips over the same cells are allocated identically, so they are aggregated into routes first.
    The routes are repartitioned once, and each iteration only joins the current estimates to them.
    """
    routes = (
        sampled_cover(trips)
        .groupBy("cells")
        .agg(F.count("*").alias("trips"), F.sum("duration").alias("seconds"))
    )
    # The generated IDs depend on row order, so checkpoint them before anything relies on them.
    routes_with_ids = checkpoint(
        routes.withColumn("route", F.monotonically_increasing_id())
    )
    seconds_per_cell = F.try_divide("seconds", F.size("cells"))
    initial_times = checkpoint(
        explode_cells(routes_with_ids.withColumn("share", seconds_per_cell))
        .groupBy("cell")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("share") / F.sum("trips")).alias("start_time"),
        )
    )
    can_broadcast = fits_broadcast(initial_times)
    partitioned_routes = routes_with_ids.repartition(
        get_shuffle_partition_count(trips.sparkSession), "route"
    )
    route_cells = explode_cells(partitioned_routes)
    route_time = F.sum("refit_time").over(Window.partitionBy("route"))
    current_times = initial_times.select(
        "cell", F.col("start_time").alias("refit_time")
    )
    for _ in range(iterations):
        current_times = (
            skew_safe_join(route_cells, current_times, ["cell"], small=can_broadcast)
            .withColumn("share", F.col("seconds") * F.col("refit_time") / route_time)
            .groupBy("cell")
            .agg((F.sum("share") / F.sum("trips")).alias("refit_time"))
        )
    return initial_times.join(checkpoint_iterations(current_times), "cell")
