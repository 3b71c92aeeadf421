"""Find the cells on each trip's straight-line path and allocate the trip's duration across them.

A cover function adds a ``cells`` array to each trip without a shuffle. The array grows with the
length of the line, so filter trips to a bounding box first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS
from ridegrid.operators.trips import COORDINATE_FIELDS
from ridegrid.plans.lineage import with_columns_no_pushdown

SAMPLE_STEP_DEGREES = 0.005

Cover = Callable[[DataFrame], DataFrame]


def build_sampling_columns(step: float = SAMPLE_STEP_DEGREES) -> dict[str, Column]:
    """Return expressions for a trip's starting longitude, step sizes and sample count.

    Samples are ``step`` degrees of latitude apart, or of longitude on a horizontal line, which is
    sampled from its western end. Sampling stops once either axis has passed the drop-off by one
    latitude step. That margin has the sign of the latitude step on both axes, so it truncates trips
    heading north-west or south-east, sometimes to zero samples. Published maps depend on this rule.
    """
    x1, y1, x2, y2 = map(F.col, COORDINATE_FIELDS)
    is_horizontal, is_vertical = y1 == y2, x1 == x2
    lat_step = F.signum(y2 - y1) * step
    lon_step = F.when(is_horizontal, step).otherwise(
        F.try_divide(lat_step * (x2 - x1), y2 - y1)
    )
    max_lat_steps = F.try_divide(y2 + lat_step - y1, lat_step)
    max_steps = (
        F.when(is_horizontal & is_vertical, -1.0)
        .when(is_horizontal, (F.greatest(x1, x2) + step - F.least(x1, x2)) / step)
        .when(is_vertical, max_lat_steps)
        .otherwise(F.least(max_lat_steps, F.try_divide(x2 + lat_step - x1, lon_step)))
    )
    return {
        "first_lon": F.when(is_horizontal, F.least(x1, x2)).otherwise(x1),
        "lon_step": lon_step,
        "lat_step": lat_step,
        "samples": F.floor(F.greatest(max_steps, F.lit(-1.0))) + 1,
    }


def sampled_cover(trips: DataFrame, step: float = SAMPLE_STEP_DEGREES) -> DataFrame:
    """Add ``cells``: the distinct cells containing evenly spaced samples of the trip's line.

    This cover depends on direction, can skip or overshoot cells, and is empty for a round trip.
    """

    def get_sample_cell(sample_index: Column) -> Column:
        return CELLS.key(
            CELLS.column_at(F.col("first_lon") + sample_index * F.col("lon_step")),
            CELLS.row_at(F.col("pu_lat") + sample_index * F.col("lat_step")),
        )

    sampling_cols = build_sampling_columns(step)
    sampled_cells = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.col("samples") - 1), get_sample_cell)
    )
    cells = F.when(F.col("samples") > 0, sampled_cells).otherwise(F.array())
    return (
        with_columns_no_pushdown(trips, sampling_cols)
        .withColumn("cells", cells)
        .drop(*sampling_cols)
    )


def exact_cover(trips: DataFrame) -> DataFrame:
    """Add ``cells``: every cell that the trip's line intersects, including both endpoints.

    The line is always traversed from west to east, so the result is independent of direction.
    Within each grid column it covers contiguous rows, which map to a range of cell keys.
    """
    x1, y1, x2, y2 = map(F.col, COORDINATE_FIELDS)
    line_cols = {
        "west_lon": F.least(x1, x2),
        "west_lat": F.when(x1 <= x2, y1).otherwise(y2),
        "east_lon": F.greatest(x1, x2),
        "east_lat": F.when(x1 <= x2, y2).otherwise(y1),
    }
    west_lon, west_lat, east_lon, east_lat = map(F.col, line_cols)

    def interpolate_lat(lon: Column) -> Column:
        return west_lat + F.try_divide(lon - west_lon, east_lon - west_lon) * (
            east_lat - west_lat
        )

    def get_cells_in_column(grid_column: Column) -> Column:
        left_lon = CELLS.west_edge(grid_column)
        right_lon = CELLS.west_edge(grid_column + 1)
        entry_row = CELLS.row_at(
            F.when(left_lon <= west_lon, west_lat).otherwise(interpolate_lat(left_lon))
        )
        # The right edge belongs to the next grid column, so an ascending line ends just below it.
        row_below = CELLS.rows - 1 - CELLS.row_at(-interpolate_lat(right_lon))
        exit_row = (
            F.when(right_lon > east_lon, CELLS.row_at(east_lat))
            .when(east_lat > west_lat, F.greatest(row_below, F.col("west_row")))
            .otherwise(CELLS.row_at(interpolate_lat(right_lon)))
        )
        return F.sequence(
            CELLS.key(grid_column, entry_row), CELLS.key(grid_column, exit_row)
        )

    line_cols["west_row"] = CELLS.row_at(line_cols["west_lat"])
    grid_columns = F.sequence(CELLS.column_at(west_lon), CELLS.column_at(east_lon))
    cells = F.flatten(F.transform(grid_columns, get_cells_in_column))
    return (
        with_columns_no_pushdown(trips, line_cols)
        .withColumn("cells", cells)
        .drop(*line_cols)
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode the ``cells`` array into one row per ``cell``."""
    # A plain explode makes Catalyst infer a non-empty filter that recomputes the cover.
    exploded = df.withColumn("cell", F.explode_outer("cells")).drop("cells")
    return exploded.filter(F.col("cell").isNotNull())


def compute_cell_times(trips: DataFrame, cover: Cover = sampled_cover) -> DataFrame:
    """Return one row per trip and cell, with an equal share of the duration as ``block_time``."""
    block_time = F.try_divide(F.col("duration"), F.size("cells"))
    return explode_cells(cover(trips).withColumn("block_time", block_time))
