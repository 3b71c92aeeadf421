"""Map layers with one shaded rectangle per cell, output as columns, JavaScript or GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import shading
from ridegrid.functions.grid import CELLS
from ridegrid.parameters import CONGESTION_THRESHOLD_SECONDS, parse_threshold
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint

EDGE_COLUMNS = ("north", "south", "east", "west")
RECTANGLE_SCHEMA = (
    "opacity double, north double, south double, east double, west double"
)


def with_threshold_opacity(
    congestion: DataFrame, threshold: int = CONGESTION_THRESHOLD_SECONDS
) -> DataFrame:
    """Add ``opacity`` for historical congestion, fully opaque at or above ``threshold`` seconds."""
    opacity = shading.threshold_opacity(
        F.col("avg_block_time"), parse_threshold(threshold)
    )
    return congestion.withColumn("opacity", opacity)


def with_inverse_opacity(metrics: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``opacity`` for a live metric where lower values are worse."""
    return metrics.withColumn("opacity", shading.inverse_opacity(F.col(value_col)))


def with_cell_bounds(cells: DataFrame, exact: bool = False) -> DataFrame:
    """Add the bounding box of each cell's marker or, if ``exact``, of the cell itself."""
    cell = F.col("cell")
    return cells.withColumns(
        CELLS.bounds(cell) if exact else shading.marker_bounds(cell)
    )


def with_overlay_statement(layer: DataFrame) -> DataFrame:
    """Add ``statement``: one line of JavaScript that draws the rectangle."""
    statement = F.format_string(shading.RECTANGLE_STATEMENT, "opacity", *EDGE_COLUMNS)
    return layer.withColumn("statement", statement)


def build_congestion_layer(
    congestion: DataFrame, threshold: int = CONGESTION_THRESHOLD_SECONDS
) -> DataFrame:
    """Add opacity and marker bounds to a historical congestion table."""
    return with_cell_bounds(with_threshold_opacity(congestion, threshold))


def build_metric_layer(metrics: DataFrame) -> DataFrame:
    """Add opacity and marker bounds to a live metric snapshot."""
    return with_cell_bounds(with_inverse_opacity(metrics))


def build_latest_layer(metrics: DataFrame) -> DataFrame:
    """Build a layer from each metric's latest window, discarding all rows from earlier windows."""
    metrics = checkpoint(metrics)
    latest_windows = metrics.groupBy("metric").agg(
        F.max("window_start").alias("window_start")
    )
    return build_metric_layer(
        skew_safe_join(metrics, latest_windows, ["metric", "window_start"], "left_semi")
    )


def build_ratio_geojson_features(ratios: DataFrame) -> DataFrame:
    """Build the supply-to-demand map as one GeoJSON ``feature`` per window and cell."""
    property_cols = ("geohash_code", "ratio", "opacity")
    feature = shading.geojson_feature(F.col("cell"), F.struct(*property_cols))
    return (
        with_inverse_opacity(ratios, "ratio")
        .withColumn("geohash_code", CELLS.code(F.col("cell")))
        .select("window_start", *property_cols, feature.alias("feature"))
    )
