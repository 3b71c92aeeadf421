"""Queries that build map layers and export files from metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import layers
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.congestion import cell_congestion, zoom_layers
from ridegrid.parameters import DRIVER_TOPICS, REPORT_YEAR
from ridegrid.plans.lineage import new_work_dir, checkpoint
from ridegrid.queries import inputs
from ridegrid.sources.brokers import ORDERS, PINGS
from ridegrid.sources.maps import new_overlay_path, write_geojson_frames, write_overlay
from ridegrid.streaming.service import start_live_map, start_map_service


def _load_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_congestion(inputs.load_cell_times(spark, data_dir)).drop("trips")


def threshold_opacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opacity of each cell in the historical map."""
    return cells_to_geohashes(
        layers.with_threshold_opacity(_load_congestion(spark, data_dir))
    )


def inverse_opacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opacity per cell and window for both live metrics."""
    return cells_to_geohashes(
        layers.with_inverse_opacity(inputs.live_metrics(spark, data_dir))
    )


def cell_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each cell in the historical map."""
    return cells_to_geohashes(
        layers.with_cell_bounds(_load_congestion(spark, data_dir).select("cell"))
    )


def overlay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical map layer with the overlay statement that renders each cell."""
    return cells_to_geohashes(
        layers.with_overlay_statement(
            layers.build_congestion_layer(_load_congestion(spark, data_dir))
        )
    )


def overlay_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical map as an overlay and read its statements back."""
    path = new_overlay_path(spark, new_work_dir(spark, "overlay"), REPORT_YEAR)
    write_overlay(
        layers.build_congestion_layer(_load_congestion(spark, data_dir)), path
    )
    return spark.read.text(path).toDF("statement")


def latest_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map layer for each live metric's latest window in the message archive."""
    return cells_to_geohashes(
        layers.build_latest_layer(inputs.live_metrics(spark, data_dir))
    )


def live_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived messages through the live map job and return both published layers."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    output_dir = new_work_dir(spark, "live-map")
    return replay.play(start_live_map(replay.inbox, DRIVER_TOPICS, output_dir))


def unattended_map_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live service and map refresh as one pipeline and return a per-window audit."""
    replay = inputs.build_message_replay(spark, data_dir, PINGS, ORDERS)
    site_dir = new_work_dir(spark, "site")
    maps_dir = new_work_dir(spark, "site-maps")
    return replay.play(
        start_map_service(replay.inbox, DRIVER_TOPICS, site_dir, maps_dir)
    )


def congestion_zoom_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write congestion tiles at three zoom levels, partitioned by zoom, and read them back."""
    path = new_work_dir(spark, "zoom-layers")
    tiles = zoom_layers(inputs.clean_trips(spark, data_dir))
    tiles.write.partitionBy("zoom").parquet(path)
    return spark.read.schema(tiles.schema).parquet(path).select(*tiles.columns)


def ratio_time_lapse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the supply/demand ratio map as GeoJSON, one frame per 10-minute window."""
    features = layers.build_ratio_geojson_features(
        checkpoint(inputs.load_ratios(spark, data_dir))
    )
    write_geojson_frames(features, new_work_dir(spark, "ratio-frames"))
    return features
