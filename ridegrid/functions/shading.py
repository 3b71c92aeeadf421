"""Expressions for rendering map cells: opacity, marker bounds, JavaScript and GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS

# Half the height and half the width, in degrees, of the marker drawn for a cell.
MARKER_HALF_HEIGHT = 0.00275
MARKER_HALF_WIDTH = 0.0055

# JavaScript template for one cell. The page must define the map in a variable named `map`.
RECTANGLE_STATEMENT = (
    "new google.maps.Rectangle({map: map, strokeColor: '#FF0000', strokeOpacity: 0.8, "
    "strokeWeight: 1, fillColor: '#FF0000', fillOpacity: %s, "
    "bounds: {north: %s, south: %s, east: %s, west: %s}});"
)


def threshold_opacity(crossing_seconds: Column, threshold: Column | int) -> Column:
    """Scale opacity linearly with crossing time, capped at 1.0 from ``threshold`` seconds."""
    return F.when(crossing_seconds > threshold, 1.0).otherwise(
        crossing_seconds / threshold
    )


def inverse_opacity(value: Column) -> Column:
    """Return an opacity of ``1 - value`` for a live metric.

    Zero maps to 0.99 to stay translucent, and values above 1 map to 0.01 to stay visible.
    """
    return F.when(value > 1, 0.01).when(value == 0, 0.99).otherwise(1 - value)


def marker_bounds(cell: Column) -> dict[str, Column]:
    """Return the bounds of a roughly cell-sized marker centred on the cell's south-west corner."""
    lon, lat = CELLS.corner(cell)
    return {
        "north": lat + MARKER_HALF_HEIGHT,
        "south": lat - MARKER_HALF_HEIGHT,
        "east": lon + MARKER_HALF_WIDTH,
        "west": lon - MARKER_HALF_WIDTH,
    }


def geojson_feature(cell: Column, properties: Column) -> Column:
    """Serialize a cell and a struct of properties as a single-line GeoJSON feature.

    The polygon follows the cell's exact bounds, in anticlockwise order.
    """
    bounds = CELLS.bounds(cell)
    corners = [
        ("west", "south"),
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
    ]
    ring = F.array(
        *[F.array(bounds[lon], bounds[lat]) for lon, lat in [*corners, corners[0]]]
    )
    geometry = F.struct(
        F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
    )
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            geometry.alias("geometry"),
            properties.alias("properties"),
        )
    )
