"""Spherical distance and coordinate functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.parameters import Box

EARTH_RADIUS_METRES = 6_371_000.0


def great_circle_metres(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can push the haversine of antipodal points just above 1, where the arcsine is NaN.
    return (
        2 * EARTH_RADIUS_METRES * F.nanvl(F.asin(F.sqrt(haversine)), F.asin(F.lit(1.0)))
    )


def to_millimetres(metres: Column) -> Column:
    """Round a distance to integer millimetres so comparisons tolerate floating-point error."""
    return F.floor(metres * 1000 + 0.5)


def to_cartesian(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres.

    These need no special handling at the poles or the antimeridian.
    """
    parallel_radius = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_METRES * F.sin(F.radians(lat)),
    }


def chord_to_arc_metres(chord_metres: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_METRES * F.asin(chord_metres / (2 * EARTH_RADIUS_METRES))


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    return lon.between(-180, 180) & lat.between(-90, 90)


def is_inside_box(lon: Column, lat: Column, box: Box) -> Column:
    """Check whether a point lies strictly inside a bounding box."""
    return (
        (lon > box.min_lon)
        & (lon < box.max_lon)
        & (lat > box.min_lat)
        & (lat < box.max_lat)
    )
