"""Convert between coordinates, grid cells and geohashes.

Operators use a numeric ``cell`` column internally; ``cells_to_geohashes`` encodes it for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, GeohashGrid


def assign_cells(
    points: DataFrame, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    """Add the ``cell`` containing each point of a batch or streaming DataFrame."""
    return points.withColumn("cell", CELLS.key_at(F.col(lon_col), F.col(lat_col)))


def encode_geohashes(
    df: DataFrame, *columns: str, grid: GeohashGrid = CELLS
) -> DataFrame:
    """Replace the numeric tile keys in the given columns with geohashes."""
    return df.withColumns({name: grid.code(F.col(name)) for name in columns})


def cells_to_geohashes(df: DataFrame) -> DataFrame:
    """Replace ``cell`` with ``geohash_code``, preserving column order."""
    return encode_geohashes(df, "cell").withColumnRenamed("cell", "geohash_code")


def geohashes_to_cells(df: DataFrame) -> DataFrame:
    """Add the ``cell`` decoded from ``geohash_code``, or null if it does not map to a cell."""
    return df.withColumn("cell", CELLS.key_of(F.col("geohash_code")))


def add_cell_bounds(df: DataFrame) -> DataFrame:
    """Add each geohash's south-west corner (``lon``, ``lat``) and ``east`` and ``north`` bounds."""
    bounds = CELLS.bounds(F.col("cell"))
    corner_cols = {"lon": bounds["west"], "lat": bounds["south"]}
    bound_cols = {**corner_cols, "east": bounds["east"], "north": bounds["north"]}
    return geohashes_to_cells(df).withColumns(bound_cols).drop("cell")


def explode_neighbours(
    df: DataFrame, key_col: str = "cell", grid: GeohashGrid = CELLS
) -> DataFrame:
    """Explode each row over its own tile and up to eight neighbours, identified by ``centre``.

    Grouping the result by ``centre`` aggregates every neighbourhood in one shuffle, without a join.
    """
    offsets = F.explode(F.lit([-1, 0, 1]))
    return (
        df.withColumn("_east", offsets)
        .withColumn("_north", offsets)
        .withColumn(
            "centre", grid.shifted(F.col(key_col), F.col("_east"), F.col("_north"))
        )
        .filter(F.col("centre").isNotNull())
        .drop("_east", "_north")
    )
