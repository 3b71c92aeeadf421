"""Geohash grids as native column expressions.

Geohashes of a given length form a regular grid of columns and rows. Within a query plan, a tile is
represented by an integer key, ``column * rows + row``, which is cheap to shuffle and allows
neighbours to be computed arithmetically. Keys are encoded as geohash strings only at the end,
usually after aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.functions.text import matches_pattern
from ridegrid.parameters import Box

# The standard geohash base32 alphabet, ordered by value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


class _GeohashDigit(NamedTuple):
    """A geohash character position, which splits a tile into ``columns`` by ``rows`` subtiles."""

    column_shift: int
    row_shift: int
    columns: int
    rows: int

    @property
    def layout(self) -> str:
        """The subtile characters in column-major order, starting from the south-west."""

        def deinterleave_bits(character: str) -> tuple[str, str]:
            bits = f"{ALPHABET.index(character):05b}"
            even_bits, odd_bits = bits[0::2], bits[1::2]
            return (
                (even_bits, odd_bits)
                if self.columns > self.rows
                else (odd_bits, even_bits)
            )

        return "".join(sorted(ALPHABET, key=deinterleave_bits))


def _tile_index(degrees: Column, tile_size: float, num_tiles: int) -> Column:
    if tile_size > 1:
        # Dividing by more than one would underflow the tiniest negative values to zero.
        return F.shiftright(_tile_index(degrees, tile_size / 2, num_tiles * 2), 1)
    # Divide before shifting the origin to keep the result exact on and near tile boundaries.
    offset = num_tiles // 2
    return (
        F.least(
            F.greatest(F.floor(degrees / tile_size), F.lit(-offset)), F.lit(offset - 1)
        )
        + offset
    )


@dataclass(frozen=True)
class GeohashGrid:
    """The grid of tiles identified by geohashes of ``length`` characters.

    A tile includes its west and south edges. Out-of-range coordinates are clamped to the outermost
    tiles.
    """

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 12:
            raise ValueError(f"a geohash has 1 to 12 characters, got {self.length}")

    @property
    def row_bits(self) -> int:
        return 5 * self.length // 2

    @property
    def column_bits(self) -> int:
        return 5 * self.length - self.row_bits

    @property
    def columns(self) -> int:
        return 1 << self.column_bits

    @property
    def rows(self) -> int:
        return 1 << self.row_bits

    @property
    def width(self) -> float:
        return 360 / self.columns

    @property
    def height(self) -> float:
        return 180 / self.rows

    def column_at(self, lon: Column) -> Column:
        """Return the column index for a longitude, which must not be null or NaN."""
        return _tile_index(lon, self.width, self.columns)

    def row_at(self, lat: Column) -> Column:
        """Return the row index for a latitude, which must not be null or NaN."""
        return _tile_index(lat, self.height, self.rows)

    def key(self, column: Column, row: Column) -> Column:
        return column * self.rows + row

    def key_at(self, lon: Column, lat: Column) -> Column:
        """Return the key of the tile containing a point, or null if a coordinate is null or NaN."""
        has_coordinates = (lon <= math.inf) & (lat <= math.inf)
        return F.when(has_coordinates, self.key(self.column_at(lon), self.row_at(lat)))

    def column_of(self, key: Column) -> Column:
        return F.shiftright(key, self.row_bits)

    def row_of(self, key: Column) -> Column:
        return key.bitwiseAND(self.rows - 1)

    def west_edge(self, column: Column) -> Column:
        return column * self.width - 180

    def south_edge(self, row: Column) -> Column:
        return row * self.height - 90

    def corner(self, key: Column) -> tuple[Column, Column]:
        """Return the longitude and latitude of a tile's south-west corner."""
        return self.west_edge(self.column_of(key)), self.south_edge(self.row_of(key))

    def bounds(self, key: Column) -> dict[str, Column]:
        """Return a tile's exact bounds in degrees."""
        lon, lat = self.corner(key)
        return {
            "north": lat + self.height,
            "south": lat,
            "east": lon + self.width,
            "west": lon,
        }

    def parent(self, key: Column, parent_grid: GeohashGrid) -> Column:
        """Return the key of the enclosing tile in a coarser grid."""
        return parent_grid.key(
            F.shiftright(
                self.column_of(key), self.column_bits - parent_grid.column_bits
            ),
            F.shiftright(self.row_of(key), self.row_bits - parent_grid.row_bits),
        )

    def shifted(self, key: Column, east_offset: Column, north_offset: Column) -> Column:
        """Return the tile key at an offset, or null beyond a pole. Longitude wraps around."""
        column = F.pmod(self.column_of(key) + east_offset, F.lit(self.columns))
        row = self.row_of(key) + north_offset
        return F.when(row.between(0, self.rows - 1), self.key(column, row))

    def span(self, box: Box) -> tuple[range, range]:
        """Return the column and row index ranges that overlap a bounding box."""

        def index_range(
            low: float, high: float, tile_size: float, num_tiles: int
        ) -> range:
            start = math.floor(low / tile_size) + num_tiles // 2
            stop = math.ceil(high / tile_size) + num_tiles // 2
            return range(max(start, 0), min(stop, num_tiles))

        return (
            index_range(box.min_lon, box.max_lon, self.width, self.columns),
            index_range(box.min_lat, box.max_lat, self.height, self.rows),
        )

    def code(self, key: Column) -> Column:
        """Encode a tile key as a geohash string."""
        characters = []
        for digit in self._digits():
            column = F.shiftright(key, self.row_bits + digit.column_shift)
            row = F.shiftright(key, digit.row_shift)
            column = column.bitwiseAND(digit.columns - 1)
            row = row.bitwiseAND(digit.rows - 1)
            subtile_index = column * digit.rows + row
            characters.append(
                F.get(F.split(F.lit(digit.layout), ""), subtile_index.cast("int"))
            )
        return F.concat(*characters)

    def key_of(self, geohash: Column) -> Column:
        """Decode a geohash to a tile key, or return null if it contains an invalid character.

        Shorter geohashes are right-padded with zeros and longer ones are truncated.
        """
        padded = F.rpad(geohash, self.length, "0")
        key = F.lit(0)
        for position, digit in enumerate(self._digits(), start=1):
            character = F.substring(padded, position, 1)
            subtile_index = (
                F.position(character, F.lit(digit.layout)).cast("bigint") - 1
            )
            key += F.shiftleft(
                F.floor(subtile_index / digit.rows), self.row_bits + digit.column_shift
            )
            key += F.shiftleft(subtile_index % digit.rows, digit.row_shift)
        return F.when(matches_pattern(geohash, f"[{ALPHABET}]++"), key)

    def _digits(self) -> Iterator[_GeohashDigit]:
        for position in range(1, self.length + 1):
            prefix_grid = GeohashGrid(position)
            columns, rows = (8, 4) if position % 2 else (4, 8)
            yield _GeohashDigit(
                self.column_bits - prefix_grid.column_bits,
                self.row_bits - prefix_grid.row_bits,
                columns,
                rows,
            )


ZONES = GeohashGrid(4)
DISTRICTS = GeohashGrid(5)
CELLS = GeohashGrid(6)
STREET_BINS = GeohashGrid(7)
