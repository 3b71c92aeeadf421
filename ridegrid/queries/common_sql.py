"""DuckDB SQL fragments shared by the ``*_sql`` modules. Queries assume a UTC session time zone."""

from __future__ import annotations

CELL_WIDTH = "(360e0 / 32768)"
CELL_HEIGHT = "(180e0 / 32768)"


def decimal(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({parsed})"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def parse_integer(expr: str) -> str:
    parsed = f"try_cast(trim({expr}, ' ') AS BIGINT)"
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN {parsed} END"


def parse_epoch_seconds(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    is_valid = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}"
    return f"CASE WHEN {is_valid} THEN epoch({parsed})::BIGINT END"


def grid_index(degrees: str, span: int, bits: int = 15) -> str:
    half_size = 2 ** (bits - 1)
    index = f"floor(({degrees}) / ({span}e0 / {2 * half_size}))"
    return f"(least(greatest({index}, -{half_size}), {half_size - 1}) + {half_size})::BIGINT"


def encode_geohash(column: str = "ix", row: str = "iy", length: int = 6) -> str:
    """Return SQL that encodes a grid position as a geohash by interleaving column and row bits."""
    total_bits = 5 * length
    axes = ((column, (total_bits + 1) // 2), (row, total_bits // 2))

    def bit_expr(position: int) -> str:
        index, bits = axes[position % 2]
        return f"(({index} >> {bits - 1 - position // 2}) & 1) * {16 >> position % 5}"

    digits = (
        " + ".join(map(bit_expr, range(start, start + 5)))
        for start in range(0, total_bits, 5)
    )
    return " || ".join(
        f"'0123456789bcdefghjkmnpqrstuvwxyz'[1 + {digit}]" for digit in digits
    )


def with_cell(query: str, lon: str = "lon", lat: str = "lat") -> str:
    """Wrap ``query`` to add each point's grid column ``ix``, grid row ``iy`` and ``geohash_code``."""
    return f"""
    SELECT *, {encode_geohash()} AS geohash_code
    FROM (SELECT *, {grid_index(lon, 360)} AS ix, {grid_index(lat, 180)} AS iy FROM ({query}))"""


def ten_minute_bucket(timestamp: str = "record_ts") -> str:
    return f"time_bucket(INTERVAL 10 MINUTE, {timestamp})"


def metres(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    )))"""


CORNER_LON = f"(ix * {CELL_WIDTH} - 180)"
CORNER_LAT = f"(iy * {CELL_HEIGHT} - 90)"
MARKER_EDGES = f"""
    {CORNER_LAT} + 275e-5 AS north, {CORNER_LAT} - 275e-5 AS south,
    {CORNER_LON} + 55e-4 AS east, {CORNER_LON} - 55e-4 AS west"""
INVERSE_OPACITY_EXPR = (
    "CASE WHEN value > 1 THEN 1e-2 WHEN value = 0 THEN 99e-2 ELSE 1 - value END"
)
