"""Test data builders, and a simple reference geohash for checking the optimized implementation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import ALPHABET, CELLS
from ridegrid.sources.warehouse import SCHEMAS

BASE_TIME = datetime(2025, 1, 10, 15, tzinfo=UTC)
BASE_TIME_MS = int(BASE_TIME.timestamp() * 1000)

# Grid column and row of geohash cell dr5rud.
HOME_COLUMN, HOME_ROW = 9650, 23802

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(col, _ARROW_TYPES[dtype])
            for (name, dtype), col in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a raw table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(
    data_dir: Path, base_dir: Path | None = None, **rows_by_table: Sequence[tuple]
) -> str:
    """Write every raw table as Parquet, appending the given rows to any from ``base_dir``."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, rows_by_table.get(name, []))
        if base_dir:
            base_table = pq.read_table(base_dir / f"{name}.parquet").select(
                table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def spot(east: float, north: float) -> tuple[float, float]:
    """Return the (lon, lat) at an offset, in cells, from the south-west corner of dr5rud."""
    return (HOME_COLUMN + east) * CELLS.width - 180, (
        HOME_ROW + north
    ) * CELLS.height - 90


def cell(east: int, north: int) -> int:
    return (HOME_COLUMN + east) * CELLS.rows + HOME_ROW + north


def trip(
    start: tuple,
    end: tuple,
    pickup: str | None = "2024-03-05 08:00:00",
    seconds: float = 600,
    dropoff: str | None = None,
    delivered: date = date(2024, 4, 3),
    vendor: str | None = "1",
    fare: str = "9.50",
    distance: str | None = "1.2",
) -> tuple:
    """Build a raw trip row. Coordinates may be numbers or arbitrary strings."""
    if dropoff is None:
        dropoff = str(
            datetime.fromisoformat(pickup) + timedelta(seconds=round(seconds))
        )
    coords = [None if value is None else str(value) for value in (*start, *end)]
    return (
        next(_ids),
        delivered,
        vendor,
        pickup,
        dropoff,
        "1",
        distance,
        *coords,
        "1",
        fare,
        None,
    )


def message(text: str | None, at: float = 0, topic: str = "driver_car") -> tuple:
    """Build a raw message row that arrives ``at`` seconds after ``BASE_TIME``."""
    return next(_ids), topic, BASE_TIME + timedelta(seconds=at), None, text


def ping(
    driver_id: int, point: tuple, at: float = 0, sent: float | None = None
) -> tuple:
    sent_ms = BASE_TIME_MS + round(1000 * (at if sent is None else sent))
    return message(f"{driver_id},{point[0]},{point[1]},{sent_ms}", at)


def order(point: tuple, at: float = 0, order_id: str | None = None) -> tuple:
    order_id = f"o{next(_ids)}" if order_id is None else order_id
    return message(f"{order_id},{point[0]},{point[1]}", at, "order")


def make_road_ping(ride_id: int | None, point: tuple, at: float = 0) -> tuple:
    return next(_ids), BASE_TIME + timedelta(seconds=at), ride_id, *point


def make_file_event(path: str | None, at: float = 0, kind: str = "CLOSE") -> tuple:
    return next(_ids), BASE_TIME + timedelta(seconds=at), kind, path


def geohash(lon: float, lat: float, length: int = 6) -> str:
    """Encode a geohash by alternately bisecting the longitude and latitude ranges."""
    ranges, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit in range(5 * length):
        bounds = ranges[bit % 2]
        in_upper_half = (lon, lat)[bit % 2] >= sum(bounds) / 2
        bounds[0 if in_upper_half else 1] = sum(bounds) / 2
        code = 2 * code + in_upper_half
    return "".join(
        ALPHABET[code >> shift & 31] for shift in range(5 * length - 5, -1, -5)
    )


def haversine(a: Sequence[float], b: Sequence[float]) -> float:
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )
