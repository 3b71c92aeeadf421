"""DuckDB SQL equivalents of the trip queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import (
    CELL_HEIGHT,
    CELL_WIDTH,
    decimal,
    parse_epoch_seconds,
    encode_geohash,
    grid_index,
    with_cell,
)

REPORT_YEAR_FILTER = (
    "pickup_time > epoch(DATE '2024-01-01') AND dropoff_time < epoch(DATE '2025-01-01')"
)
CITY_BBOX_FILTER = """
    pu_lon > -74.262611e0 AND pu_lon < -73.694086e0 AND pu_lat > 40.492765e0
    AND pu_lat < 40.920628e0 AND do_lon > -74.262611e0 AND do_lon < -73.694086e0
    AND do_lat > 40.492765e0 AND do_lat < 40.920628e0"""

TRIPS_SQL_VIEW = f"""
SELECT payment_type, count(*) AS trips, count(miles) AS measured_trips, sum(miles) AS total_miles
FROM (SELECT payment_type, {decimal("trip_distance")} AS miles FROM taxi_trips)
GROUP BY payment_type"""

TRIPS_TYPED = f"""
SELECT trip_id,
       {parse_epoch_seconds("tpep_pickup_datetime")} AS pickup_time,
       {parse_epoch_seconds("tpep_dropoff_datetime")} AS dropoff_time,
       dropoff_time - pickup_time AS duration,
       {decimal("pickup_longitude")} AS pu_lon, {decimal("pickup_latitude")} AS pu_lat,
       {decimal("dropoff_longitude")} AS do_lon, {decimal("dropoff_latitude")} AS do_lat,
       payment_type, trip_distance
FROM taxi_trips"""

_TRIPS_WITH_DURATION = f"""
WITH typed AS MATERIALIZED ({TRIPS_TYPED})
SELECT * EXCLUDE (payment_type, trip_distance) FROM typed"""

TRIP_DURATION = (
    f"SELECT trip_id, pickup_time, dropoff_time, duration FROM ({TRIPS_TYPED})"
)
FILTER_MIN_DURATION = f"{_TRIPS_WITH_DURATION} WHERE duration >= 5"
FILTER_DATE_RANGE = f"{_TRIPS_WITH_DURATION} WHERE {REPORT_YEAR_FILTER}"
FILTER_BBOX = f"{_TRIPS_WITH_DURATION} WHERE {CITY_BBOX_FILTER}"
TRIPS_CLEAN = f"{_TRIPS_WITH_DURATION} WHERE duration >= 5 AND {REPORT_YEAR_FILTER} AND {CITY_BBOX_FILTER}"

TRIP_ENDPOINTS = f"""
SELECT *, {encode_geohash("x1", "y1")} AS origin, {encode_geohash("x2", "y2")} AS destination
FROM (SELECT *, {grid_index("pu_lon", 360)} AS x1, {grid_index("pu_lat", 180)} AS y1,
                {grid_index("do_lon", 360)} AS x2, {grid_index("do_lat", 180)} AS y2
      FROM ({TRIPS_CLEAN}))"""


def sampled_times_sql(trips_sql: str) -> str:
    """Build SQL for one row per trip and sampled cell, with ``block_time`` and ``picked_up``."""
    samples_sql = f"""
    SELECT trip_id, pickup_time, dropoff_time, duration, x0, pu_lat, sx, sy,
           unnest(range(greatest(k, -1)::BIGINT + 1)) AS i
    FROM (
        SELECT *,
            5e-3 * sign(do_lat - pu_lat) AS sy,
            CASE WHEN pu_lat = do_lat THEN least(pu_lon, do_lon) ELSE pu_lon END AS x0,
            CASE WHEN pu_lat = do_lat THEN 5e-3
                 ELSE sy * (do_lon - pu_lon) / (do_lat - pu_lat) END AS sx,
            floor((do_lat + sy - pu_lat) / sy) AS ky,
            CASE WHEN pu_lat = do_lat AND pu_lon = do_lon THEN -1
                 WHEN pu_lat = do_lat THEN floor((greatest(pu_lon, do_lon) + 5e-3 - x0) / 5e-3)
                 WHEN pu_lon = do_lon THEN ky
                 ELSE least(ky, floor((do_lon + sy - pu_lon) / sx)) END AS k
        FROM ({trips_sql}))"""
    return f"""
    SELECT *, make_timestamp(pickup_time * 1000000) AS picked_up,
           duration / count(*) OVER (PARTITION BY trip_id) AS block_time
    FROM (SELECT DISTINCT trip_id, pickup_time, dropoff_time, duration, ix, iy, geohash_code
          FROM ({with_cell(samples_sql, "x0 + i * sx", "pu_lat + i * sy")}))"""


SAMPLED_TIMES = sampled_times_sql(TRIPS_CLEAN)
TRIP_CELLS = f"SELECT trip_id, geohash_code FROM ({SAMPLED_TIMES})"
TRIP_CELL_TIMES = (
    f"SELECT trip_id, geohash_code, pickup_time, block_time FROM ({SAMPLED_TIMES})"
)

# Test every cell in the trip's bounding box. The line intersects a cell if its segments within the
# cell's column and row overlap, or if it passes through the cell's inclusive (southwest) corner.
EXACT_TIMES = f"""
SELECT *, {encode_geohash()} AS geohash_code, make_timestamp(pickup_time * 1000000) AS picked_up,
       duration / count(*) OVER (PARTITION BY trip_id) AS block_time
FROM (
    SELECT *,
        (ix * {CELL_WIDTH} - 180 - pu_lon) / (do_lon - pu_lon) AS at_west,
        ((ix + 1) * {CELL_WIDTH} - 180 - pu_lon) / (do_lon - pu_lon) AS at_east,
        (iy * {CELL_HEIGHT} - 90 - pu_lat) / (do_lat - pu_lat) AS at_south,
        ((iy + 1) * {CELL_HEIGHT} - 90 - pu_lat) / (do_lat - pu_lat) AS at_north
    FROM (SELECT *, unnest(range(least(y1, y2), greatest(y1, y2) + 1)) AS iy
          FROM (SELECT *, unnest(range(least(x1, x2), greatest(x1, x2) + 1)) AS ix
                FROM ({TRIP_ENDPOINTS}))))
WHERE x1 = x2 OR y1 = y2 OR (ix = x1 AND iy = y1) OR (ix = x2 AND iy = y2)
   OR (at_west = at_south AND at_west BETWEEN 0 AND 1)
   OR greatest(least(at_west, at_east), least(at_south, at_north), 0)
      < least(greatest(at_west, at_east), greatest(at_south, at_north), 1)"""

TRIP_CELLS_EXACT = f"SELECT trip_id, geohash_code FROM ({EXACT_TIMES})"

TRIPS_REJECT_REPORT = f"""
SELECT delivered_on, verdict, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY delivered_on) AS share
FROM (
    SELECT delivered_on,
        CASE WHEN duration IS NULL THEN 'bad_time'
             WHEN pu_lon IS NULL OR pu_lat IS NULL OR do_lon IS NULL OR do_lat IS NULL
                 THEN 'bad_position'
             WHEN duration < 5 THEN 'too_short'
             WHEN NOT ({REPORT_YEAR_FILTER}) THEN 'outside_dates'
             WHEN NOT ({CITY_BBOX_FILTER}) THEN 'outside_box'
             WHEN trip_id NOT IN (SELECT trip_id FROM ({TRIP_CELLS})) THEN 'no_cells'
             ELSE 'used' END AS verdict
    FROM ({TRIPS_TYPED}) JOIN taxi_trips USING (trip_id))
GROUP BY delivered_on, verdict"""

TRIPS_MERGE_DELIVERIES = """
SELECT trip_id, delivered_on, fare_amount,
       min(delivered_on) OVER same_trip AS first_delivered_on, count(*) OVER same_trip AS copies
FROM taxi_trips
WINDOW same_trip AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                 pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
QUALIFY row_number() OVER (same_trip ORDER BY delivered_on DESC, trip_id DESC) = 1"""

COVER_ACCURACY_AUDIT = f"""
SELECT sign(do_lon - pu_lon)::INT AS lon_sign, sign(do_lat - pu_lat)::INT AS lat_sign,
       count(*) AS trips,
       count(*) FILTER (shared + extra = 0) AS lost_trips,
       count(*) FILTER (missed + extra = 0) AS matching_trips,
       sum(shared)::BIGINT AS shared_cells, sum(missed)::BIGINT AS missed_cells,
       sum(extra)::BIGINT AS extra_cells
FROM ({TRIPS_CLEAN}) JOIN (
    SELECT trip_id, count(*) FILTER (sampled AND crossed) AS shared,
           count(*) FILTER (sampled IS NULL) AS missed, count(*) FILTER (crossed IS NULL) AS extra
    FROM (SELECT *, true AS sampled FROM ({TRIP_CELLS}))
    FULL JOIN (SELECT *, true AS crossed FROM ({TRIP_CELLS_EXACT})) USING (trip_id, geohash_code)
    GROUP BY trip_id) USING (trip_id)
GROUP BY ALL"""

TRIP_DURATION_OUTLIERS = f"""
SELECT trip_id, origin, destination, duration, q3 + 3 * (q3 - q1) AS upper_limit
FROM (
    SELECT *, count(*) OVER peers AS size,
           quantile_cont(duration, 0.25) OVER peers AS q1,
           quantile_cont(duration, 0.75) OVER peers AS q3
    FROM (SELECT trip_id, duration, origin[:5] AS origin, destination[:5] AS destination
          FROM ({TRIP_ENDPOINTS}))
    WINDOW peers AS (PARTITION BY origin, destination))
WHERE size >= 10 AND duration > upper_limit"""
