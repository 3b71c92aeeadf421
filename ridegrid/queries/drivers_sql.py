"""DuckDB SQL reference implementations of the driver and dispatch queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import metres, ten_minute_bucket
from ridegrid.queries.messages_sql import ORDERS_WITH_CELL, PINGS_WITH_CELL

_TRACK_POINTS = f"""
SELECT driver_id, ts_ms, lon, lat, geohash_code FROM ({PINGS_WITH_CELL})
WHERE (lon <> 0 OR lat <> 0) AND abs(lon) <= 180 AND abs(lat) <= 90
  AND abs(ts_ms::HUGEINT * 1000 - epoch_us(record_ts)) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY driver_id, ts_ms ORDER BY record_ts, record_id) = 1"""

_TRACK_STEPS = f"""
SELECT *, (ts_ms - lag(ts_ms) OVER track) / 1000 AS step_seconds,
       {metres("lag(lon) OVER track", "lag(lat) OVER track", "lon", "lat")} AS step_metres,
       step_metres / step_seconds AS speed, lag(geohash_code) OVER track AS from_code
FROM ({_TRACK_POINTS}) WINDOW track AS (PARTITION BY driver_id ORDER BY ts_ms)"""

DRIVER_TRACKS = f"SELECT * EXCLUDE (from_code) FROM ({_TRACK_STEPS})"

SUSPECT_DRIVERS = f"""
SELECT driver_id, count(speed) AS steps, count(*) FILTER (speed > 50) AS jumps,
       jumps / steps AS jump_share, max(speed) AS max_speed
FROM ({_TRACK_STEPS}) GROUP BY driver_id HAVING jumps >= 3 AND jumps * 20 >= steps"""

DRIVER_CELL_VISITS = f"""
SELECT driver_id, min(ts_ms) AS entered_ms, max(ts_ms) AS left_ms, geohash_code,
       count(*) AS points, (left_ms - entered_ms) / 1000 AS dwell_seconds
FROM (SELECT *, count(*) FILTER (from_code <> geohash_code OR step_seconds > 300)
                OVER (PARTITION BY driver_id ORDER BY ts_ms) AS visit
      FROM ({_TRACK_STEPS}))
GROUP BY driver_id, visit, geohash_code"""

CELL_TRANSITIONS = f"""
SELECT from_code, geohash_code AS to_code, count(*) AS moves, count(DISTINCT driver_id) AS drivers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS probability
FROM ({_TRACK_STEPS}) WHERE from_code <> geohash_code AND step_seconds <= 300 AND speed <= 50
GROUP BY from_code, geohash_code"""

CELL_SPEED = f"""
SELECT {ten_minute_bucket("epoch_ms(ts_ms)")} AS window_start, geohash_code,
       count(DISTINCT driver_id) AS drivers,
       36e-1 * sum(step_metres) / sum(step_seconds) AS speed_kmh,
       coalesce(sum(step_seconds) FILTER (speed < 1), 0) / sum(step_seconds) AS stopped_share
FROM ({_TRACK_STEPS}) WHERE step_seconds <= 300 AND speed <= 50 GROUP BY ALL"""

ORDER_NEAREST_DRIVER = f"""
WITH requested AS MATERIALIZED (
    SELECT DISTINCT record_id, epoch_us(record_ts) AS at_us, lon, lat FROM ({ORDERS_WITH_CELL})),
positions AS (
    SELECT record_id, driver_id, {metres("o.lon", "o.lat", "p.lon", "p.lat")} AS metres
    FROM requested AS o JOIN ({_TRACK_POINTS}) AS p ON ts_ms * 1000 BETWEEN at_us - 60000000 AND at_us
    WHERE abs(o.lon) <= 180 AND abs(o.lat) <= 90
    QUALIFY row_number() OVER (PARTITION BY record_id, driver_id ORDER BY ts_ms DESC) = 1)
SELECT record_id, driver_id, metres
FROM requested LEFT JOIN (FROM positions WHERE round(metres * 1000) <= 500000) USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY round(metres * 1000), driver_id) = 1"""

ORDER_WAIT_FOR_SUPPLY = f"""
SELECT o.record_id, o.geohash_code, arg_min(driver_id, (p.record_ts, driver_id)) AS driver_id,
       min(epoch_us(p.record_ts) - epoch_us(o.record_ts)) / 1000000 AS wait_seconds
FROM ({ORDERS_WITH_CELL}) AS o LEFT JOIN ({PINGS_WITH_CELL}) AS p
  ON o.geohash_code = p.geohash_code
 AND p.record_ts BETWEEN o.record_ts AND o.record_ts + INTERVAL 30 MINUTE
GROUP BY ALL"""
