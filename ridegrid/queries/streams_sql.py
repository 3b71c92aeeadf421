"""DuckDB SQL equivalents of the final output of each streaming job."""

from __future__ import annotations

from ridegrid.queries.common_sql import ten_minute_bucket
from ridegrid.queries.congestion_sql import CONGESTION_BY_HOUR
from ridegrid.queries.messages_sql import (
    CELL_CONGESTION_INDEX,
    CELL_DEMAND,
    DRIVER_CELL_DWELL,
    IN_AREA,
    ORDERS_WITH_CELL,
    PINGS_WITH_CELL,
    POINTS,
    SUPPLY_DEMAND_RATIO,
    congestion_index_sql,
    live_metrics_sql,
    ratios_sql,
)

_DRIVER_TOPIC_FILTER = "topic IN ('driver_car', 'driver_taxi', 'driver_van')"
_SELECT_RAW_MESSAGES = (
    "SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts)"
)
_CLOCK_SKEW_US = "(ts_ms::HUGEINT * 1000 - epoch_us(record_ts))"

SUBSCRIBED_POINTS = f"""
FROM ({POINTS}) WHERE CASE side WHEN 0 THEN {_DRIVER_TOPIC_FILTER} ELSE topic = 'order' END"""

PING_STREAM = f"{_SELECT_RAW_MESSAGES} FROM ping_messages WHERE {_DRIVER_TOPIC_FILTER}"
ORDER_STREAM = f"{_SELECT_RAW_MESSAGES} FROM order_messages WHERE topic = 'order'"
LIVE_METRICS_JOB = (
    f"SELECT * EXCLUDE (ix, iy) FROM ({live_metrics_sql(SUBSCRIBED_POINTS)})"
)
STREAM_RATIO = SUPPLY_DEMAND_RATIO
STREAM_CONGESTION = CELL_CONGESTION_INDEX

_SLIDING_WINDOW_POINTS = f"""
SELECT * REPLACE (time_bucket(INTERVAL 2 MINUTE, record_ts) - to_minutes(back) AS window_start)
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM ({POINTS}))"""

STREAM_SLIDING_RATIO = (
    f"SELECT * EXCLUDE (ix, iy) FROM ({ratios_sql(_SLIDING_WINDOW_POINTS)})"
)

_ON_TIME_PINGS = f"""
SELECT * REPLACE ({ten_minute_bucket("epoch_ms(ts_ms)")} AS window_start)
FROM ({PINGS_WITH_CELL}) WHERE abs({_CLOCK_SKEW_US}) <= 120000000"""

STREAM_EVENT_TIME_CONGESTION = (
    f"SELECT * EXCLUDE (ix, iy) FROM ({congestion_index_sql(_ON_TIME_PINGS)})"
)

STREAM_LIVE_VS_HISTORY = f"""
SELECT live.*, avg_block_time AS usual_seconds, live_seconds / avg_block_time AS slowdown
FROM (SELECT window_start, geohash_code, count(*) AS drivers, 60 * avg(minutes) AS live_seconds
      FROM ({DRIVER_CELL_DWELL}) GROUP BY ALL) AS live
LEFT JOIN ({CONGESTION_BY_HOUR}) AS usual
  ON live.geohash_code = usual.geohash_code AND slot = hour(window_start)"""

STREAM_PING_DEDUP = f"""
SELECT DISTINCT driver_id, ts_ms, lon, lat, geohash_code
FROM ({PINGS_WITH_CELL}) WHERE abs({_CLOCK_SKEW_US}) <= 3600000000"""

STREAM_DRIVER_POSITIONS = f"""
SELECT driver_id, ts_ms, lon, lat, geohash_code
FROM ({PINGS_WITH_CELL}) WHERE {_CLOCK_SKEW_US} <= 120000000
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY ts_ms DESC, record_id DESC) = 1"""

STREAM_DRIVER_SESSIONS = f"""
WITH gaps AS (
    SELECT *, record_ts - lag(record_ts) OVER (PARTITION BY driver_id ORDER BY record_ts) AS gap
    FROM ({PINGS_WITH_CELL}))
SELECT driver_id, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1000000 AS online_seconds,
       count(*) AS pings, count(DISTINCT geohash_code) AS cells
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE)
                OVER (PARTITION BY driver_id ORDER BY record_ts) AS spell
      FROM gaps)
GROUP BY driver_id, spell"""

STREAM_AREA_CROSSINGS = f"""
WITH pings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY record_ts, record_id) AS turn
    FROM (SELECT DISTINCT record_id, driver_id, record_ts, lon, lat FROM ({PINGS_WITH_CELL}))),
inside AS (SELECT driver_id, turn, area_id FROM pings JOIN service_areas ON {IN_AREA}),
was_inside AS (SELECT driver_id, turn + 1 AS turn, area_id FROM inside)
SELECT record_id, area_id, driver_id, record_ts, crossing
FROM (SELECT *, 'enter' AS crossing FROM (FROM inside EXCEPT FROM was_inside)
      UNION ALL SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside))
JOIN pings USING (driver_id, turn)"""

STREAM_UNSERVED_ORDERS = f"""
SELECT DISTINCT record_id, order_id, record_ts, geohash_code
FROM ({ORDERS_WITH_CELL}) AS o ANTI JOIN ({PINGS_WITH_CELL}) AS p
  ON o.geohash_code = p.geohash_code
 AND p.record_ts BETWEEN o.record_ts - INTERVAL 2 MINUTE AND o.record_ts + INTERVAL 2 MINUTE"""

STREAM_DEMAND_SPIKES = f"""
SELECT window_start, geohash_code, demand, earlier / 6 AS baseline
FROM (SELECT *, min(window_start) OVER cell AS first_window,
             coalesce(sum(demand) OVER (
                 cell RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING
             ), 0) AS earlier
      FROM ({CELL_DEMAND}) WINDOW cell AS (PARTITION BY geohash_code ORDER BY window_start))
WHERE demand >= 3 AND demand * 2 > earlier AND window_start >= first_window + INTERVAL 60 MINUTE"""
