"""DuckDB SQL for the archived message queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import (
    decimal,
    ten_minute_bucket,
    parse_integer,
    with_cell,
)


def _fields(table: str) -> str:
    return f"""
    SELECT record_id, topic, make_timestamp(epoch_us(record_ts)) AS record_ts,
           string_split(msg_value, ',') AS part
    FROM {table}"""


_PARSED_PINGS = f"""
SELECT record_id, topic, record_ts, {parse_integer("part[1]")} AS driver_id,
       {decimal("part[2]")} AS lon, {decimal("part[3]")} AS lat, {parse_integer("part[4]")} AS ts_ms,
       driver_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND ts_ms IS NOT NULL AS sound
FROM ({_fields("ping_messages")})"""

_PARSED_ORDERS = f"""
SELECT record_id, topic, record_ts, nullif(trim(part[1], ' '), '') AS order_id,
       {decimal("part[2]")} AS lon, {decimal("part[3]")} AS lat,
       lon IS NOT NULL AND lat IS NOT NULL AS sound
FROM ({_fields("order_messages")})"""

PINGS_TYPED = f"SELECT * EXCLUDE (sound) FROM ({_PARSED_PINGS}) WHERE sound"
ORDERS_TYPED = f"SELECT * EXCLUDE (sound, topic) FROM ({_PARSED_ORDERS}) WHERE sound"

PINGS_WITH_CELL = with_cell(
    f"SELECT *, {ten_minute_bucket()} AS window_start FROM ({PINGS_TYPED})"
)
ORDERS_WITH_CELL = with_cell(
    f"SELECT * EXCLUDE (sound), {ten_minute_bucket()} AS window_start FROM ({_PARSED_ORDERS}) WHERE sound"
)
POINTS = f"""
SELECT 0 AS side, * FROM ({PINGS_WITH_CELL})
UNION ALL BY NAME SELECT 1 AS side, * FROM ({ORDERS_WITH_CELL})"""

COUNTS_AND_RATIO = """
    count(*) FILTER (side = 0) AS supply, count(*) FILTER (side = 1) AS demand,
    CASE WHEN demand = 0 THEN supply ELSE supply / demand END AS ratio"""


def ratios_sql(points_query: str) -> str:
    return f"""
    SELECT window_start, geohash_code, ix, iy, {COUNTS_AND_RATIO}
    FROM ({points_query}) GROUP BY window_start, geohash_code, ix, iy"""


def congestion_index_sql(pings_query: str) -> str:
    return f"""
    SELECT window_start, geohash_code, ix, iy, count(*) AS drivers,
           1 / avg(rate) AS congestion_index
    FROM (SELECT window_start, geohash_code, ix, iy, driver_id,
                 count(*) / count(DISTINCT ts_ms // 60000) AS rate
          FROM ({pings_query}) GROUP BY ALL)
    GROUP BY ALL"""


def live_metrics_sql(points_query: str) -> str:
    return f"""
    WITH points AS MATERIALIZED ({points_query})
    SELECT 'ratio' AS metric, window_start, geohash_code, ix, iy, ratio AS value
    FROM ({ratios_sql("FROM points")})
    UNION ALL SELECT 'congestion', window_start, geohash_code, ix, iy, congestion_index
    FROM ({congestion_index_sql("FROM points WHERE side = 0")})"""


SUPPLY_DEMAND_UNION = f"SELECT side, record_id, record_ts, lon, lat FROM ({POINTS})"
ASSIGN_CELLS = f"SELECT side, record_id, lon, lat, geohash_code FROM ({POINTS})"

TUMBLING_WINDOW = f"""
SELECT side, record_id, record_ts, window_start, window_start + INTERVAL 10 MINUTE AS window_end
FROM ({POINTS})"""

CELL_SUPPLY = f"""
SELECT window_start, geohash_code, count(*) AS supply FROM ({PINGS_WITH_CELL}) GROUP BY ALL"""

CELL_DEMAND = f"""
SELECT window_start, geohash_code, count(*) AS demand FROM ({ORDERS_WITH_CELL}) GROUP BY ALL"""

SUPPLY_DEMAND_RATIO = f"SELECT * EXCLUDE (ix, iy) FROM ({ratios_sql(POINTS)})"

DRIVER_MINUTE_PINGS = f"""
SELECT window_start, geohash_code, driver_id, ts_ms // 60000 AS minute, count(*) AS pings
FROM ({PINGS_WITH_CELL}) GROUP BY ALL"""

DRIVER_CELL_DWELL = f"""
SELECT window_start, geohash_code, driver_id, count(*) AS minutes, sum(pings)::BIGINT AS pings,
       max(pings) AS peak_pings, avg(pings) AS rate
FROM ({DRIVER_MINUTE_PINGS}) GROUP BY ALL"""

CELL_CONGESTION_INDEX = (
    f"SELECT * EXCLUDE (ix, iy) FROM ({congestion_index_sql(PINGS_WITH_CELL)})"
)

_VOLUME_COLUMNS = f"""
    topic, {ten_minute_bucket()} AS window_start, count(*) AS messages,
    count(*) - count(DISTINCT record_id) AS replayed, count(*) FILTER (NOT sound) AS malformed"""

FEED_HEALTH = f"""
SELECT 'pings' AS feed, {_VOLUME_COLUMNS},
       count(*) FILTER (sound AND epoch_us(record_ts) - ts_ms::HUGEINT * 1000 > 120000000) AS late,
       count(*) FILTER (sound AND ts_ms::HUGEINT * 1000 - epoch_us(record_ts) > 120000000) AS early
FROM ({_PARSED_PINGS}) GROUP BY ALL
UNION ALL BY NAME SELECT 'orders' AS feed, {_VOLUME_COLUMNS} FROM ({_PARSED_ORDERS}) GROUP BY ALL"""

IN_AREA = """
    lon > min_lon AND lon < max_lon AND lat > min_lat AND lat < max_lat
    AND NOT isnan(max_lon) AND NOT isnan(max_lat)"""

AREA_SUPPLY_DEMAND = f"""
SELECT area_id, window_start, supply, drivers, demand, ratio
FROM (SELECT area_id, window_start, count(DISTINCT driver_id) AS drivers, {COUNTS_AND_RATIO}
      FROM ({POINTS}) JOIN service_areas ON {IN_AREA} GROUP BY area_id, window_start)"""

NEIGHBOURHOOD_RATIO = f"""
WITH ratios AS MATERIALIZED ({ratios_sql(POINTS)})
SELECT window_start, own.geohash_code, own.ratio,
       sum(near.supply)::BIGINT AS near_supply, sum(near.demand)::BIGINT AS near_demand,
       CASE WHEN near_demand = 0 THEN near_supply ELSE near_supply / near_demand END AS near_ratio
FROM ratios AS own JOIN ratios AS near USING (window_start)
WHERE abs(own.iy - near.iy) <= 1 AND abs(own.ix - near.ix) IN (0, 1, 32767)
GROUP BY window_start, own.geohash_code, own.ratio"""

DISTINCT_SUPPLY_RATIO = f"""
WITH counted AS (
    SELECT 0 AS side, window_start, geohash_code, ix, iy FROM ({PINGS_WITH_CELL})
    QUALIFY row_number() OVER (
        PARTITION BY window_start, driver_id ORDER BY ts_ms DESC, record_id DESC) = 1
    UNION ALL
    SELECT 1, window_start, geohash_code, ix, iy FROM ({ORDERS_WITH_CELL})
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(order_id, ',' || record_id) ORDER BY record_ts, record_id) = 1)
SELECT window_start, geohash_code, supply AS drivers, demand AS ride_orders, ratio
FROM ({ratios_sql("FROM counted")})"""

SHORTAGE_EPISODES = f"""
WITH short AS (
    SELECT *, lag(window_start) OVER (PARTITION BY geohash_code ORDER BY window_start)
              IS DISTINCT FROM window_start - INTERVAL 10 MINUTE AS begins
    FROM ({SUPPLY_DEMAND_RATIO}) WHERE demand > supply)
SELECT geohash_code, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 10 MINUTE AS episode_end, count(*) AS windows,
       sum(supply)::BIGINT AS supply, sum(demand)::BIGINT AS demand, min(ratio) AS worst_ratio
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY geohash_code ORDER BY window_start) AS episode
      FROM short)
GROUP BY geohash_code, episode HAVING count(*) >= 2"""
