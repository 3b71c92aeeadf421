"""DuckDB SQL reference implementations of the historical congestion queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import (
    CORNER_LAT,
    CORNER_LON,
    CELL_HEIGHT,
    CELL_WIDTH,
    parse_epoch_seconds,
)
from ridegrid.queries.trips_sql import (
    EXACT_TIMES,
    FILTER_MIN_DURATION,
    CITY_BBOX_FILTER,
    REPORT_YEAR_FILTER,
    SAMPLED_TIMES,
    sampled_times_sql,
)

_CONGESTION_AGGREGATES = "count(*) AS trips, avg(block_time) AS avg_block_time"


def _congestion_by_slot_sql(date_part: str) -> str:
    return f"""
    SELECT {date_part}(picked_up)::INT AS slot, geohash_code, {_CONGESTION_AGGREGATES}
    FROM ({SAMPLED_TIMES}) GROUP BY ALL"""


GRID_CONGESTION = f"SELECT geohash_code, ix, iy, {_CONGESTION_AGGREGATES} FROM ({SAMPLED_TIMES}) GROUP BY ALL"
GRID_EXACT_CONGESTION = f"SELECT geohash_code, ix, iy, {_CONGESTION_AGGREGATES} FROM ({EXACT_TIMES}) GROUP BY ALL"

CELL_CONGESTION = f"SELECT geohash_code, trips, avg_block_time FROM ({GRID_CONGESTION})"

CELL_CONGESTION_EXACT = f"""
SELECT geohash_code, trips, avg_block_time, least(avg_block_time / 150, 1) AS opacity,
       {CORNER_LAT} + {CELL_HEIGHT} AS north, {CORNER_LAT} AS south,
       {CORNER_LON} + {CELL_WIDTH} AS east, {CORNER_LON} AS west
FROM ({GRID_EXACT_CONGESTION})"""

CONGESTION_BY_MONTH = _congestion_by_slot_sql("month")
CONGESTION_BY_MONTH_DAY = _congestion_by_slot_sql("day")
CONGESTION_BY_WEEKDAY = _congestion_by_slot_sql("isodow")
CONGESTION_BY_HOUR = _congestion_by_slot_sql("hour")

CONGESTION_BY_CALENDAR_SLOT = f"""
SELECT 'month' AS unit, * FROM ({CONGESTION_BY_MONTH})
UNION ALL SELECT 'month_day', * FROM ({CONGESTION_BY_MONTH_DAY})
UNION ALL SELECT 'weekday', * FROM ({CONGESTION_BY_WEEKDAY})
UNION ALL SELECT 'hour', * FROM ({CONGESTION_BY_HOUR})"""

DAILY_CONGESTION_UPSERT = f"""
SELECT picked_up::DATE AS pickup_date, geohash_code, count(*) AS trips,
       sum(block_time) AS total_block_time, avg(block_time) AS avg_block_time
FROM ({SAMPLED_TIMES}) GROUP BY ALL"""

CONGESTION_REQUESTS = f"""
WITH requests AS (
    SELECT request_id, try_cast(threshold AS INT) AS seconds,
           {parse_epoch_seconds("(start_date || ' 00:00:00')")} AS opens,
           {parse_epoch_seconds("(end_date || ' 00:00:00')")} AS closes,
           regexp_replace(coalesce(slot, ''), '^0+([0-9])', '\\1') AS slot
    FROM map_requests WHERE regexp_full_match(threshold, '[0-9]+'))
SELECT request_id, geohash_code, {_CONGESTION_AGGREGATES}, least(avg(block_time) / min(seconds), 1) AS opacity
FROM ({sampled_times_sql(f"{FILTER_MIN_DURATION} AND {CITY_BBOX_FILTER}")})
JOIN requests ON pickup_time > opens AND dropoff_time < closes
WHERE seconds > 0 AND slot IN (
    '', month(picked_up) || 'm', day(picked_up) || 'md',
    isodow(picked_up) || 'wd', hour(picked_up) || 'h')
GROUP BY request_id, geohash_code"""

CONGESTION_BY_AREA = f"""
WITH inside AS MATERIALIZED (
    SELECT area_id, trips.*
    FROM ({FILTER_MIN_DURATION} AND {REPORT_YEAR_FILTER}) AS trips
    JOIN service_areas
      ON pu_lon > min_lon AND pu_lon < max_lon AND pu_lat > min_lat AND pu_lat < max_lat
     AND do_lon > min_lon AND do_lon < max_lon AND do_lat > min_lat AND do_lat < max_lat
    WHERE NOT isnan(max_lon) AND NOT isnan(max_lat))
SELECT area_id, geohash_code, {_CONGESTION_AGGREGATES}
FROM ({sampled_times_sql("SELECT DISTINCT * EXCLUDE (area_id) FROM inside")})
JOIN inside USING (trip_id)
GROUP BY ALL"""

CONGESTION_WEEK_PROFILE = f"""
SELECT geohash_code, weekday, pickup_hour, slots.trips, slots.avg_block_time,
       slots.avg_block_time / cells.avg_block_time AS relative_time,
       slots.trips / cells.trips AS traffic_share
FROM (SELECT geohash_code, isodow(picked_up)::INT AS weekday, hour(picked_up)::INT AS pickup_hour,
             {_CONGESTION_AGGREGATES}
      FROM ({SAMPLED_TIMES}) GROUP BY ALL) AS slots
JOIN ({CELL_CONGESTION}) AS cells USING (geohash_code)"""

CONGESTION_RELIABILITY = f"""
SELECT geohash_code, count(*) AS trips, quantile_cont(block_time, 0.5) AS median_time,
       quantile_cont(block_time, 0.95) AS p95_time, p95_time / median_time AS planning_ratio
FROM ({SAMPLED_TIMES}) GROUP BY geohash_code"""

CONGESTION_PERIOD_CHANGE = f"""
SELECT geohash_code,
       count(*) FILTER (earlier) AS trips_before, count(*) FILTER (NOT earlier) AS trips_after,
       avg(block_time) FILTER (earlier) AS avg_before,
       avg(block_time) FILTER (NOT earlier) AS avg_after, avg_after / avg_before AS change_ratio
FROM (SELECT *, picked_up < DATE '2024-07-01' AS earlier FROM ({SAMPLED_TIMES}))
GROUP BY geohash_code"""

CONGESTION_ROLLING_TREND = f"""
WITH daily AS MATERIALIZED ({DAILY_CONGESTION_UPSERT})
SELECT geohash_code, pickup_date, avg_day,
       (sum(trips) FILTER (age < 7))::BIGINT AS trips_7d,
       sum(total_block_time) FILTER (age < 7) / trips_7d AS avg_7d,
       sum(trips)::BIGINT AS trips_28d, sum(total_block_time) / trips_28d AS avg_28d
FROM (SELECT geohash_code, today.pickup_date, today.avg_block_time AS avg_day, past.trips,
             past.total_block_time, today.pickup_date - past.pickup_date AS age
      FROM daily AS today JOIN daily AS past USING (geohash_code))
WHERE age BETWEEN 0 AND 27
GROUP BY geohash_code, pickup_date, avg_day"""

CONGESTION_UNUSUAL_DAYS = f"""
SELECT *, median(avg_block_time) OVER same_weekday AS usual_time,
       avg_block_time / usual_time AS excess
FROM (SELECT geohash_code[:5] AS district, picked_up::DATE AS pickup_date,
             count(*) AS crossings, avg(block_time) AS avg_block_time
      FROM ({SAMPLED_TIMES}) GROUP BY ALL)
WINDOW same_weekday AS (PARTITION BY district, isodow(pickup_date))
QUALIFY count(*) OVER same_weekday >= 5 AND round(excess, 6) > 1.5"""

WORST_CELLS_BY_HOUR = f"""
SELECT slot AS pickup_hour,
       row_number() OVER (
           PARTITION BY slot ORDER BY round(avg_block_time, 6) DESC, geohash_code)::INT AS place,
       geohash_code, trips, avg_block_time
FROM ({CONGESTION_BY_HOUR}) WHERE trips >= 5 QUALIFY place <= 10"""

CONGESTION_BY_DIRECTION = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY geohash_code, half_day) AS direction_share
FROM (
    SELECT geohash_code, CASE WHEN hour(picked_up) < 12 THEN 'am' ELSE 'pm' END AS half_day,
           CASE WHEN abs(do_lat - pu_lat) >= abs(do_lon - pu_lon)
                THEN CASE WHEN do_lat > pu_lat THEN 'north' ELSE 'south' END
                ELSE CASE WHEN do_lon > pu_lon THEN 'east' ELSE 'west' END END AS direction,
           {_CONGESTION_AGGREGATES}
    FROM ({EXACT_TIMES}) WHERE pu_lon <> do_lon OR pu_lat <> do_lat GROUP BY ALL)"""

CONGESTION_DELAY = f"""
SELECT *, delay_hours / nullif(sum(delay_hours) OVER (), 0) AS delay_share
FROM (
    SELECT geohash_code, free_flow_time, count(*) AS day_trips,
           sum(CASE WHEN block_time - free_flow_time >= 1e-6
                    THEN block_time - free_flow_time ELSE 0 END) / 3600 AS delay_hours
    FROM (SELECT *, avg(block_time) FILTER (hour(picked_up) < 6) OVER (PARTITION BY geohash_code)
                    AS free_flow_time
          FROM ({SAMPLED_TIMES}))
    WHERE hour(picked_up) >= 6 AND free_flow_time IS NOT NULL GROUP BY ALL)"""

CELL_TIME_REFIT = f"""
WITH RECURSIVE times AS MATERIALIZED ({SAMPLED_TIMES}),
passes AS (
    SELECT 0 AS pass, geohash_code, avg(block_time) AS refit_time FROM times GROUP BY ALL
    UNION ALL
    SELECT pass + 1, geohash_code, avg(share)
    FROM (SELECT pass, geohash_code,
                 duration * refit_time / sum(refit_time) OVER (PARTITION BY trip_id) AS share
          FROM times JOIN passes USING (geohash_code) WHERE pass < 10)
    GROUP BY ALL)
SELECT geohash_code, trips, avg_block_time AS start_time, refit_time
FROM ({CELL_CONGESTION}) JOIN passes USING (geohash_code) WHERE pass = 10"""
