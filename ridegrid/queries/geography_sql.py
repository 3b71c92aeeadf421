"""DuckDB SQL for the trip flow and spatial region queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import encode_geohash, grid_index, with_cell
from ridegrid.queries.congestion_sql import GRID_CONGESTION
from ridegrid.queries.trips_sql import TRIP_ENDPOINTS, TRIPS_CLEAN


def _neighbour_join_sql(table: str) -> str:
    """Build a self-join of each cell (``own``) to its 3x3 neighbourhood (``near``), itself included."""
    return f"""
    (SELECT *, unnest(range(9)) AS side FROM {table}) AS own JOIN {table} AS near
      ON near.ix = own.ix + side // 3 - 1 AND near.iy = own.iy + side % 3 - 1"""


ORIGIN_DESTINATION_MATRIX = f"""
SELECT origin, destination, count(*) AS trips, avg(duration) AS avg_duration,
       median(duration) AS median_duration,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share
FROM ({TRIP_ENDPOINTS}) GROUP BY origin, destination"""

CELL_NET_FLOW = f"""
WITH ends AS (
    SELECT unnest([origin, destination]) AS geohash_code, unnest([-1, 1]) AS flow,
           unnest([pickup_time, dropoff_time]) // 3600 % 24 AS hour_of_day
    FROM ({TRIP_ENDPOINTS}))
SELECT geohash_code, hour_of_day::INT AS hour_of_day,
       count(*) FILTER (flow = -1) AS pickups, count(*) FILTER (flow = 1) AS dropoffs,
       dropoffs - pickups AS net_flow,
       (sum(net_flow) OVER (PARTITION BY geohash_code ORDER BY hour_of_day))::BIGINT AS running_net
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT geohash_code FROM ends))
LEFT JOIN ends USING (geohash_code, hour_of_day)
GROUP BY geohash_code, hour_of_day"""

_IN_PROGRESS_TRIPS = f"""
SELECT mark, (mark - pickup_time) / duration AS progress,
       pu_lon + progress * (do_lon - pu_lon) AS lon, pu_lat + progress * (do_lat - pu_lat) AS lat
FROM (SELECT *, unnest(range(pickup_time // 600 * 600, dropoff_time, 600)) AS mark
      FROM ({TRIPS_CLEAN}))
WHERE mark >= pickup_time"""

CELL_OCCUPANCY = f"""
SELECT make_timestamp(mark * 1000000) AS at_time, geohash_code, count(*) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY mark) AS town_share
FROM ({with_cell(_IN_PROGRESS_TRIPS)}) GROUP BY mark, geohash_code"""

CONGESTION_HOT_SPOTS = f"""
WITH cells AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n, avg(avg_block_time) OVER () AS m,
           stddev_pop(avg_block_time) OVER () AS s
    FROM ({GRID_CONGESTION}))
SELECT own.geohash_code, count(*) AS neighbours, avg(near.avg_block_time) AS smoothed_time,
       CASE WHEN own.s > 0 AND neighbours < own.n THEN neighbours * (smoothed_time - own.m)
            / (own.s * sqrt(neighbours * (own.n - neighbours) / (own.n - 1))) END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM {_neighbour_join_sql("cells")}
GROUP BY own.geohash_code, own.n, own.m, own.s"""

CONGESTION_REGIONS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    FROM ({GRID_CONGESTION}) WHERE round(avg_block_time, 6) > 150),
links AS MATERIALIZED (
    SELECT own.geohash_code, near.geohash_code AS beside FROM {_neighbour_join_sql("cells")}),
reached AS (
    SELECT geohash_code, geohash_code AS source FROM cells
    UNION SELECT beside, source FROM reached JOIN links USING (geohash_code) WHERE source < beside)
SELECT geohash_code, region, count(*) OVER same AS region_cells,
       sum(trips * avg_block_time) OVER same / sum(trips) OVER same AS region_time
FROM cells JOIN (SELECT geohash_code, min(source) AS region FROM reached GROUP BY ALL)
USING (geohash_code)
WINDOW same AS (PARTITION BY region)"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE bins AS MATERIALIZED (
    SELECT *, {encode_geohash(length=7)} AS code
    FROM (SELECT {grid_index("pu_lon", 360, 18)} AS ix, {grid_index("pu_lat", 180, 17)} AS iy,
                 count(*) AS pickups
          FROM ({TRIPS_CLEAN}) GROUP BY ALL)),
pointers AS MATERIALIZED (
    SELECT own.code, first(near.code ORDER BY near.pickups DESC, near.code) AS target
    FROM {_neighbour_join_sql("bins")} GROUP BY ALL),
climbs AS (
    SELECT code AS bin_code, pickups, code FROM bins
    UNION SELECT bin_code, pickups, target FROM climbs JOIN pointers USING (code))
SELECT bin_code, pickups, code AS peak_code,
       (sum(pickups) OVER (PARTITION BY code))::BIGINT AS hotspot_pickups
FROM climbs JOIN pointers USING (code) WHERE code = target"""
