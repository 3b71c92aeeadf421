"""DuckDB SQL for the map queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import (
    CELL_HEIGHT,
    INVERSE_OPACITY_EXPR,
    MARKER_EDGES,
    CELL_WIDTH,
)
from ridegrid.queries.congestion_sql import GRID_CONGESTION
from ridegrid.queries.messages_sql import POINTS, live_metrics_sql
from ridegrid.queries.streams_sql import SUBSCRIBED_POINTS
from ridegrid.queries.trips_sql import SAMPLED_TIMES


def _latest_layers_sql(points_query: str) -> str:
    return f"""
    SELECT metric, window_start, geohash_code, value, {INVERSE_OPACITY_EXPR} AS opacity, {MARKER_EDGES}
    FROM ({live_metrics_sql(points_query)})
    QUALIFY window_start = max(window_start) OVER (PARTITION BY metric)"""


THRESHOLD_OPACITY = f"""
SELECT geohash_code, avg_block_time, least(avg_block_time / 150, 1) AS opacity
FROM ({GRID_CONGESTION})"""

INVERSE_OPACITY = f"""
SELECT * EXCLUDE (ix, iy), {INVERSE_OPACITY_EXPR} AS opacity FROM ({live_metrics_sql(POINTS)})"""

CELL_RECTANGLES = f"SELECT geohash_code, {MARKER_EDGES} FROM ({GRID_CONGESTION})"
LATEST_LAYER = _latest_layers_sql(POINTS)
LIVE_MAP_JOB = _latest_layers_sql(SUBSCRIBED_POINTS)

CONGESTION_ZOOM_LAYERS = f"""
SELECT zoom, geohash_code[:zoom] AS tile, count(DISTINCT trip_id) AS trips,
       count(DISTINCT geohash_code) AS cells, sum(block_time) / count(DISTINCT trip_id) AS avg_time,
       (iy // high + 1) * high * {CELL_HEIGHT} - 90 AS north, iy // high * high * {CELL_HEIGHT} - 90 AS south,
       (ix // wide + 1) * wide * {CELL_WIDTH} - 180 AS east, ix // wide * wide * {CELL_WIDTH} - 180 AS west
FROM (SELECT *, unnest([4, 5, 6]) AS zoom, unnest([32, 4, 1]) AS wide, unnest([32, 8, 1]) AS high
      FROM ({SAMPLED_TIMES}))
GROUP BY ALL"""
