"""DuckDB SQL for the snapshot queries."""

from __future__ import annotations

from ridegrid.queries.common_sql import (
    CORNER_LAT,
    CORNER_LON,
    CELL_HEIGHT,
    INVERSE_OPACITY_EXPR,
    MARKER_EDGES,
    CELL_WIDTH,
    decimal,
)
from ridegrid.queries.messages_sql import POINTS, live_metrics_sql


def _with_grid_indices(query: str) -> str:
    """Wrap a query to add the grid column ``ix`` and row ``iy`` decoded from ``geohash_code``."""
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    bits_expr = " + ".join(
        f"(strpos('{alphabet}', rpad(geohash_code, 6, '0')[{position}]) - 1) * {32 ** (6 - position)}"
        for position in range(1, 7)
    )

    def deinterleave_bits(bit_offset: int) -> str:
        return " + ".join(
            f"((bits >> {2 * n + bit_offset}) & 1) * {2**n}" for n in range(15)
        )

    return f"""
    SELECT * EXCLUDE (bits), {deinterleave_bits(1)} AS ix, {deinterleave_bits(0)} AS iy
    FROM (SELECT *, CASE WHEN regexp_full_match(geohash_code, '[{alphabet}]+')
                         THEN {bits_expr} END AS bits
          FROM ({query}))"""


_COMPLETED_SNAPSHOTS = """
SELECT DISTINCT array_to_string(part[:-2], '/') AS folder, array_to_string(part[:-4], '/') AS root,
       part[-3] AS metric, try_cast(part[-2][:13] AS BIGINT) AS run_ms,
       epoch_ms(try_cast(part[-2][15:] AS BIGINT) - 600000) AS window_start
FROM (SELECT string_split(file_path, '/') AS part FROM file_events WHERE event_type = 'CLOSE')
WHERE part[-1] = '_SUCCESS' AND regexp_full_match(part[-2], '[0-9]{13}-[0-9]{13}')
  AND metric IN ('congestion', 'ratio') AND root <> ''"""

SNAPSHOT_SINK = f"SELECT * EXCLUDE (ix, iy) FROM ({live_metrics_sql(POINTS)})"

SNAPSHOT_SCAN = f"""
SELECT file_path, line_no, part[1] AS geohash_code, {decimal("part[2]")} AS value
FROM (SELECT *, string_split(regexp_replace(line_text, '[()]', '', 'g'), ',') AS part
      FROM snapshot_lines WHERE NOT regexp_matches(file_path, 'SUCCESS[^/]*$'))
WHERE len(part) = 2 AND geohash_code <> '' AND value IS NOT NULL"""


def _snapshot_rows_sql(snapshots_query: str) -> str:
    return f"""
    SELECT root, metric, run_ms, window_start, lines.*
    FROM ({SNAPSHOT_SCAN}) AS lines
    JOIN ({snapshots_query}) ON folder = regexp_replace(file_path, '/[^/]*$', '')"""


LOCATE_CELLS = f"""
SELECT geohash_code, {CORNER_LON} AS lon, {CORNER_LAT} AS lat,
       lon + {CELL_WIDTH} AS east, lat + {CELL_HEIGHT} AS north
FROM ({_with_grid_indices(f"SELECT DISTINCT geohash_code FROM ({SNAPSHOT_SCAN})")})"""

SNAPSHOT_STREAM = _snapshot_rows_sql(_COMPLETED_SNAPSHOTS)

_LATEST_SNAPSHOTS = f"""
FROM ({_COMPLETED_SNAPSHOTS})
QUALIFY row_number() OVER (PARTITION BY root, metric ORDER BY window_start DESC, run_ms DESC) = 1"""

MAP_REFRESH_JOB = f"""
SELECT * EXCLUDE (run_ms, ix, iy), {INVERSE_OPACITY_EXPR} AS opacity, {MARKER_EDGES}
FROM ({_with_grid_indices(_snapshot_rows_sql(_LATEST_SNAPSHOTS))}) WHERE ix IS NOT NULL"""

_LATEST_RUNS = f"""
FROM ({_COMPLETED_SNAPSHOTS}) QUALIFY run_ms = max(run_ms) OVER (PARTITION BY root, metric, window_start)"""

SNAPSHOT_HISTORY_UPSERT = f"""
SELECT root, metric, window_start, geohash_code, run_ms, value FROM ({_snapshot_rows_sql(_LATEST_RUNS)})
QUALIFY row_number() OVER (
    PARTITION BY root, metric, window_start, geohash_code ORDER BY file_path DESC, line_no DESC) = 1
"""

SNAPSHOT_GAPS = f"""
SELECT root, metric, lag(window_start) OVER site + INTERVAL 10 MINUTE AS gap_start,
       window_start AS gap_end,
       ceil((epoch_ms(gap_end) - epoch_ms(gap_start)) / 600000)::BIGINT AS missing_batches,
       run_ms <> lag(run_ms) OVER site AS restarted
FROM ({_LATEST_RUNS})
WINDOW site AS (PARTITION BY root, metric ORDER BY window_start)
QUALIFY gap_end > gap_start"""

LAYER_CHANGES = f"""
WITH history AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY root, metric ORDER BY window_start) AS turn
    FROM ({SNAPSHOT_HISTORY_UPSERT}))
SELECT root, metric, window_start, geohash_code,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change, old_value, new_value
FROM (FROM (SELECT root, metric, turn, geohash_code, value AS new_value FROM history)
      FULL JOIN (SELECT root, metric, turn + 1 AS turn, geohash_code, value AS old_value
                 FROM history) USING (root, metric, turn, geohash_code))
JOIN (SELECT DISTINCT root, metric, turn, window_start FROM history) USING (root, metric, turn)
WHERE old_value IS DISTINCT FROM new_value"""
