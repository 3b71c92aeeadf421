"""Streaming jobs that track individual drivers.

Many devices can share one driver ID, so the key can be heavily skewed. No job sends all of a
driver's raw pings to a single task: pings are either pre-aggregated before the shuffle or sorted
in small chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    is_clock_ahead,
)
from ridegrid.operators.areas import AreaIndex, detect_area_crossings
from ridegrid.operators.cells import assign_cells, cells_to_geohashes
from ridegrid.operators.messages import CLOCK_TOLERANCE_SECONDS, parse_pings
from ridegrid.operators.tracks import MAX_CLOCK_ERROR_SECONDS
from ridegrid.plans.lineage import checkpoint
from ridegrid.plans.ordered import with_previous_chunked
from ridegrid.session import overriding
from ridegrid.sources.files import join_path
from ridegrid.sources.tables import AppendTable, UpsertTable
from ridegrid.streaming.feeds import (
    parse_ping_stream,
    get_rejected_pings,
    get_on_time_pings,
)
from ridegrid.streaming.running import (
    RunningJob,
    append_to_table,
    start_foreach_batch,
    get_period_start,
)

_PING_SCHEMA = "driver_id bigint, record_ts timestamp, record_id bigint, ts_ms bigint, lon double, lat double"
_PING_COLUMNS = ("driver_id", "record_ts", "record_id", "ts_ms", "lon", "lat")
_ARRIVAL_ORDER = ("record_ts", "record_id")
_CROSSING_SCHEMA = "record_id bigint, area_id bigint, driver_id bigint, record_ts timestamp, crossing string"
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_ping_archive(
    ping_messages: DataFrame, out: str, tolerance: int = MAX_CLOCK_ERROR_SECONDS
) -> RunningJob:
    """Deduplicate pings and archive each one as soon as no more duplicates can be accepted.

    Malformed messages and pings with more than ``tolerance`` seconds of clock skew are written to
    ``<out>/quarantine``.
    """
    on_time_df = get_on_time_pings(ping_messages, tolerance)
    deduplicated_df = _deduplicate_on_watermark(
        on_time_df, "sent_at", "driver_id", "lon", "lat"
    )
    pings_df = _with_geohash(
        deduplicated_df.withColumn("ts_ms", F.unix_millis("sent_at"))
    )
    rejected_df = get_rejected_pings(ping_messages, tolerance)
    return append_to_table(
        pings_df, out, get_period_start(F.timestamp_millis("ts_ms"))
    ).with_side_output(
        append_to_table(
            rejected_df, join_path(out, "quarantine"), get_period_start("record_ts")
        )
    )


def start_driver_positions(
    ping_messages: DataFrame, out: str, tolerance: int = CLOCK_TOLERANCE_SECONDS
) -> RunningJob:
    """Upsert each driver's last known position into ``<out>/table``.

    A batch writes only the drivers it contains. The ping with the latest device time is kept, so a
    late ping never overwrites a newer one and replaying a batch is idempotent. Pings more than
    ``tolerance`` seconds ahead of their arrival are dropped, as they would block later updates.
    """
    table = _open_latest_pings_table(
        ping_messages.sparkSession, join_path(out, "table"), "ts_ms"
    )
    pings_df = parse_pings(ping_messages, tally="pings").select(*_PING_COLUMNS)
    valid_df = pings_df.filter(
        ~is_clock_ahead(F.col("ts_ms"), F.col("record_ts"), tolerance)
    )
    return start_foreach_batch(
        valid_df, out, table.write, lambda: _with_geohash(table.read())
    )


def start_driver_sessions(
    ping_messages: DataFrame, out: str, gap_seconds: int = 5 * SECONDS_PER_MINUTE
) -> RunningJob:
    """Append each online session once the driver has been inactive for more than ``gap_seconds``.

    Session state holds only counters and a set of cells (bounded by the grid size), not raw pings.
    """
    online_seconds = (
        F.unix_micros(F.max("record_ts")) - F.unix_micros(F.min("record_ts"))
    ) / MICROS_PER_SECOND
    sessions_df = (
        assign_cells(parse_ping_stream(ping_messages))
        .groupBy("driver_id", F.session_window("record_ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            online_seconds.alias("online_seconds"),
            F.count("*").alias("pings"),
            F.size(F.collect_set("cell")).cast("bigint").alias("cells"),
        )
        .drop("session_window")
    )
    with overriding(sessions_df.sparkSession, {_MERGE_BEFORE_SHUFFLE: "true"}):
        return append_to_table(sessions_df, out, get_period_start("last_ts"))


def start_area_crossings(
    ping_messages: DataFrame, areas: DataFrame, out: str
) -> RunningJob:
    """Append an event to ``<out>/table`` whenever a driver enters or leaves a service area.

    Pings are buffered until the watermark passes them, so batches are in event-time order. The only
    state needed between batches is each driver's latest ping, stored in ``<out>/whereabouts``.
    """
    spark = ping_messages.sparkSession
    crossings_table = AppendTable(spark, join_path(out, "table"), _CROSSING_SCHEMA)
    latest_pings_table = _open_latest_pings_table(
        spark, join_path(out, "whereabouts"), "record_ts"
    )
    area_index = AreaIndex(areas)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A plan that references the batch twice misses the cache and reruns the stateful operator.
        previous_df = checkpoint(latest_pings_table.read_keys_of(batch_df)).withColumn(
            "is_new", F.lit(False)
        )
        pings_df = (
            batch_df.withColumn("is_new", F.lit(True))
            .unionByName(previous_df)
            .drop("ts_ms")
        )
        lagged_df = with_previous_chunked(
            pings_df, ["driver_id"], _ARRIVAL_ORDER, ["lon", "lat"]
        )
        # Write crossings first, so a batch replayed after a crash still sees the previous state.
        crossings_table.write(
            detect_area_crossings(lagged_df.filter("is_new"), area_index), batch_id
        )
        latest_pings_table.write(batch_df, batch_id)

    finalized_df = _deduplicate_on_watermark(
        parse_ping_stream(ping_messages), *_PING_COLUMNS
    )
    return start_foreach_batch(finalized_df, out, process_batch, crossings_table.read)


def _deduplicate_on_watermark(pings_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns``, emitting each row once the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation collapses duplicates map-side, before the shuffle.
    """
    return pings_df.groupBy(*columns).count().drop("count")


def _open_latest_pings_table(
    spark: SparkSession, path: str, time_col: str
) -> UpsertTable:
    return UpsertTable(spark, path, _PING_SCHEMA, "driver_id", [time_col, "record_id"])


def _with_geohash(pings_df: DataFrame) -> DataFrame:
    return cells_to_geohashes(
        assign_cells(pings_df.select("driver_id", "ts_ms", "lon", "lat"))
    )
