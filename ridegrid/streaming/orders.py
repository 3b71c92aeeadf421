"""Streaming order alerts: orders with no driver nearby, and demand spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from ridegrid.operators.cells import assign_cells, cells_to_geohashes
from ridegrid.operators.live import DEMAND
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.joins import skew_safe_join
from ridegrid.sources.files import join_path
from ridegrid.sources.tables import AppendTable
from ridegrid.streaming.feeds import parse_order_stream, parse_point_stream
from ridegrid.streaming.running import RunningJob, start_foreach_batch

_UNSERVED_SCHEMA = (
    "record_id bigint, order_id string, record_ts timestamp, geohash_code string"
)
_SPIKE_SCHEMA = (
    "window_start timestamp, geohash_code string, demand bigint, baseline double"
)


def start_unserved_orders(
    ping_messages: DataFrame,
    order_messages: DataFrame,
    out: str,
    margin: int = 2 * SECONDS_PER_MINUTE,
) -> RunningJob:
    """Append orders with no ping in their cell within ``margin`` seconds to ``<out>/table``.

    A stream-stream join would pair every order in a busy cell with every ping there, so this job
    aggregates over sliding windows of ``3 * margin`` seconds instead. Each order is assigned to the
    window whose middle third contains it. Only two ping timestamps are kept per window and cell:
    the last before the middle third ends and the first after it starts. If any ping is within the
    margin of the order, one of those two is.
    """
    table = AppendTable(
        ping_messages.sparkSession, join_path(out, "table"), _UNSERVED_SCHEMA
    )
    event_time_us = F.unix_micros("record_ts")
    margin_us = margin * MICROS_PER_SECOND
    after_middle_start = event_time_us >= F.unix_micros("window.start") + margin_us
    before_middle_end = event_time_us < F.unix_micros("window.end") - margin_us
    is_order = F.col("side") == DEMAND
    order = F.when(
        is_order, F.struct("record_id", "order_id", event_time_us.alias("at"))
    )
    closed_windows = (
        assign_cells(parse_point_stream(ping_messages, order_messages))
        .withColumn(
            "window",
            F.window("record_ts", f"{3 * margin} seconds", f"{margin} seconds"),
        )
        .filter(~is_order | (after_middle_start & before_middle_end))
        .groupBy("window", "cell", order.alias("order"))
        .agg(
            F.max(F.when(before_middle_end, event_time_us)).alias("last_seen"),
            F.min(F.when(after_middle_start, event_time_us)).alias("first_seen"),
        )
    )

    def write_unserved_orders(batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.filter(F.col("order").isNotNull()).select(
            "window", "cell", "order.*"
        )
        ping_times = batch_df.filter(F.col("order").isNull()).drop("order")
        order_us = F.col("at")
        is_served = (F.col("last_seen") >= order_us - margin_us) | (
            F.col("first_seen") <= order_us + margin_us
        )
        unserved = (
            skew_safe_join(orders, ping_times, ["window", "cell"], "left")
            .filter(~F.coalesce(is_served, F.lit(False)))
            .withColumn("record_ts", F.timestamp_micros(order_us))
        )
        table.write(cells_to_geohashes(unserved), batch_id)

    return start_foreach_batch(closed_windows, out, write_unserved_orders, table.read)


def start_demand_spikes(
    order_messages: DataFrame,
    out: str,
    lookback: int = 6,
    factor: int = 3,
    min_demand: int = 3,
) -> RunningJob:
    """Append an alert to ``<out>/table`` when a cell's demand exceeds ``factor`` times its baseline.

    The baseline is the mean order count of the previous ``lookback`` windows. A single sliding
    window covers those and the current one. A cell needs a full lookback period of history before
    it can trigger an alert, so each cell's first window is stored in ``<out>/first_seen``.
    """
    spark = order_messages.sparkSession
    alerts = AppendTable(spark, join_path(out, "table"), _SPIKE_SCHEMA)
    first_seen = AppendTable(
        spark, join_path(out, "first_seen"), "cell bigint, since bigint"
    )
    lookback_seconds = lookback * WINDOW_SECONDS
    window = F.window(
        "record_ts",
        f"{lookback_seconds + WINDOW_SECONDS} seconds",
        f"{WINDOW_SECONDS} seconds",
    )
    current_start = F.unix_seconds("window.end") - WINDOW_SECONDS
    is_current = F.unix_seconds("record_ts") >= current_start
    demand = F.col("demand")
    prior_demand = F.col("earlier")
    counts = (
        assign_cells(parse_order_stream(order_messages).withColumn("window", window))
        .groupBy("window", "cell")
        .agg(
            F.count_if(is_current).alias("demand"),
            F.count_if(~is_current).alias("earlier"),
        )
        .filter(demand > 0)
        .select(current_start.alias("start"), "cell", demand, prior_demand)
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Windows close in order, so only previously unseen cells need to be written.
        batch_cells = batch_df.groupBy("cell").agg(F.min("start").alias("since"))
        known_cells = first_seen.read(batch_df.sparkSession)
        first_seen.write(batch_cells.join(known_cells, "cell", "left_anti"), batch_id)
        spikes = (
            batch_df.filter(
                (demand >= min_demand) & (demand * lookback > prior_demand * factor)
            )
            .join(first_seen.read(batch_df.sparkSession), "cell")
            .filter(F.col("start") >= F.col("since") + lookback_seconds)
            .withColumn("window_start", F.timestamp_seconds("start"))
            .withColumn("baseline", prior_demand / lookback)
        )
        alerts.write(cells_to_geohashes(spikes), batch_id)

    return start_foreach_batch(counts, out, write_alerts, alerts.read)
