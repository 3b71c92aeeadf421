"""Parse ping and order messages into typed, watermarked streams.

Total and malformed message counts are reported as ``pings`` and ``orders`` in the
``observedMetrics`` of every progress report. ``RunningJob.counts`` sums them, along with the
number of late rows dropped by the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    SECONDS_PER_MINUTE,
    is_clock_behind,
    is_clock_within,
)
from ridegrid.operators.live import union_pings_and_orders
from ridegrid.operators.messages import (
    PING_LAYOUT,
    has_record_id,
    drop_malformed,
    parse_orders,
    parse_pings,
)
from ridegrid.operators.rides import extract_ride_pings

# Allowed lateness in seconds. Messages further out of order by arrival time may be dropped.
LATENESS_SETTING = "spark.ridegrid.latenessSeconds"
DEFAULT_LATENESS_SECONDS = 2 * SECONDS_PER_MINUTE


def parse_ping_stream(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed pings. Malformed messages and heartbeats also advance the watermark."""
    return parse_pings(_with_watermark(messages_df, "record_ts"), tally="pings")


def parse_order_stream(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed orders, watermarked as in ``parse_ping_stream``."""
    return parse_orders(_with_watermark(messages_df, "record_ts"), tally="orders")


def parse_point_stream(
    ping_messages: DataFrame, order_messages: DataFrame
) -> DataFrame:
    """Union pings and orders. The slower stream sets the watermark, so its rows are not dropped."""
    return union_pings_and_orders(
        parse_ping_stream(ping_messages), parse_order_stream(order_messages)
    )


def parse_ride_stream(road_pings_df: DataFrame) -> DataFrame:
    """Apply ``extract_ride_pings`` to road pings, watermarked as in ``parse_ping_stream``."""
    return extract_ride_pings(
        _with_watermark(road_pings_df, "record_ts"), tally="rides"
    )


def get_on_time_pings(messages_df: DataFrame, tolerance: int) -> DataFrame:
    """Return pings sent within ``tolerance`` seconds of arrival, watermarked on ``sent_at``.

    All other messages advance the watermark by their arrival time only. Two on-time pings can be
    skewed by twice the tolerance, so this is added to the watermark delay to prevent one device's
    clock from making other devices' pings late.
    """
    device_time = F.when(_is_on_time(tolerance), F.timestamp_millis("ts_ms"))
    pings_df = PING_LAYOUT.read(messages_df).withColumn(
        "sent_at", F.coalesce(device_time, "record_ts")
    )
    watermarked_df = _with_watermark(pings_df, "sent_at", 2 * tolerance)
    return drop_malformed(watermarked_df, tally="pings").filter(_is_on_time(tolerance))


def get_rejected_pings(messages_df: DataFrame, tolerance: int) -> DataFrame:
    """Return pings rejected by ``get_on_time_pings`` with a ``reason``: malformed, late or early."""
    is_late = is_clock_behind(F.col("ts_ms"), F.col("record_ts"), tolerance)
    reason = (
        F.when(~F.col("valid"), "malformed").when(is_late, "late").otherwise("early")
    )
    return (
        PING_LAYOUT.read(messages_df)
        .filter(has_record_id() & ~(F.col("valid") & _is_on_time(tolerance)))
        .withColumn("reason", reason)
        .drop("valid")
    )


def _is_on_time(tolerance: int) -> Column:
    return is_clock_within(F.col("ts_ms"), F.col("record_ts"), tolerance)


def _with_watermark(df: DataFrame, time_col: str, extra_seconds: int = 0) -> DataFrame:
    lateness_seconds = int(
        df.sparkSession.conf.get(LATENESS_SETTING, str(DEFAULT_LATENESS_SECONDS))
    )
    return df.withWatermark(time_col, f"{lateness_seconds + extra_seconds} seconds")
