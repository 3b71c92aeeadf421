"""Parse raw broker messages into typed pings and orders. Supports batch and streaming input.

A row without a ``record_id`` is a heartbeat: it carries only a timestamp and lets a stream close
its windows while a feed is idle. Heartbeats are excluded from the message and malformed counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    SECONDS_PER_MINUTE,
    is_clock_ahead,
    is_clock_behind,
    window_start,
)
from ridegrid.functions.text import to_decimal, to_whole_number
from ridegrid.plans.lineage import with_columns_no_pushdown

CLOCK_TOLERANCE_SECONDS = 2 * SECONDS_PER_MINUTE


def has_record_id() -> Column:
    return F.col("record_id").isNotNull()


def _to_order_id(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


@dataclass(frozen=True)
class MessageLayout:
    """Schema of a message's leading comma-separated fields, with a parser for each field."""

    readers: dict[str, Callable[[Column], Column]]
    optional: tuple[str, ...] = ()

    def read(self, messages: DataFrame) -> DataFrame:
        """Add the parsed fields and a ``valid`` flag, true if no required field is null."""
        parts = F.split("msg_value", ",", len(self.readers) + 1)
        fields = {
            name: parser(F.get("_parts", position))
            for position, (name, parser) in enumerate(self.readers.items())
        }
        not_null_checks = [
            F.col(name).isNotNull() for name in fields if name not in self.optional
        ]
        parsed = with_columns_no_pushdown(messages.withColumn("_parts", parts), fields)
        return parsed.withColumn("valid", reduce(and_, not_null_checks)).drop("_parts")


PING_LAYOUT = MessageLayout(
    {
        "driver_id": to_whole_number,
        "lon": to_decimal,
        "lat": to_decimal,
        "ts_ms": to_whole_number,
    }
)
ORDER_LAYOUT = MessageLayout(
    {"order_id": _to_order_id, "lon": to_decimal, "lat": to_decimal}, ("order_id",)
)


def drop_malformed(
    parsed: DataFrame, tally: Observation | str | None = None
) -> DataFrame:
    """Drop malformed messages, recording ``messages`` and ``malformed`` counts in ``tally`` if set.

    For batch input, pass an ``Observation``. For streaming input, pass a name under which the
    counts appear in the ``observedMetrics`` of each progress report.
    """
    if tally is not None:
        parsed = parsed.observe(
            tally,
            F.count_if(has_record_id()).alias("messages"),
            F.count_if(has_record_id() & ~F.col("valid")).alias("malformed"),
        )
    return parsed.filter("valid").drop("valid")


def parse_pings(
    messages: DataFrame, tally: Observation | str | None = None
) -> DataFrame:
    """Parse well-formed ``driver_id,lon,lat,ts_ms`` messages, keeping duplicates and outliers."""
    pings = drop_malformed(PING_LAYOUT.read(messages), tally)
    return pings.select("record_id", "topic", "record_ts", *PING_LAYOUT.readers)


def parse_orders(
    messages: DataFrame, tally: Observation | str | None = None
) -> DataFrame:
    """Parse well-formed ``order_id,lon,lat`` messages. ``order_id`` may be null."""
    return drop_malformed(ORDER_LAYOUT.read(messages), tally).select(
        "record_id", "record_ts", *ORDER_LAYOUT.readers
    )


def parse_feeds(ping_messages: DataFrame, order_messages: DataFrame) -> DataFrame:
    """Parse and union both feeds, keeping malformed messages and tagging each row's ``feed``."""
    pings = PING_LAYOUT.read(ping_messages).withColumn("feed", F.lit("pings"))
    orders = ORDER_LAYOUT.read(order_messages).withColumn("feed", F.lit("orders"))
    return pings.unionByName(orders, allowMissingColumns=True)


def compute_feed_health(
    feeds: DataFrame, tolerance: int = CLOCK_TOLERANCE_SECONDS
) -> DataFrame:
    """Count total, replayed, malformed and clock-skewed messages per feed, topic and window.

    Takes the output of ``parse_feeds``. Orders have no device timestamp, so their ``late`` and
    ``early`` counts are null.
    """
    device_ts = F.col("ts_ms")
    arrival_ts = F.col("record_ts")
    is_valid = F.col("valid")
    has_device_ts = F.col("feed") == "pings"
    return feeds.groupBy(
        "feed", "topic", window_start(arrival_ts).alias("window_start")
    ).agg(
        F.count("*").alias("messages"),
        (F.count("*") - F.count_distinct("record_id")).alias("replayed"),
        F.count_if(~is_valid).alias("malformed"),
        F.when(
            has_device_ts,
            F.count_if(is_valid & is_clock_behind(device_ts, arrival_ts, tolerance)),
        ).alias("late"),
        F.when(
            has_device_ts,
            F.count_if(is_valid & is_clock_ahead(device_ts, arrival_ts, tolerance)),
        ).alias("early"),
    )
