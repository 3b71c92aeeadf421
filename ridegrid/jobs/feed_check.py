"""Data quality checks for the archived message feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.messages import compute_feed_health, parse_feeds
from ridegrid.sources.files import write_to_new_folder


def check_feeds(
    ping_messages: DataFrame, order_messages: DataFrame, quarantine_path: str
) -> DataFrame:
    """Quarantine malformed raw messages and return the ``compute_feed_health`` metrics.

    The messages are written to a new directory at ``quarantine_path``, partitioned by feed.
    """
    feeds = parse_feeds(ping_messages, order_messages)
    malformed = feeds.filter(~F.col("valid")).select("feed", *ping_messages.columns)
    write_to_new_folder(malformed, quarantine_path, "parquet", "feed")
    return compute_feed_health(feeds)
