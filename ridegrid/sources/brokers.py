"""Streaming message sources backed by a Kafka cluster or a file-based inbox directory.

Both produce streams with the columns of ``warehouse.MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.operators.messages import has_record_id
from ridegrid.parameters import DRIVER_TOPICS, ORDER_TOPIC, parse_topics
from ridegrid.sources.files import join_path, literal_path
from ridegrid.sources.warehouse import MESSAGE_SCHEMA

PINGS, ORDERS = "pings", "orders"

_MAX_TOPICS = 256
_MAX_PARTITIONS = 65_536


class MessageSource(Protocol):
    def messages(self, feed: str, topics: Sequence[str]) -> DataFrame:
        """Return the ``pings`` or ``orders`` feed as a stream, filtered to the given topics."""


def read_ping_stream(source: MessageSource, topics: str = DRIVER_TOPICS) -> DataFrame:
    """Subscribe to a comma-separated list of driver topics."""
    return source.messages(PINGS, parse_topics(topics))


def read_order_stream(source: MessageSource, topic: str = ORDER_TOPIC) -> DataFrame:
    """Subscribe to the ride order topic."""
    return source.messages(ORDERS, [topic])


@dataclass(frozen=True)
class KafkaSource:
    """Kafka message source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    A new job starts at the latest offsets; a restarted job resumes from its checkpoint.
    """

    spark: SparkSession
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics),
            "startingOffsets": "latest",
            **self.options,
        }

    def messages(self, feed: str, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics)
        )
        return kafka_records_to_messages(reader.load(), topics)


def kafka_records_to_messages(
    records_df: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Convert Kafka records to messages. ``record_id`` is unique and increases per partition."""
    topic_index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    offset_topic_key = F.col("offset") * _MAX_TOPICS + topic_index
    record_id = offset_topic_key * _MAX_PARTITIONS + F.col("partition")
    return records_df.select(
        record_id.alias("record_id"),
        "topic",
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class InboxSource:
    """File source for batches moved into a directory as ``<batch>/feed=<name>/*.parquet``."""

    spark: SparkSession
    path: str

    def stream(self, feed: str, schema: StructType | str = MESSAGE_SCHEMA) -> DataFrame:
        """Stream all rows of a feed as its files arrive."""
        pattern = join_path(literal_path(self.path), "*", f"feed={feed}")
        return self.spark.readStream.schema(schema).parquet(pattern)

    def messages(self, feed: str, topics: Sequence[str]) -> DataFrame:
        return self.stream(feed).filter(F.col("topic").isin(*topics) | ~has_record_id())


@dataclass(frozen=True)
class HeartbeatSource:
    """Source wrapper that adds a heartbeat every second, so windows also close on an idle feed.

    Use only if messages are timestamped on arrival at the broker and each micro-batch consumes the
    whole backlog. Otherwise heartbeats could advance the watermark past unread messages, which
    would then be treated as late data.
    """

    source: MessageSource

    def messages(self, feed: str, topics: Sequence[str]) -> DataFrame:
        messages_df = self.source.messages(feed, topics)
        rate_df = (
            messages_df.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        heartbeats_df = rate_df.select(F.col("timestamp").alias("record_ts"))
        return messages_df.unionByName(heartbeats_df, allowMissingColumns=True)
