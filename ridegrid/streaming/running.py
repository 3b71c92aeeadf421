"""Helpers for starting, monitoring and stopping streaming jobs.

Each job stores its checkpoint in ``<out>/_checkpoint``, next to its output. Keep the two together:
restarting the job on the same directory resumes it without losing or duplicating rows.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridegrid.functions.clock import SECONDS_PER_HOUR, window_start
from ridegrid.parameters import require_path
from ridegrid.session import (
    ADAPTIVE_EXECUTION,
    get_shuffle_partition_settings,
    overriding,
)
from ridegrid.sources.files import SMALL_WRITE_SETTINGS, join_path

log = logging.getLogger("ridegrid")

# Processing-time trigger interval, such as "1 minute". By default micro-batches run back to back.
TRIGGER_SETTING = "spark.ridegrid.triggerInterval"

# Use the RocksDB state store so state need not fit in the heap. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """Handle to a job's streaming queries, with a ``read`` callable for its output so far.

    ``counts`` accumulates metrics during ``catch_up`` and ``wait``: ``<feed>.messages`` and
    ``<feed>.malformed`` for each feed, and ``late``, the rows dropped by the watermark. Spark
    counts late rows after partial aggregation, so messages in the same group and batch count as
    one. Every batch that drops rows is logged.
    """

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]
    counts: Counter[str] = field(default_factory=Counter)
    _counted_until: dict[int, str] = field(default_factory=dict)

    def with_side_output(self, side_job: RunningJob) -> RunningJob:
        return RunningJob(self.queries + side_job.queries, self.read)

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()
        self._count()

    def wait(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            self._count()

    def _count(self) -> None:
        for index, query in enumerate(self.queries):
            last_timestamp = self._counted_until.get(index, "")
            new_reports = []
            for progress in reversed(query._jsq.recentProgress()):
                if progress.timestamp() <= last_timestamp:
                    break
                new_reports.append(json.loads(progress.json()))
            for report in reversed(new_reports):
                self._counted_until[index] = report["timestamp"]
                # Idle queries also report progress and may repeat the last batch's counts.
                if "addBatch" in report["durationMs"]:
                    self._add(report)

    def _add(self, report: dict) -> None:
        batch_counts = Counter(
            late=sum(op["numRowsDroppedByWatermark"] for op in report["stateOperators"])
        )
        for feed, metrics in report.get("observedMetrics", {}).items():
            batch_counts.update(
                {f"{feed}.{name}": count for name, count in metrics.items()}
            )
        self.counts.update(batch_counts)
        if any(
            count and not name.endswith(".messages")
            for name, count in batch_counts.items()
        ):
            level = logging.WARNING if batch_counts["late"] else logging.INFO
            log.log(
                level,
                "batch %d dropped messages: %s",
                report["batchId"],
                dict(batch_counts),
            )

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries:
            query.stop()


def get_period_start(
    timestamp: Column | str, seconds: int = SECONDS_PER_HOUR
) -> Column:
    """Return a row's partition value: the start of its period in epoch seconds."""
    return F.unix_seconds(window_start(timestamp, seconds))


def append_to_table(
    df: DataFrame, out: str, period: Column, gather: bool = False
) -> RunningJob:
    """Append a stream exactly once to the Parquet table ``<out>/table``, partitioned by ``period``.

    ``gather`` repartitions the output to write one file per period and batch. Use it for results
    with only a few rows per cell.
    """
    table_path = join_path(require_path(out, "output folder"), "table")
    df = df.withColumn("period", period)
    if gather:
        df = df.repartition("period")
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("period")
        .option("path", table_path)
    )
    query = _start_query(df.sparkSession, writer, out)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return RunningJob(
        (query,),
        lambda: df.sparkSession.read.schema(schema).parquet(table_path).drop("period"),
    )


def start_foreach_batch(
    df: DataFrame,
    out: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
    mode: str = "append",
) -> RunningJob:
    """Start a query that calls ``process_batch`` with each non-empty micro-batch and its id.

    The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() also fully consumes every partition, which commits the streaming state.
            if batch_df.count():
                # The batch has its own session, so these settings do not affect other jobs.
                settings = {ADAPTIVE_EXECUTION: "true", **SMALL_WRITE_SETTINGS}
                with overriding(batch_df.sparkSession, settings):
                    process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = df.writeStream.outputMode(mode).foreachBatch(on_batch)
    return RunningJob((_start_query(df.sparkSession, writer, out),), read_output)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, out: str
) -> StreamingQuery:
    checkpoint = join_path(require_path(out, "output folder"), "_checkpoint")
    interval = spark.conf.get(TRIGGER_SETTING, "0 seconds")
    state_settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    with overriding(spark, state_settings | get_shuffle_partition_settings(spark)):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval)
            .start()
        )
