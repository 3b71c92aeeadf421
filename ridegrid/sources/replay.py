"""Replay archived tables through a streaming job to backfill its output or test a change."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, window_start
from ridegrid.plans.lineage import get_shared_dir
from ridegrid.session import get_shuffle_partition_count
from ridegrid.sources.brokers import InboxSource
from ridegrid.sources.files import HadoopFolder
from ridegrid.streaming.running import RunningJob

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_SLICES = 1_000


class ArchiveReplay:
    """Split archived data into consecutive time slices and move them into an inbox one by one.

    All ``feeds`` must share a schema. ``time_bucket`` is a coarse integer timestamp; rows in the
    same bucket always go to the same slice. At least ``slices`` slices are created if there are
    enough distinct buckets, and more if needed to avoid oversized micro-batches.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        time_bucket: Column,
        slices: int = 3,
        closing_heartbeat: bool = False,
    ) -> None:
        combined_df = reduce(
            DataFrame.unionByName,
            [
                feed_df.withColumn("feed", F.lit(feed))
                for feed, feed_df in feeds.items()
            ],
        )
        spark = combined_df.sparkSession
        self._schema = combined_df.drop("feed").schema
        self._shared = HadoopFolder(spark, get_shared_dir(spark))
        self._name = self._shared.fresh_name("replay")
        self._folder = HadoopFolder(spark, self._shared / self._name)
        self.inbox = InboxSource(spark, self._folder / "inbox")

        row_count, upper_bounds = _compute_slice_boundaries(
            combined_df, time_bucket, slices
        )
        slice_index = F.coalesce(
            *[F.when(time_bucket <= bound, i) for i, bound in enumerate(upper_bounds)],
            F.lit(0),
        )
        sliced_df = combined_df.withColumn("slice", slice_index)
        if closing_heartbeat and upper_bounds:
            heartbeats_df = spark.range(1, numPartitions=1).select(
                F.timestamp_seconds(F.lit(upper_bounds[-1] + SECONDS_PER_DAY)).alias(
                    "record_ts"
                ),
                F.explode(F.lit(list(feeds))).alias("feed"),
                F.lit(len(upper_bounds) - 1).alias("slice"),
            )
            sliced_df = sliced_df.unionByName(heartbeats_df, allowMissingColumns=True)
        # Size files at one per task so that every micro-batch can use the whole cluster.
        rows_per_file = max(
            row_count
            // (max(len(upper_bounds), 1) * get_shuffle_partition_count(spark)),
            MIN_ROWS_PER_TASK,
        )
        writer = sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "slice", "feed"
        )
        writer.parquet(self._folder / "waiting")
        self._folder.make("inbox")
        self._waiting = [f"slice={i}" for i in range(len(upper_bounds))]

    @classmethod
    def of_messages(cls, slices: int = 2, **feeds: DataFrame) -> ArchiveReplay:
        """Build a replay of messages in arrival order. A final heartbeat closes open windows."""
        minute_bucket = F.unix_seconds(window_start("record_ts", SECONDS_PER_MINUTE))
        return cls(feeds, minute_bucket, slices, closing_heartbeat=True)

    @classmethod
    def of_deliveries(cls, trips_df: DataFrame, slices: int = 3) -> ArchiveReplay:
        """Build a replay of raw trips as the ``trips`` feed, keeping each delivery in one slice."""
        return cls({"trips": trips_df}, F.unix_date("delivered_on"), slices)

    @classmethod
    def of_file_events(cls, events_df: DataFrame, slices: int = 3) -> ArchiveReplay:
        """Build a replay of file system notifications as the ``events`` feed."""
        return cls({"events": events_df}, F.unix_seconds("event_ts"), slices)

    def stream(self, feed: str) -> DataFrame:
        return self.inbox.stream(feed, self._schema)

    def release(self) -> bool:
        """Move the next slice into the inbox. Return False if no slices remain."""
        if not self._waiting:
            return False
        slice_dir = self._waiting.pop(0)
        self._folder.move(f"waiting/{slice_dir}", f"inbox/{slice_dir}")
        return True

    def play(self, job: RunningJob) -> DataFrame:
        """Run the remaining slices through a job, stop it, clean up and return its output."""
        with job:
            while self.release():
                job.catch_up()
        self._shared.discard(self._name)
        return job.read()


def _compute_slice_boundaries(
    df: DataFrame, time_bucket: Column, min_slices: int
) -> tuple[int, list[int]]:
    """Return the row count and the inclusive upper bounds of roughly equal-sized slices."""
    percentages = F.expr(
        f"array({', '.join(f'{i / MAX_SLICES}D' for i in range(MAX_SLICES + 1))})"
    )
    row_count, quantiles = df.agg(
        F.count(time_bucket), F.percentile_approx(time_bucket, percentages)
    ).first()
    if not row_count:
        return 0, []
    required_slices = math.ceil(
        row_count / (MAX_ROWS_PER_TASK * get_shuffle_partition_count(df.sparkSession))
    )
    slices = min(max(min_slices, required_slices), MAX_SLICES)
    upper_bounds = {quantiles[i * MAX_SLICES // slices] for i in range(1, slices + 1)}
    # A skewed bucket can collapse several boundaries into one. Add other buckets to reach min_slices.
    extra_bounds = sorted(set(quantiles) - upper_bounds)
    return row_count, sorted(
        [*upper_bounds, *extra_bounds[: max(min_slices - len(upper_bounds), 0)]]
    )
