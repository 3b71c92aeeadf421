"""Compaction of many small snapshot directories into a single time-series table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_HOUR, window_start
from ridegrid.operators.snapshots import (
    SITE_WINDOW_KEYS,
    deduplicate_snapshot_values,
    select_latest_runs,
)
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.snapshot_folders import load_snapshots
from ridegrid.sources.tables import PartitionOverwriteTable


class SnapshotHistory:
    """Table with one value per site, metric, window and geohash.

    A later run replaces the entire window. Each stored window also has a marker row with a null
    geohash. It records the run even if the snapshot was empty, so a late-arriving older run cannot
    restore stale cells.
    """

    SCHEMA = (
        "root string, metric string, window_start timestamp, geohash_code string, "
        "run_ms bigint, value double, hour bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionOverwriteTable(spark, path, self.SCHEMA, "hour")

    def load(self, snapshots: DataFrame, lines: DataFrame | None = None) -> None:
        """Upsert announced snapshots. Loading is idempotent and independent of arrival order."""
        latest_runs = checkpoint(select_latest_runs(snapshots))
        updates = (
            deduplicate_snapshot_values(load_snapshots(latest_runs, lines))
            .unionByName(latest_runs.drop("folder"), allowMissingColumns=True)
            .withColumn(
                "hour", F.unix_seconds(window_start("window_start", SECONDS_PER_HOUR))
            )
        )
        self._table.merge(updates, _upsert_snapshots)

    def read(self) -> DataFrame:
        return self._table.read().dropna(subset=["geohash_code"]).drop("hour")


def _upsert_snapshots(existing: DataFrame, updates: DataFrame) -> DataFrame:
    def select_run_markers(df: DataFrame, run_alias: str) -> DataFrame:
        markers = df.filter(F.col("geohash_code").isNull())
        return markers.select(*SITE_WINDOW_KEYS, F.col("run_ms").alias(run_alias))

    upsert_keys = checkpoint(
        select_run_markers(updates, "new_run")
        .join(select_run_markers(existing, "old_run"), list(SITE_WINDOW_KEYS), "left")
        .filter(F.col("old_run").isNull() | (F.col("new_run") > F.col("old_run")))
        .select(*SITE_WINDOW_KEYS)
    )
    can_broadcast = fits_broadcast(upsert_keys)
    unchanged = skew_safe_join(
        existing, upsert_keys, SITE_WINDOW_KEYS, "left_anti", can_broadcast
    )
    upserted = skew_safe_join(
        updates, upsert_keys, SITE_WINDOW_KEYS, "left_semi", can_broadcast
    )
    return unchanged.unionByName(upserted).hint("rebalance", "hour")
