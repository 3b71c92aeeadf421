"""Helpers that avoid recomputation, within a query plan and across plans via reliable checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import (
    ADAPTIVE_EXECUTION,
    get_shuffle_partition_settings,
    restore_original_session,
    is_local,
    with_settings,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes in the cluster.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridegrid-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to a reliable checkpoint, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def checkpoint_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint with measured size statistics, for results that a loop joins back to its input.

    A checkpoint inherits Catalyst's size estimate, which for a join is the product of both sides.
    In a loop the estimate squares on every iteration, until the arithmetic alone stalls planning.
    Caching first replaces the estimate with the measured size.
    """
    with_settings(df, {_CACHED_PLAN_PARTITIONING_KEY: "true"}).persist()
    try:
        df.count()
        return checkpoint(df.select("*"))
    finally:
        df.unpersist()


def checkpoint_small_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame whose in-memory size is many times its shuffle size.

    Adaptive query execution (AQE) coalesces partitions by shuffle size, so the advisory partition
    size is lowered to coalesce only very small ones.
    """
    return restore_original_session(
        checkpoint(with_settings(df, {_ADVISORY_PARTITION_SIZE_KEY: "1m"}))
    )


def checkpoint_iterations(df: DataFrame) -> DataFrame:
    """Checkpoint a long chain of similar, unskewed stages as one job, without AQE replanning."""
    settings = {
        ADAPTIVE_EXECUTION: "false",
        **get_shuffle_partition_settings(df.sparkSession),
    }
    return restore_original_session(checkpoint(with_settings(df, settings)))


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so that later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that references it. It cannot do so through a generator, so the values are emitted
    by a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
