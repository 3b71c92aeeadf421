"""SparkSession setup for the CLI and helpers for session configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"

# These settings do not affect results. They only speed up jobs or reduce long-running resource use.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and sizing come from ``spark-submit`` or ``settings``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution does not choose one."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def get_shuffle_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config that sets shuffle partitions to ``get_shuffle_partition_count``."""
    return {SHUFFLE_PARTITIONS: str(get_shuffle_partition_count(spark))}


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the plan to a cloned session with these settings, so other jobs are unaffected."""
    spark = df.sparkSession
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return df
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in settings.items():
        cloned_session.conf().set(key, value)
    return DataFrame(_bind_plan_to_session(cloned_session, df), spark)


def restore_original_session(df: DataFrame) -> DataFrame:
    """Undo ``with_settings`` for downstream operations on the DataFrame."""
    return DataFrame(
        _bind_plan_to_session(df.sparkSession._jsparkSession, df), df.sparkSession
    )


def _bind_plan_to_session(jvm_session: JavaObject, df: DataFrame) -> JavaObject:
    dataset_class = df.sparkSession._jvm.org.apache.spark.sql.classic.Dataset
    return dataset_class.ofRows(jvm_session, df._jdf.queryExecution().analyzed())


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session-wide settings, as required when starting a streaming query."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
