"""Skew-safe lag and rank operations that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import truncating_div
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint

STRETCH_ROWS = 65_536


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    stretch: Column,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``values`` columns of the key's previous row.

    ``order`` must be unique within a key, and ``stretch`` must number contiguous chunks of that
    ordering, such as ten-minute buckets. Each chunk is sorted independently, together with a copy of
    the previous chunk's last row, so the window partitioned by key alone sees one row per chunk.
    The result keeps the ``stretch`` column and is partitioned by ``keys`` and ``stretch``.
    """
    lag_struct = F.struct(*order, *values)
    rows = rows.withColumn("stretch", stretch)
    next_chunk_id = F.lead("stretch").over(Window.partitionBy(*keys).orderBy("stretch"))
    boundary_rows_df = (
        rows.groupBy(*keys, "stretch")
        .agg(F.max(lag_struct).alias("last"))
        .select(
            *keys,
            next_chunk_id.alias("stretch"),
            "last.*",
            F.lit(True).alias("lead_in"),
        )
        .filter(F.col("stretch").isNotNull())
    )
    chunk_window = Window.partitionBy(*keys, "stretch").orderBy(*order)
    return (
        rows.unionByName(boundary_rows_df, allowMissingColumns=True)
        .withColumn("previous", F.lag(lag_struct).over(chunk_window))
        .filter(F.col("lead_in").isNull())
        .drop("lead_in")
    )


def with_previous_chunked(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    stretch_rows: int = STRETCH_ROWS,
    whole_rows: int = 0,
    drop_copies: bool = False,
) -> DataFrame:
    """Apply ``with_previous`` to keys that can have arbitrarily many rows in any time bucket.

    A global sort splits the rows into chunks of at most ``stretch_rows``, regardless of timestamp.

    Keys with at most ``whole_rows`` rows skip that sort and are shuffled once, as a single chunk.
    Finding them takes an extra scan, so when ``whole_rows`` is set, ``rows`` should be checkpointed
    or cheap to compute. If ``drop_copies`` is true, rows are deduplicated.
    """
    small_groups_df, large_groups_df = _split_by_group_size(
        rows, keys, min(whole_rows, stretch_rows)
    )
    lag_cols = [*order, *values]
    key_window = Window.partitionBy(*keys).orderBy(*lag_cols)
    # Lag each column separately, because lagging a struct would shuffle its columns twice.
    lagged = F.struct(*(F.lag(name).over(key_window).alias(name) for name in lag_cols))
    previous = F.when(F.row_number().over(key_window) > 1, lagged)
    small_groups_df = small_groups_df.withColumns(
        {"stretch": F.lit(0), "previous": previous}
    )
    if drop_copies:
        small_groups_df = small_groups_df.filter(
            ~F.struct(*lag_cols).eqNullSafe(F.col("previous"))
        )
        large_groups_df = large_groups_df.distinct()
    chunk_id = truncating_div(F.monotonically_increasing_id(), stretch_rows)
    chunked_df = checkpoint(
        large_groups_df.sort(*keys, *order).withColumn("stretch", chunk_id)
    )
    return with_previous(chunked_df, keys, order, values, F.col("stretch")).unionByName(
        small_groups_df
    )


def _split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into groups with at most ``max_rows`` rows and all remaining groups."""
    if not max_rows:
        return rows.limit(0), rows
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys).alias("_key")
    group_sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_keys_df = checkpoint(
        group_sizes_df.filter(F.col("_rows") > max_rows).select(join_key)
    )
    keyed_df = rows.select("*", join_key)
    can_broadcast = fits_broadcast(large_keys_df)
    return (
        skew_safe_join(
            keyed_df, large_keys_df, ["_key"], "left_anti", can_broadcast
        ).select(*rows.columns),
        skew_safe_join(
            keyed_df, large_keys_df, ["_key"], "left_semi", can_broadcast
        ).select(*rows.columns),
    )


def with_rank(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a zero-based ``rank`` per key, ordered by ``order``, which must be unique within a key.

    A global sort distributes even a single key across many partitions. Rows are numbered within each
    partition, then offset by the key's row count in earlier partitions.
    """
    position_cols = {
        "piece": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    numbered_df = checkpoint(rows.sort(*keys, order).withColumns(position_cols))
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("piece"))
    offsets_df = (
        numbered_df.groupBy(*keys, "piece")
        .agg(F.count("*").alias("size"), F.max("rank").alias("last"))
        .select(*keys, "piece", (cumulative_count - 1 - F.col("last")).alias("shift"))
    )
    rank = (F.col("rank") + F.col("shift")).alias("rank")
    return skew_safe_join(numbered_df, offsets_df, [*keys, "piece"]).select(
        *rows.columns, rank
    )
