"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects every distinct value of a group in one aggregation buffer. This module
instead counts each value, aggregates the counts into narrow histogram buckets (``band``), and sorts
only the few buckets that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.plans.lineage import checkpoint

BANDS_PER_DOUBLING = 16


def _quantile_position(quantile: float) -> Column:
    return (F.col("size") - 1) * quantile


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based ``rank`` is in the range ``[below, below + weight)``."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("weight"))


def _interpolate_quantile(value_col: str, quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col(value_col)))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col(value_col)))
    return lower + (position - F.floor(position)) * (upper - lower)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its keys, ``size``, ``mean`` and a column per named quantile.

    Quantile ``q`` is linearly interpolated at position ``q * (size - 1)`` of the sorted values.
    Keys and values must not be null.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * BANDS_PER_DOUBLING)
    value_counts_df = checkpoint(
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"))
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    target_ranks = [
        round_fn(_quantile_position(q))
        for q in quantiles.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets_df = (
        value_counts_df.groupBy(*keys, "band")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(value.cast("double") * F.col("weight")).alias("total"),
        )
        .withColumns(
            {
                "below": F.sum("weight").over(group_window.orderBy("band"))
                - F.col("weight"),
                "size": F.sum("weight").over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
        .filter(reduce(or_, map(_contains_rank, target_ranks)))
        .drop("weight")
    )

    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        value_counts_df.join(target_buckets_df, [*keys, "band"])
        .withColumn("below", F.col("below") + cumulative_weight - F.col("weight"))
        .groupBy(*keys, "size")
        .agg(
            (F.max("total") / F.col("size")).alias("mean"),
            *[
                _interpolate_quantile(value_col, q).alias(name)
                for name, q in quantiles.items()
            ],
        )
    )
