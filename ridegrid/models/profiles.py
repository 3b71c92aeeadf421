"""Hourly weekday and weekend profiles per cell, with shrinkage to handle sparse history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import is_weekend, utc_hour
from ridegrid.parameters import to_midnight_epoch
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint

SLOT_KEYS = ("weekend", "pickup_hour")

# Observation counts at which an effect gets half weight; fewer shrink it further toward zero.
CELL_PRIOR = 2
SLOT_PRIOR = 20
CELL_SLOT_PRIOR = 25


def slot_columns(epoch_seconds: Column) -> dict[str, Column]:
    return {
        "weekend": is_weekend(epoch_seconds),
        "pickup_hour": utc_hour(epoch_seconds),
    }


def fit_profile(df: DataFrame, value_col: str) -> DataFrame:
    """Estimate the ``typical`` value of a positive column for all 48 slots of each cell in ``df``.

    The model multiplies a cell effect, a time slot effect and their interaction, each shrunk
    according to its sample size. Fitting in log space targets the median, which is robust to
    outliers such as a meter left running. Also returns ``observations`` and the raw ``cell_mean``.
    """
    slot_totals = checkpoint(
        df.withColumns(slot_columns(F.col("pickup_time")))
        .groupBy("cell", *SLOT_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.sum(value_col).alias("total"),
            F.sum(F.log(value_col)).alias("logs"),
        )
    )
    obs_count = F.col("observations")
    log_sum = F.col("logs")
    cell_window = Window.partitionBy("cell")
    global_log_mean = F.lit(
        slot_totals.agg(F.sum(log_sum) / F.sum(obs_count)).first()[0]
    )
    slot_effects = (
        slot_totals.withColumn(
            "surplus",
            log_sum
            - obs_count
            * F.sum(log_sum).over(cell_window)
            / F.sum(obs_count).over(cell_window),
        )
        .groupBy(*SLOT_KEYS)
        .agg((F.sum("surplus") / (F.sum(obs_count) + SLOT_PRIOR)).alias("slot_effect"))
    )
    residual = log_sum - obs_count * F.col("estimate")
    cell_effect = F.sum(residual).over(cell_window) / (
        F.sum(obs_count).over(cell_window) + CELL_PRIOR
    )
    return (
        slot_totals.select("cell")
        .distinct()
        .withColumn("weekend", F.explode(F.lit([False, True])))
        .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(slot_totals, ["cell", *SLOT_KEYS], "left")
        # Safe to broadcast: there are only 48 slots.
        .join(F.broadcast(slot_effects), list(SLOT_KEYS), "left")
        .fillna(0)
        .withColumn("estimate", global_log_mean + F.col("slot_effect"))
        .withColumn("estimate", F.col("estimate") + cell_effect)
        .select(
            "cell",
            *SLOT_KEYS,
            obs_count,
            F.exp(F.col("estimate") + residual / (obs_count + CELL_SLOT_PRIOR)).alias(
                "typical"
            ),
            (
                F.sum("total").over(cell_window) / F.sum(obs_count).over(cell_window)
            ).alias("cell_mean"),
        )
    )


def forecast_congestion(
    cell_times: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Fit cell crossing times on the trips before ``split_date`` and evaluate on the rest.

    Returns the fitted profile and one row of error metrics. The baseline predicts each cell's mean.
    """
    is_training = F.col("pickup_time") < to_midnight_epoch(split_date)
    profile = checkpoint(fit_profile(cell_times.filter(is_training), "block_time"))
    test_df = cell_times.filter(~is_training).withColumns(
        slot_columns(F.col("pickup_time"))
    )
    actual = F.col("block_time")
    metrics = skew_safe_join(
        test_df.select("cell", *SLOT_KEYS, actual), profile, ["cell", *SLOT_KEYS]
    ).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(actual - F.col("typical"))).alias("model_mae"),
        F.avg(F.abs(actual - F.col("cell_mean"))).alias("baseline_mae"),
    )
    column_mapping = {"observations": "training_trips", "typical": "predicted_time"}
    return profile.drop("cell_mean").withColumnsRenamed(column_mapping), metrics
