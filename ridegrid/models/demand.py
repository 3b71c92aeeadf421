"""Forecast daily pickups per district several weeks ahead."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.grid import DISTRICTS
from ridegrid.operators.congestion import pickup_date
from ridegrid.parameters import REPORT_YEAR, Period
from ridegrid.plans.lineage import checkpoint

# Prior strengths: the trip count at which an observed weekday profile and its prior weigh equally.
CITY_PRIOR = 200
DISTRICT_PRIOR = 1000


def forecast_demand(
    trips: DataFrame, holdout_start: date, period: Period = REPORT_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Return forecast and actual pickups over the holdout period, and one row of error metrics.

    The holdout runs from ``holdout_start`` to the end of ``period``. A district's weekly volume is
    its historical average. Its weekday profile is shrunk toward the city-wide profile, which in
    turn is shrunk toward a uniform one. The baseline is the district's historical daily mean.
    """
    training_days = (holdout_start - period.start).days
    if training_days < 7 or holdout_start >= period.end:
        raise ValueError(
            "the forecast must start within the period, at least a week into it"
        )
    weekday_counts = Counter(
        (period.start + timedelta(n)).weekday() for n in range(training_days)
    )
    weekday = F.col("weekday")
    weekday_count = F.lit([weekday_counts[day] for day in range(7)])[weekday]

    district = DISTRICTS.key_at(F.col("pu_lon"), F.col("pu_lat")).alias("district")
    daily_df = checkpoint(
        trips.groupBy(district, pickup_date()).agg(F.count("*").alias("pickups"))
    )
    weekday_pickups = [
        F.when(F.weekday("pickup_date") == day, F.col("pickups")) for day in range(7)
    ]
    weekday_totals = F.array(
        *[F.zeroifnull(F.sum(pickups)) for pickups in weekday_pickups]
    )
    training_df = daily_df.filter(F.col("pickup_date") < holdout_start)
    city_totals = training_df.agg(weekday_totals).first()[0]

    district_total = F.sum("seen").over(Window.partitionBy("district"))
    uniform_share = weekday_count / training_days
    city_share = (F.lit(city_totals)[weekday] + CITY_PRIOR * uniform_share) / (
        sum(city_totals) + CITY_PRIOR
    )
    district_share = (F.col("seen") + DISTRICT_PRIOR * city_share) / (
        district_total + DISTRICT_PRIOR
    )
    horizon = F.sequence(F.lit(holdout_start), F.lit(period.end - timedelta(1)))
    forecast_df = (
        training_df.groupBy("district")
        .agg(weekday_totals.alias("week"))
        .select("district", F.posexplode("week").alias("weekday", "seen"))
        .withColumns(
            {
                "forecast": district_total * district_share / weekday_count,
                "baseline": district_total / training_days,
            }
        )
        .withColumn("pickup_date", F.explode(horizon))
        .filter(F.weekday("pickup_date") == weekday)
        .join(daily_df, ["district", "pickup_date"], "left")
        .fillna(0, ["pickups"])
    )
    forecast_df = checkpoint(forecast_df)
    metrics_df = forecast_df.agg(
        F.count("*").alias("held_out_rows"),
        F.sqrt(F.avg((F.col("pickups") - F.col("forecast")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("pickups") - F.col("baseline")) ** 2)).alias(
            "baseline_rmse"
        ),
    )
    return (
        forecast_df.select("district", "pickup_date", "pickups", "forecast"),
        metrics_df,
    )
