"""Predict trip duration from the pickup time, origin and destination.

The model is a ridge regression on log duration. Districts and hours are one-hot encoded, so the
number of coefficients grows with the area covered, not with the number of trips. Spark solves the
normal equations in one aggregation for up to 4,096 features and uses an iterative solver above that.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import is_weekend, utc_hour, utc_weekday
from ridegrid.functions.grid import DISTRICTS
from ridegrid.operators.trips import COORDINATE_FIELDS, beeline_metres
from ridegrid.parameters import MIN_TRIP_SECONDS, to_midnight_epoch
from ridegrid.plans.lineage import checkpoint

L2_PENALTY = 1e-3
SHORT_TRIP_METRES = 300

_NUMERIC_FEATURES = ("log_length", "log_length_squared", "round_trip")
_CATEGORICAL_FEATURES = (
    "hour_slot",
    "weekday",
    "start_district",
    "middle_district",
    "end_district",
)


def _build_features() -> dict[str, Column]:
    x1, y1, x2, y2 = map(F.col, COORDINATE_FIELDS)
    pickup_time = F.col("pickup_time")
    log_length = F.log1p(beeline_metres() / SHORT_TRIP_METRES)
    return {
        "log_length": log_length,
        "log_length_squared": log_length**2,
        "round_trip": ((x1 == x2) & (y1 == y2)).cast("double"),
        "hour_slot": is_weekend(pickup_time).cast("int") * 24 + utc_hour(pickup_time),
        "weekday": utc_weekday(pickup_time),
        "start_district": DISTRICTS.key_at(x1, y1),
        "middle_district": DISTRICTS.key_at((x1 + x2) / 2, (y1 + y2) / 2),
        "end_district": DISTRICTS.key_at(x2, y2),
    }


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit a model on one or more cleaned trips. It can be saved and loaded like any pipeline."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("number", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        ),
        LinearRegression(labelCol="log_duration", regParam=L2_PENALTY),
    ]
    train_df = trips.withColumns(
        {**_build_features(), "log_duration": F.log("duration")}
    )
    return Pipeline(stages=stages).fit(train_df)


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_duration`` in seconds, based on the pickup time and the four coordinates."""
    predicted_seconds = F.greatest(F.exp("prediction"), F.lit(MIN_TRIP_SECONDS))
    predictions = model.transform(trips.withColumns(_build_features()))
    return predictions.select(
        *trips.columns, predicted_seconds.alias("predicted_duration")
    )


def train_duration_model(
    trips: DataFrame, split_date: date, model_path: str
) -> tuple[DataFrame, DataFrame]:
    """Train and save a model on the trips before ``split_date`` and evaluate it on the rest.

    Returns the predictions and one row of error metrics. The baseline assumes straight-line travel
    at the training trips' overall speed. If the training set is empty, no model is saved and the
    predictions are empty.
    """
    trips = checkpoint(
        trips.select("trip_id", "pickup_time", "duration", *COORDINATE_FIELDS)
    )
    is_training = F.col("pickup_time") < to_midnight_epoch(split_date)
    train_df = trips.filter(is_training)
    test_df = trips.filter(~is_training)
    metres = beeline_metres()
    duration = F.col("duration")
    seconds_per_metre = F.try_divide(F.sum(duration), F.sum(metres))
    train_count, baseline_pace = train_df.agg(F.count("*"), seconds_per_metre).first()
    if train_count:
        model = fit_duration_model(train_df)
        model.save(model_path)
        predictions = predict_durations(model, test_df)
    else:
        predictions = train_df.withColumn(
            "predicted_duration", F.lit(None).cast("double")
        )
    predictions = checkpoint(predictions)
    metrics = predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(duration - F.col("predicted_duration"))).alias("model_mae"),
        F.avg(F.abs(duration - metres * F.lit(baseline_pace))).alias("baseline_mae"),
    )
    return predictions.select("trip_id", "duration", "predicted_duration"), metrics
