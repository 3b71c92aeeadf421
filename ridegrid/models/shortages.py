"""Predict which cells will have more orders than pings in the next window."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import floor_div
from ridegrid.operators.supply import has_shortage, neighbourhood_ratio
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.lineage import checkpoint

LOOKBACKS = (1, 3, 24)
SCORE_BINS = 10_000

_SIGNALS = ("supply", "demand", "short", "served")
_FEATURES = (
    *(f"{signal}_{lookback}" for signal in _SIGNALS for lookback in LOOKBACKS),
    "supply_around",
    "demand_around",
)


def build_shortage_features(ratios: DataFrame) -> DataFrame:
    """Build rolling and neighbourhood features for each row of ``supply_demand_ratio``.

    Features never use data after the row's own window; only the label ``short_next`` does.
    """
    step = F.col("step")
    signals_df = checkpoint(
        neighbourhood_ratio(ratios).withColumns(
            {
                "step": floor_div(F.unix_seconds("window_start"), WINDOW_SECONDS),
                "short": has_shortage().cast("int"),
                "served": (F.col("supply") > 0).cast("int"),
            }
        )
    )
    elapsed_steps = step - F.lit(signals_df.agg(F.min(step)).first()[0]) + 1
    cell_window = Window.partitionBy("cell").orderBy(step)
    features = {}
    for signal, lookback in product(_SIGNALS, LOOKBACKS):
        rolling_sum = F.sum(signal).over(cell_window.rangeBetween(1 - lookback, 0))
        features[f"{signal}_{lookback}"] = F.log1p(
            rolling_sum / F.least(elapsed_steps, F.lit(lookback))
        )
    for side in ("supply", "demand"):
        features[f"{side}_around"] = F.log1p(F.col(f"near_{side}") - F.col(side))
    features["short_next"] = (
        F.zeroifnull(F.max("short").over(cell_window.rangeBetween(1, 1))) == 1
    )
    return signals_df.withColumns(features).select("window_start", "cell", *features)


def fit_shortage_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that adds ``probability`` to ``build_shortage_features`` output.

    If the training data does not contain both classes, return a constant model that predicts the
    Laplace-smoothed positive rate.
    """
    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("short_next")
    ).first()
    if positive_count in (0, total_count):
        positive_rate = (positive_count + 1) / (total_count + 2)
        statement = f"SELECT *, {positive_rate}D AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=1 / total_count,
            tol=1e-4,
            predictionCol="probability",
        ),
    ]
    labelled_df = train_df.withColumn("label", F.col("short_next").cast("double"))
    return Pipeline(stages=stages).fit(labelled_df)


def train_shortage_model(
    ratios: DataFrame, split_time: datetime, model_path: str
) -> tuple[DataFrame, DataFrame]:
    """Train and save a model on the windows before ``split_time`` and evaluate it on the rest.

    Returns the predictions and one row of metrics. The last window is excluded from the test set
    because its label is unknown.
    """
    features_df = checkpoint(build_shortage_features(ratios))
    start_seconds = F.unix_seconds("window_start")
    label = F.col("short_next").cast("double")
    is_training = start_seconds < split_time.timestamp()
    last_start, positive_rate = features_df.agg(
        F.max(start_seconds), F.avg(F.when(is_training, label))
    ).first()
    model = fit_shortage_model(features_df.filter(is_training))
    model.save(model_path)
    predictions = model.transform(
        features_df.filter(~is_training & (start_seconds < F.lit(last_start)))
    )
    predictions = checkpoint(
        predictions.select("window_start", "cell", "short_next", "probability")
    )
    return predictions, _evaluate_predictions(predictions, positive_rate)


def _evaluate_predictions(
    predictions: DataFrame, train_positive_rate: float | None
) -> DataFrame:
    """Compute ROC AUC and MSE, with the training positive rate as a constant baseline for MSE."""
    labelled_df = predictions.withColumn("label", F.col("short_next").cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=SCORE_BINS
    )
    label = F.col("label")
    return labelled_df.agg(
        F.count("*").alias("held_out_rows"),
        F.when(F.min(label) < F.max(label), evaluator.evaluate(labelled_df)).alias(
            "auc"
        ),
        F.avg((label - F.col("probability")) ** 2).alias("model_mse"),
        F.avg((label - F.lit(train_positive_rate)) ** 2).alias("baseline_mse"),
    )
