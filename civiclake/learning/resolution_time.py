"""Predict at intake how many hours a request will take to close."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import micros_to_close
from civiclake.functions.wallclock import HOUR
from civiclake.learning.features import (
    INTAKE_FEATURES,
    build_feature_hasher,
    aggregate_training_rows,
    with_features,
)


def with_actual_hours(silver: DataFrame) -> DataFrame:
    """Filter to requests closed at or after their creation time and add `actual_hours`."""
    return silver.filter("dt_closed >= dt_created").withColumn(
        "actual_hours", micros_to_close() / HOUR
    )


def fit(train_df: DataFrame, prior_weight: float = 2) -> PipelineModel | None:
    """Fit a ridge regression on log(1 + hours), making effects multiplicative. Return None for empty input.

    Coefficients shrink towards zero as if `prior_weight` additional rows had shown no effect.
    """
    aggregated_df = aggregate_training_rows(
        train_df, INTAKE_FEATURES, "log1p(actual_hours)"
    )
    (num_rows,) = aggregated_df.agg(F.sum("weight")).first()
    if not num_rows:
        return None
    ridge = LinearRegression(
        weightCol="weight",
        regParam=prior_weight / num_rows,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[build_feature_hasher(INTAKE_FEATURES), ridge]).fit(
        aggregated_df
    )


def predict(model: PipelineModel | None, requests: DataFrame) -> DataFrame:
    """Add `predicted_hours`. Defaults to 0 if `model` is None."""
    if model is None:
        return requests.withColumn("predicted_hours", F.lit(0.0))
    scored_df = model.transform(with_features(requests, INTAKE_FEATURES))
    return scored_df.selectExpr(
        *requests.columns, "expm1(greatest(prediction, 0)) AS predicted_hours"
    )
