"""Predict at intake the risk that a request will miss its due date."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.wallclock import epoch_micros
from civiclake.learning.features import (
    INTAKE_FEATURES,
    build_feature_hasher,
    aggregate_training_rows,
    with_features,
)

# The hours between creation and due date are bucketed on a log2 scale.
FEATURES = {
    **INTAKE_FEATURES,
    "allowance": "floor(log2(greatest(0.5, (dt_due - dt_created) DIV INTERVAL '1' HOUR)))",
}


def with_overdue_label(silver: DataFrame) -> DataFrame:
    """Add the `missed` label, dropping requests with no due date or an unknown outcome."""
    processed_after_due = F.unix_micros("dt_process") > epoch_micros("dt_due")
    missed = F.coalesce(F.expr("dt_closed > dt_due"), F.when(processed_after_due, True))
    return (
        silver.filter("dt_due IS NOT NULL")
        .withColumn("missed", missed)
        .filter("missed IS NOT NULL")
    )


def fit(train_df: DataFrame, l2_penalty: float = 3) -> PipelineModel | None:
    """Fit a logistic regression, dividing `l2_penalty` by the row count. Return None unless both classes occur."""
    aggregated_df = aggregate_training_rows(train_df, FEATURES, "double(missed)")
    num_rows, num_missed = aggregated_df.selectExpr(
        "sum(weight)", "sum(weight * label)"
    ).first()
    if not num_rows or num_missed in (0, num_rows):
        return None
    weighted_df = aggregated_df.selectExpr(
        *FEATURES,
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    logistic = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / num_rows,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[build_feature_hasher(FEATURES), logistic]).fit(
        weighted_df.filter("weight > 0")
    )


def predict(model: PipelineModel | None, requests: DataFrame) -> DataFrame:
    """Add `risk`, the probability of missing the due date. Defaults to 0.5 if `model` is None."""
    if model is None:
        return requests.withColumn("risk", F.lit(0.5))
    scored_df = model.transform(with_features(requests, FEATURES))
    return scored_df.select(
        *requests.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )
