"""Feature engineering for the linear models, using the request attributes available at intake."""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize


def normalize_text_sql(column: str) -> str:
    """Build SQL that trims and lowercases a string column."""
    return f"lower(trim({column}))"


# Categorical feature names mapped to SQL expressions over silver columns.
INTAKE_FEATURES = {
    "agency": normalize_text_sql("cd_agency"),
    "topic": normalize_text_sql("nm_complaint_type"),
    "detail": f"concat_ws('/', {normalize_text_sql('nm_complaint_type')}, {normalize_text_sql('nm_descriptor')})",
    "borough": normalize_text_sql("cd_borough"),
    "channel": normalize_text_sql("nm_open_data_channel_type"),
    "weekday": "weekday(dt_created)",
}


def with_features(requests: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a column for each of `features`."""
    return requests.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in features.items())
    )


def build_feature_hasher(features: Mapping[str, str]) -> Transformer:
    """Build a hashing encoder for categorical features. It needs no fitted vocabulary and handles unseen values."""
    names = list(features)
    return FeatureHasher(
        inputCols=names,
        categoricalCols=names,
        outputCol="features",
        numFeatures=1 << 15,
    )


def aggregate_training_rows(
    training: DataFrame, features: Mapping[str, str], label: str
) -> DataFrame:
    """Aggregate to one row per feature combination, with the mean `label` and the row count as `weight`.

    A linear model gets the same fit as on the raw rows, but its per-iteration cost no longer grows with their count.
    """
    grouped = with_features(training, features).groupBy(*features)
    return materialize(
        grouped.agg(F.expr(f"avg({label}) AS label"), F.count("*").alias("weight"))
    )
