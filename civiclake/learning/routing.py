"""Predict which agency should handle a request from the details the caller reports.

The model is a human-readable, editable rule table that maps a topic, or a topic and location type, to
its most frequent agency. Each request is routed by the most specific matching rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import most_frequent
from civiclake.learning.features import normalize_text_sql, with_features
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

FEATURES = {
    "topic": normalize_text_sql("nm_complaint_type"),
    "detail": normalize_text_sql("nm_descriptor"),
    "place": normalize_text_sql("nm_location_type"),
}

# Feature sets that rules match on, most specific first. The descriptor is the fallback for an unknown
# topic, and the last level is the default rule.
BACKOFF_LEVELS = (("topic", "place"), ("topic",), ("detail",), ())


def fit(train_df: DataFrame) -> DataFrame:
    """Build the rule table: backoff `level`, `tested` feature values, `agency` and `support` (row count).

    A location-specific rule overrides its topic's rule, so it requires a majority and support above one.
    """
    counts_df = (
        with_features(train_df, FEATURES).groupBy(*FEATURES, "cd_agency").count()
    )
    explode_levels_sql = f"posexplode(array({', '.join(map(_feature_array_sql, BACKOFF_LEVELS))})) AS (level, tested)"
    votes_df = (
        counts_df.selectExpr(explode_levels_sql, "cd_agency", "count")
        .filter("forall(tested, value -> value IS NOT NULL)")
        .groupBy("level", "tested", "cd_agency")
        .agg(F.sum("count").alias("votes"))
    )
    rules_df = votes_df.groupBy("level", "tested").agg(
        most_frequent("cd_agency", "votes").alias("agency"),
        F.max("votes").alias("support"),
        F.sum("votes").alias("rows"),
    )
    return materialize(
        rules_df.filter(
            "size(tested) < 2 OR (support > 1 AND 2 * support > rows)"
        ).drop("rows")
    )


def predict(rules_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `predicted_agency`, which is null only if there are no rules."""
    routed_df = with_features(requests, FEATURES).withColumn(
        "predicted_agency", F.lit(None).cast("string")
    )
    for level, features in enumerate(BACKOFF_LEVELS):
        level_rules_df = rules_df.filter(F.col("level") == level).selectExpr(
            "tested", "agency AS choice"
        )
        if features:
            routed_df = null_safe_join(
                routed_df.withColumn("tested", F.expr(_feature_array_sql(features))),
                level_rules_df,
                ["tested"],
                "left",
            )
        else:
            routed_df = routed_df.withColumn(
                "choice", level_rules_df.select("choice").scalar()
            )
        routed_df = routed_df.withColumn(
            "predicted_agency", F.coalesce("predicted_agency", "choice")
        ).drop("choice")
    return routed_df.selectExpr(*requests.columns, "predicted_agency")


def _feature_array_sql(features: tuple[str, ...]) -> str:
    return f"CAST(array({', '.join(features)}) AS ARRAY<STRING>)"
