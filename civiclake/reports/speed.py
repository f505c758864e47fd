"""Resolution time reports that supplement the mean published in the gold layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import (
    mean_hours_from_total,
    micros_to_close,
    total_micros,
)
from civiclake.functions.wallclock import DAY, HOUR, epoch_micros
from civiclake.operators.percentiles import exact_percentiles

PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99}


def resolution_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles and the maximum of hours to close per agency and complaint type."""
    keys = ["nm_agency", "nm_complaint_type"]
    percentiles = {**PERCENTILES, "max_hours": 100}
    percentile_micros = exact_percentiles(
        silver.select(*keys, micros_to_close().alias("micros")),
        keys,
        "micros",
        percentiles,
    )
    return percentile_micros.selectExpr(
        *keys,
        "row_count AS qt_closed",
        *(f"{name} / {HOUR} AS {name}" for name in percentiles),
    )


def board_service_gap(silver: DataFrame) -> DataFrame:
    """Compare each community board's mean hours to close with the citywide mean for the same complaint type mix.

    A ratio above 1 means slower than the citywide mean. Rows closed before their creation time are excluded.
    """
    board_type_stats = (
        silver.filter("dt_closed >= dt_created")
        .groupBy("cd_community_board", "nm_complaint_type")
        .agg(
            F.count("*").alias("closed"),
            total_micros(micros_to_close()).alias("micros"),
        )
    )
    type_window = Window.partitionBy("nm_complaint_type")
    board_type_stats = board_type_stats.withColumn(
        "city_hours",
        mean_hours_from_total(
            F.sum("micros").over(type_window), F.sum("closed").over(type_window)
        ),
    )
    board_stats = board_type_stats.groupBy("cd_community_board").agg(
        F.sum("closed").alias("qt_closed"),
        mean_hours_from_total(F.sum("micros"), F.sum("closed")).alias("mean_hours"),
        F.expr("sum(closed * city_hours) / sum(closed) AS expected_hours"),
    )
    return board_stats.withColumn(
        "hours_ratio", F.try_divide("mean_hours", "expected_hours")
    )


def closure_curve(silver: DataFrame) -> DataFrame:
    """Compute each agency's Kaplan-Meier survival curve: the share of requests still open by age in whole days.

    Open requests are right-censored at `dt_process`, the last time they were observed open.
    """
    observed_micros = F.coalesce(
        micros_to_close(), F.unix_micros("dt_process") - epoch_micros("dt_created")
    )
    counts_by_age = (
        silver.withColumn("observed", observed_micros)
        .filter("observed >= 0")
        .groupBy("nm_agency", F.expr(f"int(observed DIV {DAY}) AS age_days"))
        .agg(F.count("*").alias("ended"), F.count("dt_closed").alias("closed"))
    )
    agency_window = Window.partitionBy("nm_agency")
    risk_table = counts_by_age.withColumn(
        "at_risk", F.sum("ended").over(agency_window.orderBy(F.desc("age_days")))
    ).filter("closed > 0")
    survival_probability = F.product(F.expr("(at_risk - closed) / at_risk")).over(
        agency_window.orderBy("age_days")
    )
    return risk_table.select(
        "nm_agency",
        "age_days",
        "at_risk",
        "closed",
        survival_probability.alias("still_open"),
    )
