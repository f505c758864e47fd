"""Backlog and due date reports. The as-of time (`now`) is the latest creation time in the table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.wallclock import DAY, micros_between

# Age bands for open requests, mapped to their inclusive lower bounds in days.
AGE_BANDS = {"0": 0, "1-6": 1, "7-29": 7, "30+": 30}


def open_backlog(silver: DataFrame) -> DataFrame:
    """Return opened and closed request counts and the end-of-day backlog per agency and day.

    A request whose close time precedes its creation time counts as closed on the day it was opened.
    """
    open_event = "CAST(dt_created AS DATE), true"
    close_event = (
        "CAST(if(dt_closed < dt_created, dt_created, dt_closed) AS DATE), false"
    )
    events = silver.selectExpr(
        "nm_agency", f"stack(2, {open_event}, {close_event}) AS (dt_reference, opens)"
    )
    daily_counts = (
        events.filter("dt_reference IS NOT NULL")
        .groupBy("nm_agency", "dt_reference")
        .agg(
            F.expr("count_if(opens) AS opened"), F.expr("count_if(NOT opens) AS closed")
        )
    )
    cumulative_window = Window.partitionBy("nm_agency").orderBy("dt_reference")
    return daily_counts.withColumn(
        "backlog", F.expr("sum(opened - closed)").over(cumulative_window)
    )


def backlog_aging(silver: DataFrame) -> DataFrame:
    """Return the open request count and earliest creation time per agency, borough and age band."""
    when_clauses = " ".join(
        f"WHEN age >= {min_days * DAY} THEN '{band}'"
        for band, min_days in reversed(AGE_BANDS.items())
    )
    open_requests = (
        _with_as_of_time(silver)
        .filter("dt_closed IS NULL")
        .withColumn("age", micros_between("dt_created", "now"))
    )
    return open_requests.groupBy(
        "nm_agency", "cd_borough", F.expr(f"CASE {when_clauses} END AS age_band")
    ).agg(
        F.count("*").alias("open_requests"), F.min("dt_created").alias("oldest_created")
    )


def due_date_compliance(silver: DataFrame) -> DataFrame:
    """Return request counts by due date status and the on-time closure rate per agency and complaint type."""
    status_conditions = {
        "on_time": "dt_closed <= dt_due",
        "closed_late": "dt_closed > dt_due",
        "overdue": "dt_closed IS NULL AND dt_due < now",
        "not_yet_due": "dt_closed IS NULL AND dt_due >= now",
    }
    counts = (
        _with_as_of_time(silver)
        .filter("dt_due IS NOT NULL")
        .groupBy("nm_agency", "nm_complaint_type")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in status_conditions.items()
            )
        )
    )
    return counts.selectExpr(
        "*", "try_divide(on_time, on_time + closed_late + overdue) AS on_time_rate"
    )


def _with_as_of_time(silver: DataFrame) -> DataFrame:
    return silver.withColumn("now", silver.agg(F.max("dt_created")).scalar())
