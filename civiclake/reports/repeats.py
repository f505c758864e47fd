"""Reports on repeat requests: recurring complaints at one tax lot, and duplicates close in space and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import mean_hours_from_total
from civiclake.functions.wallclock import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    epoch_micros,
    micros_between,
)
from civiclake.layers.silver import ID
from civiclake.operators.joins import null_safe_join
from civiclake.operators.ordered import (
    RunningAggregate,
    time_block,
    with_running_aggregates,
)
from civiclake.operators.proximity import (
    ProximityThreshold,
    find_latest_neighbours,
    with_chain_id,
)
from civiclake.reports.places import X_COLUMN, Y_COLUMN
from civiclake.session import materialize

PROBLEM_KEYS = ("cd_bbl", "nm_complaint_type")

# Reports of the same complaint type within 300 feet and one hour are treated as the same incident.
SAME_INCIDENT_THRESHOLD = ProximityThreshold(distance=300, duration=HOUR)


def complaint_episodes(silver: DataFrame) -> DataFrame:
    """Sessionize requests by tax lot and complaint type into episodes of two or more, with no gap over 24 hours.

    Rows from the same calendar day always share an episode, so gaps are checked only between days.
    """
    valid_rows = silver.dropna(subset=[ID, *PROBLEM_KEYS]).withColumn(
        "day", day_of("dt_created")
    )
    daily_bounds = valid_rows.groupBy(*PROBLEM_KEYS, "day").agg(
        F.min("dt_created").alias("first"), F.max("dt_created").alias("last")
    )
    window = Window.partitionBy(*PROBLEM_KEYS).orderBy("day")
    episode_days = daily_bounds.withColumn(
        "previous", F.lag("last").over(window)
    ).select(
        *PROBLEM_KEYS,
        "day",
        F.count_if(micros_between("previous", "first") > DAY)
        .over(window)
        .alias("episode"),
    )
    requests = (
        null_safe_join(valid_rows, episode_days, [*PROBLEM_KEYS, "day"])
        .groupBy(*PROBLEM_KEYS, "episode", ID)
        .agg(
            F.min("dt_created").alias("first"),
            F.max("dt_created").alias("last"),
            F.expr("any(dt_closed IS NULL) AS open"),
        )
    )
    episodes = requests.groupBy(*PROBLEM_KEYS, "episode").agg(
        F.min("first").alias("first_created"),
        F.max("last").alias("last_created"),
        F.count("*").alias("requests"),
        F.count_if("open").alias("open_requests"),
    )
    return episodes.filter("requests > 1").drop("episode")


def recurrence_after_close(silver: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute how often a closed complaint recurs at its tax lot within `within_days`, per agency and complaint type.

    Reports and closures are merged into one event timeline per lot and complaint type to avoid join fan-out.
    """
    report_fields = "dt_created, false, NULL"
    closure_fields = "if(dt_closed >= dt_created, dt_closed, NULL), true, nm_agency"
    events = (
        silver.dropna(subset=PROBLEM_KEYS)
        .selectExpr(
            *PROBLEM_KEYS,
            f"stack(2, {report_fields}, {closure_fields}) AS (time, closes, agency)",
        )
        .filter("time IS NOT NULL")
        .groupBy(*PROBLEM_KEYS, "time", "closes", "agency")
        .agg(F.count("*").alias("copies"))
    )
    # Reports sort first on timestamp ties, so a closure matches only strictly later reports.
    with_next_report = with_running_aggregates(
        events,
        keys=PROBLEM_KEYS,
        order=["time", "closes"],
        block=time_block(silver.sparkSession, "time"),
        next_report=RunningAggregate(
            F.min, F.expr("if(closes, NULL, time)"), later=True
        ),
    )
    gap_micros = micros_between("time", "next_report")
    recurrence_count = F.when(
        gap_micros <= within_days * DAY, F.col("copies")
    ).otherwise(0)
    closure_groups = with_next_report.filter("closes").groupBy(
        F.col("agency").alias("nm_agency"), "nm_complaint_type"
    )
    return closure_groups.agg(
        F.sum("copies").alias("closings"),
        F.sum(recurrence_count).alias("recurred"),
        (F.sum(recurrence_count) / F.sum("copies")).alias("recurrence_rate"),
        mean_hours_from_total(
            F.sum(recurrence_count.cast("decimal(15,0)") * gap_micros),
            F.sum(recurrence_count),
        ).alias("mean_hours_to_recur"),
    )


def nearby_duplicates(
    silver: DataFrame, threshold: ProximityThreshold = SAME_INCIDENT_THRESHOLD
) -> DataFrame:
    """Find likely duplicate requests and pair each with its most recent earlier match within `threshold`."""
    return find_latest_neighbours(_build_report_events(silver), threshold).selectExpr(
        f"id AS {ID}",
        "earlier_id",
        f"duration / {SECOND} AS seconds_apart",
        "distance AS feet_apart",
    )


def incident_clusters(
    silver: DataFrame, threshold: ProximityThreshold = SAME_INCIDENT_THRESHOLD
) -> DataFrame:
    """Assign requests transitively linked in space and time to one incident, identified by its smallest request ID."""
    reports = materialize(
        with_chain_id(materialize(_build_report_events(silver)), threshold).select(
            "id", "created", "chain"
        )
    )
    incidents = reports.groupBy("chain").agg(
        F.min("id").alias("incident_id"),
        F.count("*").alias("incident_reports"),
        F.min("created").alias("incident_start"),
    )
    return null_safe_join(
        reports.selectExpr(f"id AS {ID}", "chain"), incidents, ["chain"]
    ).drop("chain")


def _build_report_events(silver: DataFrame) -> DataFrame:
    """Build one event per request ID from its earliest row that has a complaint type and coordinates."""
    earliest_report_expr = f"min(struct(dt_created AS created, {X_COLUMN} AS x, {Y_COLUMN} AS y, nm_complaint_type AS kind)) AS report"
    deduplicated = (
        silver.dropna(subset=[ID, "nm_complaint_type", X_COLUMN, Y_COLUMN])
        .groupBy(ID)
        .agg(F.expr(earliest_report_expr))
    )
    return deduplicated.selectExpr(f"{ID} AS id", "report.*").withColumn(
        "t", epoch_micros("created")
    )
