"""Request history reports derived from the record versions in bronze.

Each bronze row is an observation of a request, timestamped by its latest action or, if missing, its creation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import mean_hours, share_within
from civiclake.functions.wallclock import epoch_micros, micros_between
from civiclake.operators.ordered import (
    RunningAggregate,
    time_block,
    with_running_aggregates,
)
from civiclake.session import materialize


def status_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status; the current version has a null `valid_to`."""
    periods = _with_request_running_aggregates(
        _get_status_changes(bronze),
        earlier=RunningAggregate(F.sum, F.lit(1)),
        valid_to=RunningAggregate(F.min, F.col("seen"), later=True),
    )
    return periods.selectExpr(
        "unique_key",
        "int(zeroifnull(earlier) + 1) AS version",
        "status",
        "seen AS valid_from",
        "valid_to",
    )


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of transitions between each pair of statuses."""
    periods = _with_request_running_aggregates(
        _get_status_changes(bronze), since=RunningAggregate(F.max, F.col("seen"))
    )
    transitions = (
        periods.filter("since IS NOT NULL")
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("unique_key").alias("requests"),
            mean_hours(micros_between("since", "seen")).alias("mean_hours"),
        )
    )
    return transitions.withColumn("share", share_within("moves", "from_status"))


def agency_handoffs(bronze: DataFrame) -> DataFrame:
    """Count requests by first and last assigned agency, breaking timestamp ties by the agency that sorts first."""
    request_agencies = (
        _get_observations(bronze, "agency")
        .withColumn("micros", epoch_micros("seen"))
        .groupBy("unique_key")
        .agg(
            F.expr("min(struct(micros, agency)).agency AS first_agency"),
            F.expr("min(struct(-micros, agency)).agency AS last_agency"),
        )
    )
    pair_counts = request_agencies.groupBy("first_agency", "last_agency").agg(
        F.count("*").alias("requests")
    )
    return pair_counts.withColumn("share", share_within("requests", "first_agency"))


def _get_observations(bronze: DataFrame, column: str) -> DataFrame:
    observed_at_expr = "coalesce(resolution_action_updated_date, created_date) AS seen"
    return bronze.selectExpr("unique_key", observed_at_expr, column).dropna()


def _get_status_changes(bronze: DataFrame) -> DataFrame:
    """Return the observations whose `status` differs from the previous one, `from_status`.

    Observations of a request with the same timestamp are deduplicated to the status that sorts first.
    """
    observations = (
        _get_observations(bronze, "status")
        .groupBy("unique_key", "seen")
        .agg(F.min("status").alias("status"))
    )
    with_previous = _with_request_running_aggregates(
        observations, previous=RunningAggregate(F.max, F.struct("seen", "status"))
    )
    changes = with_previous.selectExpr(
        "unique_key", "seen", "status", "previous.status AS from_status"
    )
    return materialize(changes.filter("NOT status <=> from_status"))


def _with_request_running_aggregates(
    observations: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        observations,
        ["unique_key"],
        ["seen"],
        time_block(observations.sparkSession, "seen"),
        **aggregates
    )
