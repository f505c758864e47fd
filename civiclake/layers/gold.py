"""Gold layer: daily request counts and time-to-close metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import mean_hours, micros_to_close
from civiclake.functions.wallclock import HOUR, day_of
from civiclake.layers.silver import ID
from civiclake.schema import GOLD_DIMENSIONS, MEAN_HOURS, REQUEST_COUNT


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Compute mean hours to close and distinct request counts by creation day and the gold dimensions.

    Open requests are counted but excluded from the mean. Spark shuffles a distinct count by id before
    the final aggregation, so it scales to groups of any size.
    """
    return silver.groupBy(
        day_of("dt_created").alias("dt_reference"), *GOLD_DIMENSIONS
    ).agg(
        mean_hours(micros_to_close()).alias(MEAN_HOURS),
        F.count_distinct(ID).alias(REQUEST_COUNT),
    )


def request_durations(silver: DataFrame) -> DataFrame:
    """Return the row-level hours from creation to closing that the daily mean is based on."""
    return silver.select(
        ID,
        day_of("dt_created").alias("dt_reference"),
        "nm_agency",
        "nm_complaint_type",
        "nm_status",
        (micros_to_close() / HOUR).alias("vl_hours_to_close"),
    )
