"""Measures shared across jobs. Durations are summed exactly, so means do not depend on row order."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from civiclake.functions.wallclock import HOUR, micros_between


def micros_to_close() -> Column:
    """Return a silver row's time to close in microseconds: null if open, negative if closed before creation."""
    return micros_between("dt_created", "dt_closed")


def total_micros(micros: Column) -> Column:
    """Sum durations as decimals, since a 64-bit integer overflows at a few hundred thousand years."""
    return F.sum(micros.cast("decimal(20,0)"))


def mean_hours_from_total(micros_sum: Column, row_count: Column) -> Column:
    """Compute mean hours from a sum of microseconds and a row count; null if the count is zero."""
    return F.try_divide(micros_sum.cast("double"), row_count) / HOUR


def mean_hours(micros: Column) -> Column:
    """Aggregate durations to their mean in hours, skipping nulls."""
    return mean_hours_from_total(total_micros(micros), F.count(micros))


def share_within(count_col: str, *keys: str) -> Column:
    """Return each aggregated row's share of the `count_col` total over a window partitioned by `keys`."""
    return F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return F.expr(
        f"min(struct(-{count_col}, {value_col} AS value)) FILTER (WHERE {value_col} IS NOT NULL)"
    )["value"]
