"""Arithmetic on local wall-clock timestamps (TIMESTAMP_NTZ).

Every day has 24 hours. Values are never converted to time zone-aware timestamps, so results do not
depend on the session time zone or its daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit used throughout this module.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def epoch_micros(time: str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00 in wall-clock time."""
    return micros_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", time)


def day_of(time: str) -> Column:
    """Return the timestamp's calendar date."""
    return F.expr(f"CAST({time} AS DATE)")


def week_of(time: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(day_of(time), "week")


def month_of(time: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def truncate_to_hour(time: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(f"{_midnight_sql(time)} + make_dt_interval(0, hour({time}))")


def time_of_day(time: str) -> Column:
    """Return the microseconds since midnight."""
    return micros_between(_midnight_sql(time), time)


def in_extract_window(time: str) -> Column:
    """The part of a day that is asked of the source: after 00:00:00, through 23:59:59.999."""
    return time_of_day(time).between(1, DAY - MILLISECOND)


def in_silver_window(time: str) -> Column:
    """Check whether the timestamp is in the daily silver merge window: 00:00:00 through 23:59:59.000."""
    return time_of_day(time) <= DAY - SECOND


def explode_periods(time: str, *period_types: str) -> Column:
    """Generate a (period_type, period_start) row for each requested type: 'day', 'week' or 'month'."""
    start_fns = {"day": day_of, "week": week_of, "month": month_of}
    periods = [
        F.struct(
            F.lit(grain).alias("period_type"),
            start_fns[grain](time).alias("period_start"),
        )
        for grain in period_types
    ]
    return F.inline(F.array(*periods))


def _midnight_sql(time: str) -> str:
    return f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ)"
