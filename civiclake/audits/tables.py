"""Single-table data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.parsing import safe_cast_sql
from civiclake.functions.wallclock import (
    day_of,
    in_extract_window,
    in_silver_window,
    time_of_day,
)
from civiclake.layers.silver import RECENCY_COLUMNS, get_latest_timestamps
from civiclake.operators.filters import filter_without_pushdown
from civiclake.schema import NULL_MARKER, TEXT, TIME


def day_window_gaps(records: DataFrame) -> DataFrame:
    """Count source records inside and outside the extract and silver time windows, per day."""
    created_times = records.selectExpr(
        f"{safe_cast_sql('created_date', TIME)} AS created"
    )
    in_extract = in_extract_window("created")
    in_silver = in_silver_window("created")
    by_day = filter_without_pushdown(created_times, F.isnotnull("created")).groupBy(
        day_of("created").alias("dt_reference")
    )
    return by_day.agg(
        F.count("*").alias("records"),
        F.count_if(in_extract).alias("in_extract"),
        F.count_if(in_silver).alias("in_silver"),
        F.count_if(in_extract & in_silver).alias("in_both"),
        F.count_if(time_of_day("created") == 0).alias("at_midnight"),
        F.count_if(~in_silver).alias("in_last_fraction"),
    )


def rerun_lookback(bronze: DataFrame) -> DataFrame:
    """Count each agency's closed requests by `days_after`, the days from creation to their latest update.

    A daily run reads each request only once. `settled_share`, the cumulative share of all requests that are closed
    and final by `days_after`, shows the lookback window reruns need. The agency's `open_requests` can still change:
    they are grouped in a row with null `days_after` and `settled_share`, and keep the other rows' share below 1.
    """
    last_updated_day = F.greatest(*map(day_of, RECENCY_COLUMNS))
    days_after = F.when(
        F.isnotnull("dt_closed"), F.datediff(last_updated_day, day_of("dt_created"))
    ).alias("days_after")
    counts = (
        get_latest_timestamps(bronze)
        .groupBy("cd_agency", days_after)
        .agg(F.count("*").alias("requests"))
    )
    agency_window = Window.partitionBy("cd_agency")
    is_open = F.isnull("days_after")
    cumulative_requests = F.sum("requests").over(
        agency_window.orderBy(F.asc_nulls_last("days_after"))
    )
    return counts.select(
        "*",
        F.when(
            ~is_open, cumulative_requests / F.sum("requests").over(agency_window)
        ).alias("settled_share"),
        F.sum(F.when(is_open, F.col("requests")).otherwise(0))
        .over(agency_window)
        .alias("open_requests"),
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Report exact duplicates, conflicting versions, null keys and keys spanning multiple days, per creation day."""
    versions = bronze.groupBy(*bronze.columns).agg(F.count("*").alias("copies"))
    key_day_counts = versions.groupBy(
        day_of("created_date").alias("dt_reference"), "unique_key"
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    # Each key has at most one row per day, so window partition size is bounded by the number of days.
    key_day_counts = key_day_counts.withColumn(
        "days", F.count("*").over(Window.partitionBy("unique_key"))
    )
    return key_day_counts.groupBy("dt_reference").agg(
        F.sum("copies").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.expr("sum(if(unique_key IS NULL, copies, 0)) AS null_key_rows"),
        F.count("unique_key").alias("distinct_keys"),
        F.expr("count(unique_key) FILTER (WHERE versions > 1) AS keys_with_versions"),
        F.expr("count(unique_key) FILTER (WHERE days > 1) AS keys_on_other_days"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus 'N/A' count, empty count and max length for strings.

    Counts all (column, value) pairs in a single scan, with partial aggregation before the shuffle.
    """
    string_casts = ", ".join(f"CAST({name} AS STRING)" for name in df.columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .count()
    )
    # Zero-count placeholders ensure one output row per column even when the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    profile = (
        value_counts.union(placeholders)
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.expr(f"sum(if(value = '{NULL_MARKER}', count, 0)) AS marker_count"),
            F.expr("sum(if(value = '', count, 0)) AS empty_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    column_names = ", ".join(f"'{name}'" for name in df.columns)
    is_text = ", ".join(str(column.dataType == TEXT) for column in df.schema)
    text_metrics = ("marker_count", "empty_count", "max_length")
    return profile.selectExpr(
        f"array({column_names})[position] AS column_name",
        "row_count",
        "null_count",
        "distinct_count",
        *(
            f"if(array({is_text})[position], {name}, NULL) AS {name}"
            for name in text_metrics
        ),
    )


def value_checks(silver: DataFrame) -> DataFrame:
    """Count rows per agency with implausible timestamps, statuses or coordinates that would distort gold metrics."""
    is_closed = "lower(trim(nm_status)) <=> 'closed'"
    checks = {
        "closed_before_created": "dt_closed < dt_created",
        "due_before_created": "dt_due < dt_created",
        "closed_without_time": f"{is_closed} AND dt_closed IS NULL",
        "time_without_closed": f"NOT ({is_closed}) AND dt_closed IS NOT NULL",
        "without_position": "vl_latitude IS NULL OR vl_longitude IS NULL OR (vl_latitude = 0 AND vl_longitude = 0)",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}") for name, condition in checks.items()
    ]
    return silver.groupBy("cd_agency").agg(F.count("*").alias("row_count"), *counts)
