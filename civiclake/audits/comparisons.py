"""Cross-layer comparisons that report missing records, stale records and pending changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import mean_hours, micros_to_close
from civiclake.functions.parsing import safe_cast_sql
from civiclake.functions.wallclock import day_of
from civiclake.layers.pages import parse_page_records
from civiclake.layers.silver import ID, get_latest_timestamps, get_latest_versions
from civiclake.operators.filters import filter_without_pushdown
from civiclake.operators.merge import merge, find_unmatched_rows, join_incoming
from civiclake.operators.tally import sum_by_key
from civiclake.schema import BIGINT, SILVER_NAMES, TIME
from civiclake.session import materialize


def layer_reconciliation(
    source: DataFrame, pages: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count the rows in each layer and the bronze keys missing from silver, per creation day.

    Helps detect incomplete, duplicated or unmerged days. Rows without a valid timestamp are grouped under a null day.
    """
    created_day_sql = (
        f"CAST({safe_cast_sql('created_date', TIME)} AS DATE) AS dt_reference"
    )
    id_day_counts = sum_by_key(
        ["id", "dt_reference"],
        bronze.selectExpr(
            "unique_key AS id",
            "CAST(created_date AS DATE) AS dt_reference",
            "1 AS bronze_rows",
        ),
        silver.selectExpr(
            f"{ID} AS id",
            "CAST(dt_created AS DATE) AS dt_reference",
            "1 AS silver_rows",
        ),
    )
    # Each id has at most one row per day, so window partition size is bounded by the number of days.
    id_day_counts = id_day_counts.withColumn(
        "in_silver", F.max("silver_rows").over(Window.partitionBy("id")) > 0
    )
    return sum_by_key(
        ["dt_reference"],
        source.selectExpr(created_day_sql, "1 AS source_records"),
        parse_page_records(pages, "created_date").selectExpr(
            created_day_sql, "1 AS landed_records"
        ),
        id_day_counts.selectExpr(
            "dt_reference",
            "bronze_rows",
            "silver_rows",
            "id IS NOT NULL AND bronze_rows > 0 AS bronze_keys",
            "id IS NOT NULL AND silver_rows > 0 AS silver_ids",
            "id IS NOT NULL AND NOT in_silver AS unmerged_keys",
        ),
    )


def source_silver_diff(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the ids that are 'missing' or 'stale' in silver or 'withdrawn' from the source, with the day to rerun.

    An id is up to date if any of its source records matches any of its silver rows on all three timestamps and status.
    """
    time_columns = {
        name: SILVER_NAMES[name]
        for name in ("created_date", "closed_date", "resolution_action_updated_date")
    }
    compare_columns = [ID, *time_columns.values(), "nm_status"]
    source_rows = source.selectExpr(
        f"{safe_cast_sql('unique_key', BIGINT)} AS {ID}",
        *(
            f"{safe_cast_sql(name, TIME)} AS {silver_name}"
            for name, silver_name in time_columns.items()
        ),
        "status AS nm_status",
        "1 AS in_source",
    )
    silver_rows = silver.filter(F.isnotnull(ID)).selectExpr(
        *compare_columns, "1 AS in_silver"
    )
    difference_sql = """CASE WHEN max(in_silver) = 0 THEN 'missing'
                         WHEN max(in_source) = 0 THEN 'withdrawn'
                         WHEN max(least(in_source, in_silver)) = 0 THEN 'stale' END"""
    by_id = sum_by_key(
        compare_columns,
        filter_without_pushdown(source_rows, F.isnotnull(ID)),
        silver_rows,
    ).groupBy(ID)
    classified = by_id.agg(
        F.expr(f"{difference_sql} AS difference"),
        F.min(day_of("dt_created")).alias("dt_reference"),
    )
    return classified.filter("difference IS NOT NULL")


def preview_silver_changes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the inserts and updates a bronze merge would apply to silver, listing each update's changed columns."""
    latest_versions = materialize(get_latest_versions(bronze))
    changed_columns_sql = ", ".join(
        f"if({name} <=> incoming.{name}, NULL, '{name}')"
        for name in SILVER_NAMES.values()
    )
    matched = join_incoming(silver, latest_versions, ID, "inner").selectExpr(
        ID,
        "'update' AS change_type",
        "CAST(dt_created AS DATE) AS old_day",
        "CAST(incoming.dt_created AS DATE) AS new_day",
        "nm_status AS old_status",
        "incoming.nm_status AS new_status",
        f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
    )
    inserts = find_unmatched_rows(silver, latest_versions, ID).selectExpr(
        ID,
        "'insert' AS change_type",
        "CAST(dt_created AS DATE) AS new_day",
        "nm_status AS new_status",
    )
    return filter_without_pushdown(matched, F.col("changed_columns") != "").unionByName(
        inserts, allowMissingColumns=True
    )


def gold_restatement(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare the request count and mean hours to close before and after a merge, per day and agency."""
    required_columns = [ID, "dt_created", "dt_closed", "nm_agency"]
    old = silver.select(*required_columns)
    new = merge(old, get_latest_timestamps(bronze).select(*required_columns), ID)
    combined = old.selectExpr("*", "'old' AS side").union(
        new.selectExpr("*", "'new' AS side")
    )
    metrics = combined.groupBy(
        day_of("dt_created").alias("dt_reference"), "nm_agency", "side"
    ).agg(
        F.count_distinct(ID).alias("requests"),
        mean_hours(micros_to_close()).alias("mean_hours"),
    )
    return metrics.groupBy("dt_reference", "nm_agency").agg(
        *(
            F.expr(f"max(if(side = '{side}', requests, 0)) AS {side}_requests")
            for side in ("old", "new")
        ),
        *(
            F.expr(f"max(if(side = '{side}', mean_hours, NULL)) AS {side}_mean_hours")
            for side in ("old", "new")
        ),
    )
