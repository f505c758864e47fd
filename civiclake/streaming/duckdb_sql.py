"""DuckDB reference queries for each stream's expected output after it has processed a whole dataset."""

from civiclake.layers.duckdb_sql import (
    HAS_KEY_AND_CREATED_DATE,
    LANDED_RECORDS,
    LATEST_VERSIONS,
    VERSION_COLUMNS,
    valid_records_sql,
    gold_metrics_sql,
    merge_silver_sql,
    latest_records_sql,
)
from civiclake.schema import SILVER_NAMES

BRONZE_WITH_LINEAGE = valid_records_sql(LANDED_RECORDS, "page_path", "record_index")

_VERSION_COMPARISON_CASES = " ".join(
    f"WHEN w.{name} IS DISTINCT FROM s.{name} THEN coalesce(w.{name} > s.{name}, s.{name} IS NULL)"
    for name in map(SILVER_NAMES.get, VERSION_COLUMNS)
)
_NORMALIZED_BRONZE = "SELECT * REPLACE (nullif(facility_type, 'N/A') AS facility_type) FROM bronze_requests"
SILVER_WITH_NEWER_VERSIONS = merge_silver_sql(
    latest_records_sql(f"{_NORMALIZED_BRONZE} WHERE {HAS_KEY_AND_CREATED_DATE}"),
    overwrite=f"CASE {_VERSION_COMPARISON_CASES} ELSE false END",
)

GOLD_FROM_LATEST_VERSIONS = gold_metrics_sql(LATEST_VERSIONS)

HOURLY_VOLUME = f"""
    SELECT date_trunc('hour', created_date) AS hour_start, borough, agency, count(DISTINCT unique_key) AS requests
    FROM bronze_requests WHERE {HAS_KEY_AND_CREATED_DATE} GROUP BY ALL"""

OVERDUE_REQUESTS = """
    SELECT unique_key, due AS due_date, first_closed, if(first_closed IS NULL, 'open', 'closed_late') AS state
    FROM (
        SELECT unique_key, max(due_date) AS due, min(closed_date) AS first_closed,
               max(max(created_date)) OVER () AS clock
        FROM bronze_requests WHERE unique_key IS NOT NULL GROUP BY unique_key)
    WHERE due < clock AND coalesce(first_closed > due, true)"""
