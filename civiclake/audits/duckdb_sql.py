"""DuckDB SQL equivalents of the audit queries, run against a dataset's tables."""

from civiclake.layers.duckdb_sql import (
    IN_EXTRACT_WINDOW,
    LANDED_VALIDATION_ERRORS,
    LANDED_JSON,
    LANDED_RECORDS,
    MEAN_HOURS,
    LATEST_VERSIONS,
    READABLE,
    SOURCE_WITH_CREATED_TIME,
    merge_silver_sql,
    safe_cast_sql,
)
from civiclake.schema import (
    BIGINT,
    BRONZE_COLUMNS,
    RECORD_FIELDS,
    SILVER_NAMES,
    TEXT_COLUMNS,
    TIME,
)

PAGE_AUDIT = f"""
    SELECT page_path, date_reference, page_offset, {READABLE} AS readable,
           CASE WHEN readable THEN json_array_length(body)::BIGINT END AS record_count,
           coalesce(max(modified_at) OVER lower > modified_at, false) AS stale,
           page_offset - coalesce(max(page_offset) OVER lower + 100, 0) AS offset_gap
    FROM landed_pages
    WINDOW lower AS (PARTITION BY date_reference ORDER BY page_offset
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SCHEMA_DRIFT = f"""
    WITH landed AS MATERIALIZED ({LANDED_JSON}),
    days AS (SELECT date_reference, count(*) AS records FROM landed GROUP BY ALL),
    fields AS (
        SELECT date_reference, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
        FROM landed
        UNION ALL
        SELECT date_reference, unnest({list(RECORD_FIELDS)}), 'NULL' FROM days)
    SELECT *, CASE WHEN NOT declared THEN 'unknown' WHEN filled = 0 THEN 'missing' ELSE 'ok' END AS state FROM (
        SELECT date_reference, field_name, field_name IN {RECORD_FIELDS} AS declared, records,
               count(*) FILTER (kind <> 'NULL') AS filled
        FROM fields JOIN days USING (date_reference) GROUP BY ALL)"""

PAGE_OVERLAP = f"""
    SELECT unique_key, count(*) AS copies, count(DISTINCT page_path) AS page_count,
           count(DISTINCT date_reference) AS folder_count, min(date_reference) AS first_folder,
           max(date_reference) AS last_folder, count(DISTINCT status) AS status_count
    FROM ({LANDED_RECORDS}) WHERE unique_key IS NOT NULL GROUP BY ALL HAVING copies > 1"""

LOAD_PREVIEW = f"""
    SELECT date_reference, outcome, count(*) AS entries, min(page_offset) AS first_offset,
           count(*) / sum(count(*)) OVER (PARTITION BY date_reference) AS share
    FROM landed_pages JOIN (
        SELECT page_path, if(faults = '', 'loaded', faults) AS outcome FROM ({LANDED_VALIDATION_ERRORS})
        UNION ALL
        SELECT page_path, 'unreadable_page' FROM landed_pages WHERE NOT {READABLE}) USING (page_path)
    GROUP BY date_reference, outcome"""

RERUN_LOOKBACK = f"""
    SELECT cd_agency, days_after, count(*) AS requests,
           max(share) FILTER (days_after IS NOT NULL) AS settled_share, max(open_requests) AS open_requests
    FROM (
        SELECT cd_agency, count(*) FILTER (dt_closed IS NULL) OVER (PARTITION BY cd_agency) AS open_requests,
               if(dt_closed IS NULL, NULL,
                  greatest(dt_created, dt_resolution_action_updated, dt_closed)::DATE - dt_created::DATE)::INT
                   AS days_after,
               cume_dist() OVER (PARTITION BY cd_agency ORDER BY days_after NULLS LAST) AS share
        FROM ({LATEST_VERSIONS}))
    GROUP BY ALL"""


def _test_result_sql(table: str, column: str, test: str) -> str:
    failure_conditions = {
        "not_null": f"{column} IS NULL",
        "unique": f"count({column}) OVER (PARTITION BY {column}) > 1",
        "accepted_values": f"{column} NOT IN ('Open', 'Assigned', 'In Progress', 'Pending', 'Closed')",
        "relationships": f"{column} IS NOT NULL AND NOT EXISTS (FROM bronze_requests WHERE unique_key = {column})",
    }
    count_arg = "DISTINCT value" if test in ("unique", "accepted_values") else "*"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name, count(*) AS tested_rows,
               count({count_arg}) FILTER (fails) AS failures, count(*) FILTER (fails) AS failing_rows,
               failures = 0 AS passed
        FROM (SELECT {column} AS value, {failure_conditions[test]} AS fails FROM {table})"""


LAYER_TEST_RESULTS = " UNION ALL ".join(
    _test_result_sql(table, column, test)
    for table, column, tests in [
        ("source_requests", "unique_key", ["unique", "not_null"]),
        ("bronze_requests", "unique_key", ["unique", "not_null"]),
        ("bronze_requests", "created_date", ["not_null"]),
        (
            "silver_requests",
            "id_service_request",
            ["unique", "not_null", "relationships"],
        ),
        ("silver_requests", "dt_created", ["not_null"]),
        ("silver_requests", "nm_status", ["accepted_values"]),
    ]
    for test in tests
)

FAILING_IDS = """
    SELECT id_service_request, count(*) AS copies, if(id_service_request IS NULL, 'not_null', 'unique') AS test_name
    FROM silver_requests GROUP BY id_service_request HAVING id_service_request IS NULL OR copies > 1"""

DAY_WINDOW_GAPS = f"""
    SELECT created::DATE AS dt_reference, count(*) AS records,
           count(*) FILTER ({IN_EXTRACT_WINDOW}) AS in_extract,
           count(*) FILTER (created::TIME <= '23:59:59') AS in_silver,
           count(*) FILTER (created::TIME > '00:00:00' AND created::TIME <= '23:59:59') AS in_both,
           count(*) FILTER (created::TIME = '00:00:00') AS at_midnight,
           count(*) FILTER (created::TIME > '23:59:59') AS in_last_fraction
    FROM ({SOURCE_WITH_CREATED_TIME}) WHERE created IS NOT NULL GROUP BY ALL"""

DUPLICATE_AUDIT = """
    WITH versions AS (SELECT *, created_date::DATE AS day, count(*) AS copies FROM bronze_requests GROUP BY ALL),
    marked AS (
        SELECT *, count(*) OVER (PARTITION BY unique_key, day) AS on_day,
               count(*) OVER (PARTITION BY unique_key) AS in_all
        FROM versions)
    SELECT day AS dt_reference, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
           coalesce(sum(copies) FILTER (unique_key IS NULL), 0)::BIGINT AS null_key_rows,
           count(DISTINCT unique_key) AS distinct_keys,
           count(DISTINCT unique_key) FILTER (on_day > 1) AS keys_with_versions,
           count(DISTINCT unique_key) FILTER (in_all > on_day) AS keys_on_other_days
    FROM marked GROUP BY ALL"""


def _column_profile_sql(name: str) -> str:
    marker_count = "NULL"
    empty_count = "NULL"
    max_length = "NULL"
    if name in TEXT_COLUMNS:
        marker_count = f"count(*) FILTER ({name} = 'N/A')"
        empty_count = f"count(*) FILTER ({name} = '')"
        max_length = f"max(length({name}))"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, ({marker_count})::BIGINT AS marker_count,
           ({empty_count})::BIGINT AS empty_count, ({max_length})::INT AS max_length
    FROM bronze_requests"""


COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, BRONZE_COLUMNS))

VALUE_CHECKS = """
    SELECT cd_agency, count(*) AS row_count,
           count(*) FILTER (dt_closed < dt_created) AS closed_before_created,
           count(*) FILTER (dt_due < dt_created) AS due_before_created,
           count(*) FILTER (closed AND dt_closed IS NULL) AS closed_without_time,
           count(dt_closed) FILTER (NOT closed) AS time_without_closed,
           count(*) FILTER (coalesce(abs(vl_latitude) + abs(vl_longitude), 0) = 0) AS without_position
    FROM (SELECT *, coalesce(lower(trim(nm_status, ' ')) = 'closed', false) AS closed FROM silver_requests)
    GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
    WITH layers AS (
        SELECT 'source' AS layer, created, NULL::BIGINT AS id FROM ({SOURCE_WITH_CREATED_TIME})
        UNION ALL SELECT 'landed', {safe_cast_sql("created_date", TIME)}, NULL FROM ({LANDED_RECORDS})
        UNION ALL SELECT 'bronze', created_date, unique_key FROM bronze_requests
        UNION ALL SELECT 'silver', dt_created, id_service_request FROM silver_requests)
    SELECT created::DATE AS dt_reference,
           count(*) FILTER (layer = 'source') AS source_records, count(*) FILTER (layer = 'landed') AS landed_records,
           count(*) FILTER (layer = 'bronze') AS bronze_rows, count(*) FILTER (layer = 'silver') AS silver_rows,
           count(DISTINCT id) FILTER (layer = 'bronze') AS bronze_keys,
           count(DISTINCT id) FILTER (layer = 'silver') AS silver_ids,
           count(DISTINCT id) FILTER (id_service_request IS NULL) AS unmerged_keys
    FROM layers LEFT JOIN (SELECT DISTINCT id_service_request FROM silver_requests) ON id = id_service_request
    GROUP BY ALL"""

SOURCE_SILVER_DIFF = f"""
    WITH offered AS (
        SELECT {safe_cast_sql("unique_key", BIGINT)} AS id, {safe_cast_sql("created_date", TIME)} AS created,
               {safe_cast_sql("closed_date", TIME)}, {safe_cast_sql("resolution_action_updated_date", TIME)}, status
        FROM source_requests WHERE id IS NOT NULL),
    held AS (
        SELECT id_service_request AS id, dt_created, dt_closed, dt_resolution_action_updated, nm_status
        FROM silver_requests WHERE id IS NOT NULL)
    SELECT id AS id_service_request,
           CASE WHEN id NOT IN (SELECT id FROM held) THEN 'missing'
                WHEN id NOT IN (SELECT id FROM offered) THEN 'withdrawn' ELSE 'stale' END AS difference,
           min(created)::DATE AS dt_reference
    FROM (FROM offered UNION ALL FROM held) ANTI JOIN (FROM offered INTERSECT FROM held) USING (id)
    GROUP BY id"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{n} IS DISTINCT FROM w.{n} THEN '{n}' END"
    for n in SILVER_NAMES.values()
)
CHANGE_FEED = f"""
    SELECT w.id_service_request, if(s.id_service_request IS NULL, 'insert', 'update') AS change_type,
           s.dt_created::DATE AS old_day, w.dt_created::DATE AS new_day,
           s.nm_status AS old_status, w.nm_status AS new_status,
           if(s.id_service_request IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMNS_SQL})) AS changed_columns
    FROM ({LATEST_VERSIONS}) w LEFT JOIN silver_requests s ON s.id_service_request = w.id_service_request
    WHERE changed_columns IS DISTINCT FROM ''"""


def _agency_metrics_sql(silver_sql: str) -> str:
    return f"""
        SELECT dt_created::DATE AS day, nm_agency, count(DISTINCT id_service_request) AS requests, {MEAN_HOURS} AS hours
        FROM ({silver_sql}) GROUP BY ALL"""


GOLD_RESTATEMENT = f"""
    SELECT coalesce(o.day, n.day) AS dt_reference, coalesce(o.nm_agency, n.nm_agency) AS nm_agency,
           coalesce(o.requests, 0) AS old_requests, coalesce(n.requests, 0) AS new_requests,
           o.hours AS old_mean_hours, n.hours AS new_mean_hours
    FROM ({_agency_metrics_sql("FROM silver_requests")}) o FULL JOIN ({_agency_metrics_sql(merge_silver_sql(LATEST_VERSIONS))}) n
    ON o.day = n.day AND o.nm_agency IS NOT DISTINCT FROM n.nm_agency"""
