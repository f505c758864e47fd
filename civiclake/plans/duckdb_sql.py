"""Expected results of the batch job trial runs, as DuckDB SQL over a dataset's tables."""

from civiclake.layers.duckdb_sql import (
    HAS_KEY_AND_CREATED_DATE,
    IN_SILVER_WINDOW,
    LANDED_RECORDS,
    LATEST_VERSIONS,
    READABLE,
    EXTRACTABLE_RECORDS,
    VERSION_COLUMNS,
    valid_records_sql,
    gold_metrics_sql,
    merge_silver_sql,
    safe_cast_sql,
    latest_records_sql,
)
from civiclake.plans.queries import FIRST_SCHEDULED_DAY, TRIAL_DAY
from civiclake.schema import BIGINT, SILVER_NAMES

_DAY_LITERAL = f"DATE '{TRIAL_DAY}'"

DAY_RECORDS = (
    f"SELECT * FROM ({EXTRACTABLE_RECORDS}) WHERE created::DATE = {_DAY_LITERAL}"
)


def _daily_dedup_sql(bronze_sql: str, day_filter: str = "true") -> str:
    return latest_records_sql(
        f"SELECT * FROM ({bronze_sql}) WHERE {IN_SILVER_WINDOW} AND {day_filter}"
    )


def _merge_day_sql(bronze_sql: str) -> str:
    return merge_silver_sql(
        _daily_dedup_sql(bronze_sql, f"created_date::DATE = {_DAY_LITERAL}")
    )


def _day_gold_sql(silver_sql: str) -> str:
    return gold_metrics_sql(
        f"SELECT * FROM ({silver_sql}) WHERE dt_created::DATE = {_DAY_LITERAL}"
    )


RESUMED_PAGES = f"""
    SELECT position // 100 * 100 AS page_offset, count(*) AS record_count,
           min(created) AS first_created, max(created) AS last_created, position >= 100 AS resumed
    FROM (SELECT created, row_number() OVER (ORDER BY created) - 1 AS position FROM ({DAY_RECORDS}))
    GROUP BY ALL"""

RELANDED_DAYS = f"""
    SELECT date_reference, old_pages, (coalesce(records, 0) + 999) // 1000 AS new_pages,
           coalesce(records, 0) AS record_count
    FROM (SELECT date_reference, count(*) AS old_pages FROM landed_pages GROUP BY ALL)
    LEFT JOIN (SELECT created::DATE AS date_reference, count(*) AS records FROM ({EXTRACTABLE_RECORDS}) GROUP BY ALL)
    USING (date_reference)"""

BRONZE_FROM_PAGES = valid_records_sql(LANDED_RECORDS)

BRONZE_WITH_DAY_APPENDED = f"""
    SELECT * FROM bronze_requests
    UNION ALL {valid_records_sql(f"SELECT * FROM ({LANDED_RECORDS}) WHERE date_reference = {_DAY_LITERAL}")}"""

BRONZE_RELOADED = f"""
    WITH whole AS (SELECT date_reference FROM landed_pages GROUP BY ALL HAVING bool_and({READABLE}))
    SELECT * FROM bronze_requests ANTI JOIN whole ON created_date::DATE = date_reference
    UNION ALL
    SELECT * EXCLUDE (date_reference) FROM ({valid_records_sql(LANDED_RECORDS, "date_reference")})
    WHERE created_date::DATE = date_reference AND date_reference IN (FROM whole)"""

BRONZE_COMPACTED = "SELECT DISTINCT * FROM bronze_requests"

SILVER_WITH_DAY_MERGED = _merge_day_sql("FROM bronze_requests")
SILVER_WITH_ALL_MERGED = merge_silver_sql(_daily_dedup_sql("FROM bronze_requests"))
SILVER_REBUILT = f"SELECT *, NULL::TIMESTAMPTZ AS dt_process FROM ({LATEST_VERSIONS})"

SILVER_WITHOUT_WITHDRAWN = f"""
    SELECT * FROM silver_requests
    WHERE id_service_request IS NULL
       OR id_service_request IN (SELECT {safe_cast_sql("unique_key", BIGINT)} FROM source_requests)"""

_NEWEST_FIRST = ", ".join(
    f"{SILVER_NAMES[name]} DESC NULLS LAST" for name in VERSION_COLUMNS
)
SILVER_REPAIRED = f"""
    SELECT * FROM silver_requests WHERE id_service_request IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_service_request ORDER BY {_NEWEST_FIRST}, dt_process DESC) = 1"""

_SILVER_WITH_FAILURES = """
    SELECT *, id_service_request IS NULL AS no_id,
           count(id_service_request) OVER (PARTITION BY id_service_request) > 1 AS repeated
    FROM silver_requests"""

KEY_TEST_RESULTS = f"""
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'not_null' AS test_name, count(*) AS tested_rows,
               count(*) FILTER (no_id) AS failures, count(*) FILTER (no_id) AS failing_rows
        FROM ({_SILVER_WITH_FAILURES})
        UNION ALL
        SELECT 'unique', count(*), count(DISTINCT id_service_request) FILTER (repeated), count(*) FILTER (repeated)
        FROM ({_SILVER_WITH_FAILURES}))"""

GOLD_OF_ALL_DAYS = gold_metrics_sql("FROM silver_requests")
GOLD_OF_DAY = _day_gold_sql("FROM silver_requests")
GOLD_AFTER_DAILY_RUN = _day_gold_sql(
    _merge_day_sql(
        f"SELECT * FROM bronze_requests UNION ALL {valid_records_sql(DAY_RECORDS)}"
    )
)
GOLD_AFTER_CATCH_UP = gold_metrics_sql(
    _daily_dedup_sql(
        valid_records_sql(EXTRACTABLE_RECORDS),
        f"created_date >= '{FIRST_SCHEDULED_DAY}'",
    )
)
GOLD_AFTER_REFRESH = gold_metrics_sql(SILVER_WITH_DAY_MERGED)
GOLD_FROM_PAGES = gold_metrics_sql(_daily_dedup_sql(BRONZE_FROM_PAGES))

GOLD_AFTER_MODELS_RUN = f"""
    SELECT * FROM ({GOLD_OF_ALL_DAYS}) WHERE dt_reference <> {_DAY_LITERAL}
    UNION ALL {_day_gold_sql(SILVER_WITH_DAY_MERGED)}"""

GOLD_OF_LATE_UPDATES = f"""
    WITH updates AS MATERIALIZED (
        SELECT v.* FROM ({latest_records_sql(f"SELECT * FROM ({valid_records_sql('FROM source_requests')}) WHERE {HAS_KEY_AND_CREATED_DATE}")}) v
        JOIN (SELECT id_service_request, max(dt_resolution_action_updated) AS known FROM silver_requests GROUP BY ALL)
        USING (id_service_request)
        WHERE dt_resolution_action_updated > coalesce(known, '-infinity')),
    touched AS (
        SELECT dt_created::DATE FROM updates
        UNION SELECT dt_created::DATE FROM silver_requests SEMI JOIN updates USING (id_service_request))
    {gold_metrics_sql(f"SELECT * FROM ({merge_silver_sql('FROM updates')}) WHERE dt_created::DATE IN (FROM touched)")}"""

PUBLISH_DECISIONS = f"""
    WITH tested AS (
        SELECT dt_created::DATE AS dt_reference, count(*) AS silver_rows, count(*) FILTER (no_id) AS null_id_rows,
               count(*) FILTER (repeated) AS repeated_id_rows, NOT bool_or(no_id OR repeated) AS published
        FROM ({_SILVER_WITH_FAILURES}) GROUP BY ALL)
    SELECT tested.*, count(gold.dt_reference) AS gold_rows,
           coalesce(sum(qt_service_requests), 0)::BIGINT AS gold_requests
    FROM tested LEFT JOIN ({GOLD_OF_ALL_DAYS}) gold ON tested.dt_reference = gold.dt_reference AND published
    GROUP BY ALL"""

# A rerun overwrites the first run's output, except that the row with a null id is inserted again.
_SILVER_AFTER_TWO_RUNS = f"""
    SELECT id_service_request, dt_created FROM ({SILVER_WITH_DAY_MERGED})
    UNION ALL
    SELECT id_service_request, dt_created
    FROM ({_daily_dedup_sql("FROM bronze_requests", f"created_date::DATE = {_DAY_LITERAL}")})
    WHERE id_service_request IS NULL"""

LAYER_COUNTS_AFTER_TWO_RUNS = f"""
    SELECT 'bronze' AS layer, created_date::DATE AS dt_reference, count(*) AS row_count,
           count(DISTINCT unique_key) AS requests
    FROM bronze_requests GROUP BY dt_reference
    UNION ALL
    SELECT 'silver', dt_created::DATE AS day, count(*), count(DISTINCT id_service_request)
    FROM ({_SILVER_AFTER_TWO_RUNS}) GROUP BY day
    UNION ALL
    SELECT 'gold', dt_reference, count(*), sum(qt_service_requests)::BIGINT
    FROM ({GOLD_AFTER_MODELS_RUN}) GROUP BY dt_reference"""
