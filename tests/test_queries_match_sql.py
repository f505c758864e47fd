"""Compare every query that has an exact expected result with its DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from civiclake.audits import duckdb_sql as audits
from civiclake.catalog import QUERIES
from civiclake.layers import duckdb_sql as layers
from civiclake.plans import duckdb_sql as plans
from civiclake.reports import duckdb_sql as reports
from civiclake.streaming import duckdb_sql as streaming
from tests.builders import write_snapshot
from tests.compare import assert_matches_sql, mask_process_time
from tests.odd_snapshot import write_edge_case_snapshot

REFERENCE_SQL = {
    "daily_run": plans.GOLD_AFTER_DAILY_RUN,
    "catchup_run": plans.GOLD_AFTER_CATCH_UP,
    "models_run": plans.GOLD_AFTER_MODELS_RUN,
    "rebuild_from_pages": plans.GOLD_FROM_PAGES,
    "raw_ingest_resume": plans.RESUMED_PAGES,
    "raw_reland_days": plans.RELANDED_DAYS,
    "bronze_ingest": plans.BRONZE_WITH_DAY_APPENDED,
    "bronze_backfill": plans.BRONZE_FROM_PAGES,
    "bronze_reload_days": plans.BRONZE_RELOADED,
    "bronze_compaction": plans.BRONZE_COMPACTED,
    "silver_merge": plans.SILVER_WITH_DAY_MERGED,
    "silver_backfill": plans.SILVER_WITH_ALL_MERGED,
    "silver_full_refresh": plans.SILVER_REBUILT,
    "silver_key_repair": plans.SILVER_REPAIRED,
    "silver_key_tests": plans.KEY_TEST_RESULTS,
    "silver_withdrawals": plans.SILVER_WITHOUT_WITHDRAWN,
    "late_update_refresh": plans.GOLD_OF_LATE_UPDATES,
    "gold_daily_metrics": plans.GOLD_OF_DAY,
    "gold_backfill": plans.GOLD_OF_ALL_DAYS,
    "gold_incremental_refresh": plans.GOLD_AFTER_REFRESH,
    "gated_gold_publish": plans.PUBLISH_DECISIONS,
    "layer_catalog_tables": plans.LAYER_COUNTS_AFTER_TWO_RUNS,
    "stream_bronze_ingest": streaming.BRONZE_WITH_LINEAGE,
    "stream_silver_merge": streaming.SILVER_WITH_NEWER_VERSIONS,
    "stream_gold_refresh": streaming.GOLD_FROM_LATEST_VERSIONS,
    "stream_hourly_volume": streaming.HOURLY_VOLUME,
    "stream_overdue_requests": streaming.OVERDUE_REQUESTS,
    "landed_records_scan": layers.LANDED_RECORDS,
    "location_decode": layers.DECODED_LOCATIONS,
    "bronze_projection": layers.TYPED_SOURCE,
    "bronze_rejects": layers.REJECTED_VALUES,
    "null_marker_cleanup": layers.BRONZE_WITHOUT_MARKERS,
    "request_durations": layers.REQUEST_DURATIONS,
    "landed_page_audit": audits.PAGE_AUDIT,
    "landed_schema_drift": audits.SCHEMA_DRIFT,
    "landed_page_overlap": audits.PAGE_OVERLAP,
    "bronze_load_preview": audits.LOAD_PREVIEW,
    "rerun_lookback": audits.RERUN_LOOKBACK,
    "day_window_gaps": audits.DAY_WINDOW_GAPS,
    "bronze_duplicate_audit": audits.DUPLICATE_AUDIT,
    "bronze_column_profile": audits.COLUMN_PROFILE,
    "silver_key_failures": audits.FAILING_IDS,
    "declared_data_tests": audits.LAYER_TEST_RESULTS,
    "silver_value_checks": audits.VALUE_CHECKS,
    "layer_reconciliation": audits.LAYER_RECONCILIATION,
    "source_silver_diff": audits.SOURCE_SILVER_DIFF,
    "silver_change_feed": audits.CHANGE_FEED,
    "gold_restatement": audits.GOLD_RESTATEMENT,
    "gold_period_rollup": reports.PERIOD_ROLLUP,
    "gold_dimension_totals": reports.DIMENSION_TOTALS,
    "top_complaints_by_borough": reports.TOP_COMPLAINTS,
    "rolling_week_trend": reports.ROLLING_WEEK_TREND,
    "channel_mix": reports.CHANNEL_MIX,
    "hour_of_week_profile": reports.HOUR_OF_WEEK_PROFILE,
    "volume_spikes": reports.VOLUME_SPIKES,
    "resolution_percentiles": reports.RESOLUTION_PERCENTILES,
    "board_service_gap": reports.BOARD_SERVICE_GAP,
    "closure_curve": reports.CLOSURE_CURVE,
    "open_backlog_daily": reports.OPEN_BACKLOG,
    "backlog_aging": reports.BACKLOG_AGING,
    "due_date_compliance": reports.DUE_DATE_COMPLIANCE,
    "request_status_history": reports.STATUS_HISTORY,
    "status_transitions": reports.STATUS_TRANSITIONS,
    "agency_handoffs": reports.AGENCY_HANDOFFS,
    "repeat_complaint_episodes": reports.COMPLAINT_EPISODES,
    "recurrence_after_close": reports.RECURRENCE_AFTER_CLOSE,
    "nearby_duplicate_reports": reports.NEARBY_DUPLICATES,
    "incident_clusters": reports.INCIDENT_CLUSTERS,
    "borough_from_zip": reports.BOROUGH_FROM_ZIP,
    "grid_density": reports.GRID_DENSITY,
    "hotspot_regions": reports.HOTSPOT_REGIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_root, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""
    snapshots = {
        "sample": f"{sample_root}/sf0.01",
        "odd": write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, tables: str) -> None:
        start_time = datetime.now(UTC)
        result_df = QUERIES[name](spark, snapshots[tables])
        if "dt_process" in result_df.columns:
            result_df = mask_process_time(result_df, start_time)
        assert_matches_sql(result_df, REFERENCE_SQL[name], snapshots[tables])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", ["nearby_duplicate_reports", "incident_clusters", "hotspot_regions"]
)
def test_query_matches_reference_sql_with_many_shuffle_partitions(
    spark, sample_root, name
):
    session = spark.newSession()
    folder = f"{sample_root}/sf0.01"
    session.conf.set("spark.sql.shuffle.partitions", 200)
    assert_matches_sql(QUERIES[name](session, folder), REFERENCE_SQL[name], folder)


def test_only_queries_without_exact_expected_result_lack_reference_sql():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == {
        "raw_ingest",
        "bronze_schema_evolution",
        "request_star_schema",
        "resolution_outcome_groups",
        "approx_distinct_requests",
        "approx_resolution_percentiles",
        "approx_frequent_addresses",
        "resolution_time_model",
        "agency_routing_model",
        "overdue_risk_model",
        "daily_volume_forecast",
        "service_zones",
    }
