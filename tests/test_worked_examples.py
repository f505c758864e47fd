"""Check audits and reports against hand-computed results, independent of their reference SQL. The rows are synthetic."""

from datetime import UTC, timedelta

import pytest

from civiclake.catalog import QUERIES
from civiclake.reports.places import X_COLUMN, Y_COLUMN
from tests.builders import (
    DAY,
    EVE,
    NEXT_DAY,
    at,
    bronze_row,
    make_page,
    make_record,
    silver_row,
    values,
    write_snapshot,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_snapshot(tmp_path, **tables)
    )


def make_request_version(key, action_time, status):
    return bronze_row(
        key,
        "08:00",
        resolution_action_updated_date=action_time and at(action_time),
        status=status,
    )


REQUEST_VERSIONS = [
    make_request_version(1, None, "Open"),
    make_request_version(1, "09:00", "Open"),
    *[
        make_request_version(1, "10:00", "Closed"),
        make_request_version(1, "10:00", "Pending"),
    ]
    * 2,
    make_request_version(1, "11:00", "Open"),
    make_request_version(1, "15:00", "Closed"),
    make_request_version(2, "09:00", "Open"),
    make_request_version(2, "10:00", None),
    make_request_version(2, "12:00", "open"),
    make_request_version(None, "09:00", "Open"),
    {"unique_key": 3, "status": "Open"},
]


def test_status_history_merges_consecutive_duplicates_breaks_ties_and_allows_reopening(
    result,
):
    assert values(result("request_status_history", bronze=REQUEST_VERSIONS)) == [
        (1, 1, "Open", at("08:00"), at("10:00")),
        (1, 2, "Closed", at("10:00"), at("11:00")),
        (1, 3, "Open", at("11:00"), at("15:00")),
        (1, 4, "Closed", at("15:00"), None),
        (2, 1, "Open", at("09:00"), at("12:00")),
        (2, 2, "open", at("12:00"), None),
    ]


def test_status_transitions_count_all_occurrences_and_distinct_requests(result):
    assert values(result("status_transitions", bronze=REQUEST_VERSIONS)) == [
        ("Closed", "Open", 1, 1, 1.0, 1.0),
        ("Open", "Closed", 2, 1, 3.0, 2 / 3),
        ("Open", "open", 1, 1, 3.0, 1 / 3),
    ]


def test_closure_curve_censors_open_requests_at_last_observation(result):
    close_times = [
        at("09:59:59", NEXT_DAY),
        at("10:00", NEXT_DAY),
        at("10:00", DAY + timedelta(days=5)),
        at("09:00"),
    ]
    open_row = silver_row(None, dt_process=at("12:00", NEXT_DAY).replace(tzinfo=UTC))
    curve_df = result(
        "closure_curve",
        silver=[*(silver_row(1, dt_closed=time) for time in close_times), open_row],
    )
    actual = values(curve_df, "age_days", "at_risk", "closed", "round(still_open, 9)")
    assert actual == [(0, 4, 1, 0.75), (1, 3, 1, 0.5), (5, 1, 1, 0.0)]


def test_rerun_lookback_does_not_count_open_requests_as_settled(result):
    closed_row = bronze_row(9, closed_date=at("10:00", DAY + timedelta(days=30)))
    lookback_df = result(
        "rerun_lookback", bronze=[*map(bronze_row, range(10)), closed_row]
    )
    assert values(lookback_df.drop("cd_agency")) == [
        (None, 9, None, 9),
        (30, 1, 0.1, 9),
    ]


def test_totals_count_distinct_ids_and_distinguish_subtotals_from_null_values(result):
    rows = [
        *[silver_row(1, nm_agency="A", dt_closed=at("14:00"))] * 2,
        silver_row(1, dt_closed=at("08:00")),
    ]
    totals_df = result(
        "gold_dimension_totals", silver=[*rows, silver_row(None), silver_row(2)]
    )
    assert totals_df.count() == 16 * 2 + 16
    actual = values(
        totals_df.filter("total_level IN (15, 31)"),
        "total_level",
        "nm_agency",
        *totals_df.columns[-2:]
    )
    assert actual == [(15, None, 2, -2.0), (15, "A", 1, 4.0), (31, None, 2, 2.0)]


def test_restatement_moves_all_duplicates_of_request_to_new_day(result):
    silver_rows = [
        *[silver_row(1, day=EVE, dt_closed=at("11:00", EVE))] * 2,
        silver_row(None, day=NEXT_DAY),
    ]
    bronze_rows = [
        bronze_row(1, closed_date=at("14:00")),
        bronze_row(2, closed_date=at("11:00")),
        bronze_row(None),
    ]
    assert values(
        result("gold_restatement", bronze=bronze_rows, silver=silver_rows).drop(
            "nm_agency"
        )
    ) == [
        (EVE, 1, 0, 1.0, None),
        (DAY, 0, 2, None, 3.0),
        (NEXT_DAY, 0, 0, None, None),
    ]


def test_change_feed_lists_inserts_and_each_updated_row(result):
    silver_rows = [
        silver_row(1),
        *[silver_row(2, day=EVE, nm_status="Open")] * 2,
        silver_row(2),
        silver_row(4),
    ]
    bronze_rows = [
        bronze_row(1, facility_type="N/A"),
        bronze_row(2),
        bronze_row(2, "09:00"),
        bronze_row(3),
    ]
    assert values(
        result(
            "silver_change_feed",
            bronze=[*bronze_rows, {"unique_key": 5}],
            silver=silver_rows,
        )
    ) == [
        *[(2, "update", EVE, DAY, "Open", None, "dt_created,nm_status")] * 2,
        (3, "insert", None, DAY, None, None, None),
    ]


def test_request_is_not_stale_if_any_source_and_silver_rows_match(result):
    source_records = [
        make_record(1, closed_date="never"),
        make_record(1, status="Open"),
        make_record("02", status=""),
        make_record(3),
        make_record("x"),
    ]
    silver_rows = [
        silver_row(1),
        silver_row(2),
        silver_row(2, day=EVE),
        silver_row(4, day=NEXT_DAY),
        silver_row(None),
    ]
    actual = values(
        result(
            "source_silver_diff",
            source=[*source_records, {"unique_key": "5"}],
            silver=silver_rows,
        )
    )
    assert actual == [
        (2, "stale", EVE),
        (3, "missing", DAY),
        (4, "withdrawn", NEXT_DAY),
        (5, "missing", None),
    ]


def test_layers_are_reconciled_by_creation_day_and_keys_across_days(result):
    reconciliation_df = result(
        "layer_reconciliation",
        source=[make_record(1), make_record(1), make_record(2, "25:00:00")],
        pages=[make_page([make_record(1, day=EVE)]), make_page("[{", 100)],
        bronze=[bronze_row(1), bronze_row(1), bronze_row(2), bronze_row(None)],
        silver=[silver_row(1, day=EVE), silver_row(None, day=EVE)],
    )
    assert values(reconciliation_df) == [
        (None, 1, 0, 0, 0, 0, 0, 0),
        (EVE, 0, 1, 0, 2, 0, 1, 0),
        (DAY, 2, 0, 4, 0, 2, 0, 1),
    ]


def test_hotspot_cells_connect_diagonally_but_not_through_average_density_cells(result):
    # The mean is 2 requests per cell.
    counts = {
        (-1, -1000): 3,
        (0, 999): 3,
        (1000, 0): 2,
        (2000, 0): 3,
        (5000, 0): 1,
        (6000, 0): 1,
        (7000, 0): 1,
    }
    rows = [
        silver_row(None, **{X_COLUMN: x, Y_COLUMN: y})
        for (x, y), count in counts.items()
        for _ in range(count)
    ]
    actual = values(result("hotspot_regions", silver=rows))
    assert actual == [
        (-1, -1, 3, -1, -1, 2, 6),
        (0, 0, 3, -1, -1, 2, 6),
        (2, 0, 3, 2, 0, 1, 3),
    ]
