"""End-to-end pipeline tests covering stage order, retries and restarts."""

import json
from unittest.mock import Mock, patch

import pytest

from civiclake.functions.days import DaySet
from civiclake.layers.silver import ID
from civiclake.plans.load import LoadError, LoadOptions
from civiclake.plans.runs import (
    PipelineRunner,
    count_records_by_layer,
    rebuild_from_pages,
    get_pending_days,
)
from civiclake.sources.files import Folder
from civiclake.sources.paging import TableSource
from civiclake.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    EVE,
    NEXT_DAY,
    SimulatedCrash,
    make_bronze_df,
    bronze_row,
    make_page,
    make_pages_df,
    make_record,
    make_source_df,
    values,
)
from tests.stages import recorded_shuffles

RECORDS = [
    make_record(1),
    make_record(1),
    make_record(2, "23:59:59.5"),
    make_record(None),
    make_record("x"),
    make_record(3, "00:00:00"),
]
EXPECTED_COUNTS = {"landed": 5, "bronze": 4, "quarantine": 1, "silver": 2, "gold": 1}


@pytest.fixture
def source(spark) -> TableSource:
    return TableSource(make_source_df(spark, *RECORDS))


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: table.log.latest().number for name, table in warehouse.tables.items()}


def test_run_recovers_from_crash_in_each_stage_and_is_idempotent(warehouse, source):
    source = Mock(wraps=source)
    for stage in ("bronze", "silver", "gold"):
        reopened_warehouse = Warehouse(warehouse.root)
        reopened_warehouse.tables[stage].create_if_absent()
        with patch.object(
            reopened_warehouse.tables[stage].log, "commit", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            PipelineRunner(source, reopened_warehouse, retries=0).run_day(DAY)
        assert reopened_warehouse.tables[stage].unused_folders()
        assert get_pending_days(warehouse, stage, [DAY]) == [DAY]

    assert PipelineRunner(source, warehouse, retries=0).run_day(DAY) is False
    assert dict(values(count_records_by_layer(warehouse))) == EXPECTED_COUNTS
    (report_name,) = warehouse.test_reports.names()
    assert [
        test["passed"]
        for test in json.loads(warehouse.test_reports.read_text(report_name))
    ] == [False, True]

    versions_before = get_table_versions(warehouse)
    PipelineRunner(source, warehouse, retries=0).run_day(DAY)
    assert get_table_versions(warehouse) == versions_before
    assert source.pages.call_count == 1


def test_failing_stage_is_retried_three_times_and_blocks_downstream_stages(warehouse):
    source = Mock(**{"pages.side_effect": ConnectionError})
    with pytest.raises(ConnectionError):
        PipelineRunner(source, warehouse, retry_wait_seconds=0).run_day(DAY)
    assert source.pages.call_count == 4
    assert not any(get_table_versions(warehouse).values())


def test_run_recovers_from_transient_error_and_accepts_empty_day(spark, warehouse):
    source = Mock(**{"pages.side_effect": [ConnectionError, make_pages_df(spark)]})
    assert PipelineRunner(source, warehouse, retry_wait_seconds=0).run_day(DAY)
    assert get_pending_days(warehouse, "gold", [DAY]) == []


def test_strict_run_fails_on_invalid_record_without_retrying(warehouse, source):
    with patch("civiclake.plans.runs.time") as mock_time, pytest.raises(LoadError):
        PipelineRunner(
            source, warehouse, load_options=LoadOptions(strict=True)
        ).run_day(DAY)
    assert not mock_time.sleep.called
    assert not any(get_table_versions(warehouse).values())


def test_rerunning_day_picks_up_source_updates(spark, warehouse):
    for status in ("Assigned", "Closed"):
        source = TableSource(make_source_df(spark, make_record(1, status=status)))
        assert PipelineRunner(source, warehouse, retries=0).run_day(DAY, again=True)
    assert values(warehouse.bronze.read(), "status") == ["Assigned", "Closed"]
    assert values(warehouse.gold.read(), "nm_status") == ["Closed"]


@pytest.mark.parametrize("days_per_job", [1, 10])
def test_catch_up_skips_completed_days_regardless_of_batch_size(
    spark, warehouse, days_per_job
):
    rows = [
        make_record(1, day=EVE),
        make_record(2),
        make_record(2, day=NEXT_DAY),
        make_record(None),
        make_record(None, day=NEXT_DAY),
    ]
    runner = PipelineRunner(
        TableSource(make_source_df(spark, *rows)),
        warehouse,
        days_per_job=days_per_job,
        retries=0,
    )
    runner.catch_up(EVE, EVE)
    runner.catch_up(EVE)

    assert warehouse.bronze.read(DaySet.only(EVE)).count() == 1
    silver_rows = values(warehouse.silver.read(), "date(dt_created)", ID)
    assert silver_rows == [(EVE, 1), (DAY, None), (NEXT_DAY, None), (NEXT_DAY, 2)]
    assert values(warehouse.gold.read(), "dt_reference", "qt_service_requests") == [
        (EVE, 1),
        (DAY, 0),
        (NEXT_DAY, 1),
    ]


@pytest.mark.parametrize(
    "calls",
    [
        [("catch_up", EVE, EVE), ("catch_up", EVE)],
        [("run_day", DAY), ("catch_up", EVE)],
        [("run_day", EVE), ("run_day", DAY), ("catch_up", EVE)],
    ],
)
def test_request_with_date_change_between_runs_is_counted_only_on_latest_day(
    spark, warehouse, calls
):
    source = TableSource(
        make_source_df(
            spark, make_record(1, day=EVE), make_record(2, day=EVE), make_record(1)
        )
    )
    for method_name, *days in calls:
        getattr(
            PipelineRunner(source, Warehouse(warehouse.root), retries=0), method_name
        )(*days)
    assert values(warehouse.silver.read(), ID, "date(dt_created)") == [
        (1, DAY),
        (2, EVE),
    ]
    assert values(warehouse.gold.read(), "dt_reference", "qt_service_requests") == [
        (EVE, 1),
        (DAY, 1),
    ]


def test_bronze_load_writes_one_file_per_day_without_shuffling_records(
    spark, warehouse
):
    days = [EVE, DAY, NEXT_DAY]
    pages = [
        make_page([make_record(1, day=day)] * 100, offset, day)
        for day in days
        for offset in range(0, 800, 100)
    ]
    warehouse.landing.write(make_pages_df(spark, *pages), days)
    runner = PipelineRunner(Mock(**{"days.return_value": days}), warehouse, retries=0)

    with recorded_shuffles(spark) as shuffles:
        with patch(
            "civiclake.plans.runs.merge_silver", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            runner.catch_up(EVE)

    assert max(shuffle.rows for shuffle in shuffles) == len(pages)
    assert warehouse.bronze.read().count() == 2400
    assert len(warehouse.bronze.read().inputFiles()) == len(days)


def test_pages_of_high_volume_day_are_partitioned_by_size(spark, tmp_path):
    session = spark.newSession()
    pages = [
        make_page([make_record(1)] * 100, offset) for offset in range(0, 1200, 100)
    ]
    session.conf.set("spark.sql.files.maxPartitionBytes", 2 * len(pages[0]["body"]))
    landing = Warehouse(Folder(session, tmp_path)).landing
    landing.write(make_pages_df(session, *pages), [DAY])

    assert values(landing.read(by_day=True), "spark_partition_id()") == sorted(
        [*range(6)] * 2
    )


def test_run_partitions_records_by_creation_day_and_quarantines_malformed_input(
    spark, warehouse
):
    # The malformed pages and edge-case records are synthetic.
    edge_cases = [
        make_record(1),
        make_record(1),
        make_record(None),
        make_record(2, day=EVE),
        {"unique_key": "3"},
        {},
        make_record("x"),
    ]
    warehouse.landing.write(
        make_pages_df(
            spark,
            make_page(edge_cases),
            make_page("[{", 100),
            make_page("", 200),
            make_page([], 300),
        ),
        [DAY],
    )

    PipelineRunner(Mock(), warehouse, retries=0).run_day(DAY)

    keys_by_day = {
        day: values(warehouse.bronze.read(DaySet.of([day])), "unique_key")
        for day in (EVE, DAY, None)
    }
    assert keys_by_day == {EVE: [2], DAY: [None, 1, 1], None: [None, 3]}
    assert values(warehouse.page_quarantine.read(), "reason") == [
        "unique_key: bad_integer",
        *["unreadable_page"] * 2,
    ]


def test_rebuild_from_pages_rejects_existing_bronze_table(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, bronze_row(1)))
    with pytest.raises(LoadError):
        rebuild_from_pages(warehouse, make_pages_df(spark))
