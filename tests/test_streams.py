"""Streaming tests. Each job gets out-of-order input in batches, restarts per batch and crashes once before a commit."""

import json
import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from civiclake.functions.days import DaySet
from civiclake.plans.load import reload_days
from civiclake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from civiclake.sources.dataset import BRONZE, PAGES, SCHEMAS, SILVER, Dataset
from civiclake.sources.files import parquet_stream
from civiclake.sources.landing import LandingArea
from civiclake.sources.tables import Transaction
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming import duckdb_sql as sql
from civiclake.streaming.layers import ingest_pages, maintain_gold, maintain_silver
from civiclake.streaming.overdue import maintain_overdue
from civiclake.streaming.volume import maintain_hourly_volume
from tests.builders import (
    DAY,
    EARLIER_RUN,
    EVE,
    NEXT_DAY,
    at,
    make_bronze_df,
    bronze_row,
    make_page,
    make_pages_df,
    make_record,
    values,
    write_parquet,
)
from tests.compare import assert_matches_sql, mask_process_time
from tests.odd_snapshot import write_edge_case_snapshot

PARTS = 3


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.fixture
def deliver(spark, warehouse, snapshot, tmp_path):
    def run_in_batches(job, input_table: str, crashing_table: str) -> None:
        rows = pq.read_table(f"{snapshot}/{input_table}.parquet").to_pylist()
        schema = SCHEMAS[input_table]
        random.Random(0).shuffle(rows)

        def run_stream(target_warehouse: Warehouse) -> None:
            job(
                target_warehouse,
                parquet_stream(spark, str(tmp_path / "arrivals"), schema),
            ).awaitTermination()

        for batch_index in range(PARTS):
            write_parquet(
                tmp_path / f"arrivals/{batch_index}.parquet",
                rows[batch_index::PARTS],
                schema,
            )
            if batch_index == 1:
                failing_commit = patch.object(
                    warehouse.tables[crashing_table].log,
                    "commit",
                    side_effect=OSError("power cut"),
                )
                with failing_commit, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    run_stream(warehouse)
            run_stream(Warehouse(warehouse.root))

        version_before = warehouse.tables[crashing_table].log.latest()
        run_stream(warehouse)
        assert warehouse.tables[crashing_table].log.latest() == version_before

    return run_in_batches


def test_each_page_is_loaded_once(warehouse, snapshot, deliver):
    deliver(ingest_pages, PAGES, "bronze")
    bronze_df = warehouse.bronze.read()
    quarantine_df = warehouse.page_quarantine.read()
    assert_matches_sql(
        bronze_df.select("page_path", "record_index", *BRONZE_COLUMNS),
        sql.BRONZE_WITH_LINEAGE,
        snapshot,
    )
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_silver_converges_to_latest_versions(warehouse, snapshot, deliver):
    warehouse.silver.adopt(f"{snapshot}/{SILVER}.parquet")
    deliver(maintain_silver, BRONZE, "silver")

    silver_df = mask_process_time(warehouse.silver.read(), EARLIER_RUN.replace(hour=1))
    assert_matches_sql(silver_df, sql.SILVER_WITH_NEWER_VERSIONS, snapshot)
    invalid_rows_sql = (
        "FROM bronze_requests WHERE unique_key IS NULL OR created_date IS NULL"
    )
    assert_matches_sql(
        warehouse.bronze_quarantine.read().select(*BRONZE_COLUMNS),
        invalid_rows_sql,
        snapshot,
    )


def test_gold_excludes_superseded_versions(warehouse, snapshot, deliver):
    deliver(maintain_gold, BRONZE, "silver")
    assert_matches_sql(warehouse.gold.read(), sql.GOLD_FROM_LATEST_VERSIONS, snapshot)


def test_hourly_counts_stay_exact(warehouse, snapshot, deliver):
    deliver(maintain_hourly_volume, BRONZE, "hourly_volume")
    assert_matches_sql(warehouse.hourly_volume.read(), sql.HOURLY_VOLUME, snapshot)


def test_overdue_list_is_corrected_by_late_arriving_rows(warehouse, snapshot, deliver):
    deliver(maintain_overdue, BRONZE, "deadlines")
    assert_matches_sql(warehouse.overdue.read(), sql.OVERDUE_REQUESTS, snapshot)


@pytest.mark.parametrize(
    "job, table",
    [
        (maintain_silver, "silver"),
        (maintain_overdue, "deadlines"),
        (maintain_hourly_volume, "hourly_volume"),
    ],
)
def test_small_batch_writes_one_file_per_day(spark, warehouse, snapshot, job, table):
    job(warehouse, Dataset(spark, snapshot).bronze_stream()).awaitTermination()
    target_table = warehouse.tables[table]
    assert len(target_table.read().inputFiles()) == len(
        target_table.log.latest().folders
    )


def test_replaying_committed_batch_is_idempotent(spark, warehouse, tmp_path):
    input_dir = tmp_path / "arrivals"
    table = warehouse.hourly_volume
    original_replace = table.replace

    def commit_then_crash(*args):
        original_replace(*args)
        raise OSError("power cut")

    def run_stream():
        maintain_hourly_volume(
            warehouse, parquet_stream(spark, str(input_dir), BRONZE_SCHEMA)
        ).awaitTermination()

    write_parquet(input_dir / "0.parquet", [bronze_row(1)], BRONZE_SCHEMA)
    with patch.object(table, "replace", commit_then_crash), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        run_stream()
    write_parquet(
        input_dir / "1.parquet", [bronze_row(1), bronze_row(2)], BRONZE_SCHEMA
    )
    run_stream()
    assert values(table.read(), "requests") == [2]


def test_advancing_event_time_marks_request_overdue_and_on_time_closure_clears_it(
    spark, warehouse, tmp_path
):
    steps = [
        (bronze_row(1, day=EVE, due_date=at("12:00")), []),
        (bronze_row(2, day=NEXT_DAY), [(1, "open")]),
        (bronze_row(1, day=EVE, closed_date=at("12:00")), []),
    ]
    for batch_index, (row, expected_overdue) in enumerate(steps):
        write_parquet(
            tmp_path / f"arrivals/{batch_index}.parquet", [row], BRONZE_SCHEMA
        )
        maintain_overdue(
            warehouse, parquet_stream(spark, str(tmp_path / "arrivals"), BRONZE_SCHEMA)
        ).awaitTermination()
        assert (
            values(warehouse.overdue.read(), "unique_key", "state") == expected_overdue
        )


def test_adopted_table_stream_includes_partition_columns(spark, warehouse, tmp_path):
    make_bronze_df(spark, bronze_row(1, agency="RSB")).write.partitionBy(
        "agency"
    ).parquet(str(tmp_path / "old"))
    warehouse.bronze.adopt(str(tmp_path / "old"))
    maintain_silver(warehouse, warehouse.bronze.stream()).awaitTermination()
    assert values(warehouse.silver.read(), "cd_agency") == ["RSB"]


def test_streams_chain_from_page_files_to_gold(warehouse):
    for key, day in enumerate([DAY, EVE]):
        (warehouse.landing.root / str(day)).add_text(
            "0.json", json.dumps([make_record(key, day=day), make_record("x")])
        )
        ingest_pages(warehouse, warehouse.landing.stream()).awaitTermination()
        maintain_gold(warehouse, warehouse.bronze.stream()).awaitTermination()

    assert values(warehouse.gold.read(), "dt_reference", "qt_service_requests") == [
        (EVE, 1),
        (DAY, 1),
    ]
    assert warehouse.page_quarantine.read().count() == 2
    assert warehouse.bronze_quarantine.read().count() == 0


def test_bronze_stream_skips_overwritten_and_uncommitted_rows(
    spark, warehouse, tmp_path
):
    write_parquet(
        tmp_path / "old.parquet", [bronze_row(1, day=EVE), bronze_row(2)], BRONZE_SCHEMA
    )
    warehouse.bronze.adopt(str(tmp_path / "old.parquet"))
    for replacement_key in (3, 4):
        warehouse.bronze.replace(
            make_bronze_df(spark, bronze_row(replacement_key)), DaySet.only(DAY)
        )
    assert reload_days(
        warehouse,
        make_pages_df(spark, make_page([make_record(5)]), make_page("[{", 100)),
    ) == [DAY]
    Transaction(warehouse.bronze).write(make_bronze_df(spark, bronze_row(6)))

    maintain_silver(warehouse, warehouse.bronze.stream()).awaitTermination()
    assert values(warehouse.silver.read(), "id_service_request") == [1, 4]
    assert values(warehouse.bronze.read(), "unique_key") == [1, 4]


def test_landing_stream_skips_superseded_pages_and_failed_extracts(spark, warehouse):
    ingest_pages(warehouse, warehouse.landing.stream()).awaitTermination()
    for keys in ([1, 2], [3]):
        LandingArea(warehouse.landing.root).write(
            make_pages_df(spark, *(make_page([make_record(key)], key) for key in keys)),
            [DAY],
        )
    with pytest.raises(Exception, match="line down"):
        failing_df = make_pages_df(spark, make_page([])).withColumn(
            "body", F.raise_error("line down").cast("string")
        )
        warehouse.landing.write(failing_df, [EVE, DAY])
    for folder in (str(EVE), f"{DAY}.3"):
        (warehouse.landing.root / folder).add_text(
            "0.json", json.dumps([make_record(4)])
        )

    ingest_pages(warehouse, warehouse.landing.stream()).awaitTermination()
    assert values(warehouse.bronze.read(), "unique_key", "page_path") == [
        (3, f"{DAY}.2/3.json")
    ]
    assert values(warehouse.landing.read(), "page_path") == [f"{DAY}.2/3.json"]
