import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.layers.pages import parse_page_records
from civiclake.plans import queries
from civiclake.plans.duckdb_sql import DAY_RECORDS
from civiclake.plans.extract import extract_days, extract_with_log, reland_days
from civiclake.session import scratch_scope
from civiclake.sources.export import write_sorted_export
from civiclake.sources.files import Folder
from civiclake.sources.landing import LandingArea
from civiclake.sources.paging import Paging, TableSource
from civiclake.sources.service import PageClient, PageFetchError, ServiceSource
from tests.builders import DAY, EVE, NEXT_DAY, make_record, make_source_df, values
from tests.compare import assert_matches_sql
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(Folder(spark, tmp_path))


def make_table_source(spark, count: int, *extra_records: dict) -> TableSource:
    return TableSource(
        make_source_df(
            spark,
            *(make_record(key, f"10:00:{key:02}") for key in range(count)),
            *extra_records,
        )
    )


def read_keys_by_file(folder: Path) -> dict[str, str]:
    pages = {file.name: json.loads(file.read_text()) for file in folder.glob("*.json")}
    return {
        name: " ".join(row["unique_key"] for row in rows)
        for name, rows in pages.items()
    }


def test_landed_records_match_source(spark, sample_root, tmp_path):
    for folder in (f"{sample_root}/sf0.01", write_edge_case_snapshot(tmp_path)):
        landed_df = queries.raw_ingest(spark, folder, limit=25)
        records_df = landed_df.drop("date_reference", "page_offset")
        assert_matches_sql(
            records_df, f"SELECT * EXCLUDE (created) FROM ({DAY_RECORDS})", folder
        )
        offsets = values(landed_df, "page_offset")
        assert offsets == [position // 25 * 25 for position in range(len(offsets))]


def test_page_is_json_array_with_nested_location(spark, landing, tmp_path):
    extract_days(
        make_table_source(
            spark, 0, make_record(1, location='{"latitude": "1.5"}', city="}")
        ),
        landing,
        [DAY],
    )
    (landed_record,) = json.loads((tmp_path / f"{DAY}/0.json").read_text())
    assert landed_record == make_record(1, location={"latitude": "1.5"}, city="}")


def test_pages_do_not_depend_on_row_order(spark):
    tied_records = [
        make_record(key % 20, city=random.Random(key).choice([None, "", "A"]))
        for key in range(60)
    ]
    forward_df, reversed_df = (
        TableSource(make_source_df(spark, *rows)).pages([DAY], Paging(7))
        for rows in (tied_records, tied_records[::-1])
    )
    bodies = values(forward_df, "body")
    assert bodies == values(reversed_df, "body")
    assert Counter(len(json.loads(body)) for body in bodies) == {7: 8, 4: 1}


def test_rerun_with_fewer_records_removes_stale_pages_and_preserves_other_days(
    spark, landing, tmp_path
):
    extract_days(
        make_table_source(spark, 5, make_record(9, day=EVE)),
        landing,
        [EVE, DAY, NEXT_DAY],
        Paging(2),
    )
    extract_days(make_table_source(spark, 1), landing, [DAY], Paging(2))

    assert values(
        parse_page_records(landing.read()), "date_reference", "unique_key"
    ) == [(EVE, "9"), (DAY, "0")]
    assert len(list(tmp_path.glob("2*/*.json"))) == 2
    assert landing.read(DaySet.only(NEXT_DAY)).count() == 0


def test_resume_does_not_rewrite_earlier_pages(spark, landing, tmp_path):
    source = make_table_source(spark, 5)
    first_page = tmp_path / f"{DAY}/0.json"
    extract_days(source, landing, [DAY], Paging(2, stop_offset=2))
    original_mtime = first_page.stat().st_mtime_ns
    assert not landing.extracts()

    extract_days(source, LandingArea(landing.root), [DAY], Paging(2, first_offset=2))
    assert read_keys_by_file(first_page.parent) == {
        "0.json": "0 1",
        "2.json": "2 3",
        "4.json": "4",
    }
    assert first_page.stat().st_mtime_ns == original_mtime
    assert str(DAY) in landing.extracts()


def test_day_missing_first_pages_is_not_marked_complete(spark, landing, tmp_path):
    extract_days(make_table_source(spark, 4), landing, [DAY], Paging(2, first_offset=1))
    assert read_keys_by_file(tmp_path / str(DAY)) == {"1.json": "1 2", "3.json": "3"}
    assert not landing.extracts()


@pytest.mark.parametrize("limit", [2, 4])
def test_resume_with_offset_gap_is_not_marked_complete(spark, landing, limit):
    source = make_table_source(spark, 6)
    extract_days(source, landing, [DAY], Paging(2, stop_offset=2))
    extract_days(
        source, LandingArea(landing.root), [DAY], Paging(limit, first_offset=4)
    )
    assert values(parse_page_records(landing.read()), "unique_key") == [
        "0",
        "1",
        "4",
        "5",
    ]
    assert not landing.extracts()


def test_export_paginates_tied_rows_across_partitions(spread_over):
    df = (
        spread_over(8)
        .range(6000, numPartitions=12)
        .selectExpr("id % 10 = 0 AS day", "if(id % 2 = 1, 7, id) AS t")
    )
    export = write_sorted_export(
        df, "day", ["t"], F.format_string("[%d, %d]", "t", F.spark_partition_id())
    )

    fetched_rows = [
        entry
        for offset in range(0, 7000, 777)
        for entry in json.loads(export(False, 777, offset))
    ]
    assert export.counts() == {False: 5400, True: 600}
    assert [t for t, _ in fetched_rows] == values(df.filter("NOT day"), "t")
    assert len({partition_id for t, partition_id in fetched_rows if t == 7}) >= 3


def test_missing_export_files_raise_instead_of_ending_pagination(spark):
    with scratch_scope():
        client = PageClient(
            make_table_source(spark, 3).export(ALL_DAYS), skip_waits=True
        )
    assert client.fetch(DAY, 2, 4) is None
    with pytest.raises(PageFetchError):
        client.fetch(DAY, 2, 2)


def test_every_attempt_is_logged_and_failed_day_does_not_block_others(spark, warehouse):
    def fetch_page(day, limit, offset):
        if offset and day == EVE:
            raise TimeoutError
        return "[]" if offset else "[{}]"

    service = ServiceSource(
        spark,
        PageClient(fetch_page, skip_waits=True),
        connections=2,
        connections_per_day=1,
    )
    assert extract_with_log(service, warehouse, [EVE, DAY], Paging(5)) == [EVE]

    assert values(warehouse.extract_attempts.read().drop("run_started")) == [
        (EVE, 0, 1, "200", 0, 1, "page"),
        (EVE, 5, 1, "timeout", 0, None, "retry"),
        (EVE, 5, 2, "timeout", 1, None, "retry"),
        (EVE, 5, 3, "timeout", 2, None, "failed"),
        (DAY, 0, 1, "200", 0, 1, "page"),
        (DAY, 5, 1, "200", 0, 0, "end"),
    ]
    assert list(warehouse.landing.extracts()) == [str(DAY)]
    assert values(warehouse.landing.read(), "page_path") == [f"{DAY}/0.json"]


def test_externally_written_pages_are_read_and_superseded_but_not_deleted(
    spark, landing, tmp_path
):
    folder = tmp_path / str(DAY)
    folder.mkdir()
    (folder / "0.json").write_text(
        json.dumps([make_record(8), make_record(9)], indent=4)
    )
    (folder / "100.json").write_text("")
    assert values(landing.read(), "page_offset", "body = ''") == [
        (0, False),
        (100, True),
    ]

    reland_days(make_table_source(spark, 1, make_record(5, day=EVE)), landing)
    assert values(parse_page_records(landing.read()), "unique_key") == ["0"]
    assert landing.unused_folders() == [f"file:{folder}"]


def test_failed_extract_preserves_existing_pages(spark, landing):
    def fail_after_first_page(day, limit, offset):
        if offset:
            raise TimeoutError
        return '[{"unique_key": "new"}]'

    extract_days(make_table_source(spark, 2), landing, [DAY])
    failing_source = ServiceSource(
        spark, PageClient(fail_after_first_page, first_wait_seconds=0), connections=1
    )
    with pytest.raises(Exception, match="PageFetchError"):
        extract_days(failing_source, landing, [DAY])
    assert values(parse_page_records(landing.read()), "unique_key") == ["0", "1"]


def test_empty_landing_area_has_no_pages(landing):
    assert landing.read().count() == 0
