"""Test loading pages into bronze. The malformed pages are synthetic."""

import json
from unittest.mock import patch

import pytest

from civiclake.functions.days import DaySet
from civiclake.plans import queries
from civiclake.plans.duckdb_sql import BRONZE_FROM_PAGES
from civiclake.plans.load import (
    LoadError,
    LoadOptions,
    add_new_fields,
    append_pages,
    compact_bronze,
    reload_days,
)
from civiclake.schema import BRONZE_COLUMNS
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
    values,
)
from tests.compare import assert_matches_sql


def test_load_appends_valid_records_and_quarantines_invalid_input(spark, warehouse):
    pages_df = make_pages_df(
        spark,
        make_page([make_record(1), make_record("x"), make_record(2, day=EVE)]),
        make_page("[{", 100),
        make_page([{}], day=EVE),
    )
    for _ in range(2):
        append_pages(warehouse, pages_df, DaySet.only(DAY))

    assert values(warehouse.bronze.read(), "unique_key") == [1, 1, 2, 2]
    assert values(
        warehouse.page_quarantine.read(), "page_path", "record_index", "reason"
    ) == [
        (f"{DAY}/0.json", 1, "unique_key: bad_integer"),
        (f"{DAY}/100.json", None, "unreadable_page"),
    ]


@pytest.mark.parametrize("content", ["", [make_record("x")]])
def test_strict_load_fails_before_writing(spark, warehouse, content):
    pages_df = make_pages_df(
        spark, make_page([make_record(1)]), make_page(content, 100)
    )
    with pytest.raises(LoadError, match="100.json"):
        append_pages(warehouse, pages_df, options=LoadOptions(strict=True))
    assert warehouse.root.names() == []


def test_strict_load_accepts_valid_pages(spark, warehouse):
    append_pages(
        warehouse,
        make_pages_df(spark, make_page([make_record(1)]), make_page([], 100)),
        options=LoadOptions(strict=True),
    )
    assert values(warehouse.bronze.read(), "unique_key") == [1]


def test_reload_overwrites_whole_days_and_recovers_from_crash(spark, warehouse):
    existing_rows = [
        bronze_row(1, day=EVE),
        bronze_row(2),
        bronze_row(3, day=NEXT_DAY),
        {"unique_key": 4},
    ]
    warehouse.bronze.append(make_bronze_df(spark, *existing_rows))
    pages_df = make_pages_df(
        spark,
        make_page([], day=EVE),
        make_page([make_record(20), make_record(21, day=EVE)]),
        make_page([make_record(30, day=NEXT_DAY)], day=NEXT_DAY),
        make_page("[{", 100, NEXT_DAY),
    )
    with patch.object(
        warehouse.bronze.log, "commit", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        reload_days(warehouse, pages_df)
    assert values(warehouse.bronze.read(), "unique_key") == [1, 2, 3, 4]

    assert reload_days(warehouse, pages_df) == [NEXT_DAY]
    assert values(warehouse.bronze.read(), "unique_key") == [3, 4, 20]
    wrong_day, unreadable = values(
        warehouse.page_quarantine.read(), "reason", "raw_record"
    )
    assert (wrong_day[0], json.loads(wrong_day[1])["unique_key"]) == (
        "created_date: not_on_folder_day",
        21,
    )
    assert unreadable == ("unreadable_page", None)


def test_compaction_can_be_limited_to_selected_days(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(
            spark,
            *[bronze_row(1), bronze_row(1, status=""), bronze_row(2, day=EVE)] * 2,
        )
    )
    compact_bronze(warehouse, DaySet.only(DAY))
    assert values(warehouse.bronze.read(), "unique_key", "status") == [
        (1, None),
        (1, ""),
        (2, None),
        (2, None),
    ]


def test_schema_evolution_adds_columns_populated_by_later_loads(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, bronze_row(1)))
    new_fields = {
        "ward": 12,
        "Status": "other case",
        ":@zone.`a`": "odd name",
        "reason": "taken",
        "order": "keyword",
    }
    pages_df = make_pages_df(
        spark,
        make_page(
            [
                make_record(2, status="Open", never_filled=None, **new_fields),
                make_record(3),
            ]
        ),
    )

    added_columns = add_new_fields(warehouse.bronze, pages_df)
    append_pages(warehouse, pages_df)

    assert list(added_columns) == [
        "source__zone_a_",
        "source_status",
        "order",
        "source_reason",
        "ward",
    ]
    assert values(warehouse.bronze.read(), "unique_key", "status", *added_columns) == [
        (1, *[None] * 6),
        (2, "Open", "odd name", "other case", "keyword", "taken", "12"),
        (3, *[None] * 6),
    ]
    assert add_new_fields(warehouse.bronze, pages_df) == {}


def test_new_fields_beyond_column_limit_are_kept_in_other_fields(spark, warehouse):
    new_fields = {f"field_{number:03}": str(number) for number in range(203)}
    pages_df = make_pages_df(
        spark,
        make_page([make_record(1, **new_fields)] * 2),
        make_page('[{"zz": 1, "zz": 1.50, "zzz": null}]', 100),
    )

    added_columns = add_new_fields(warehouse.bronze, pages_df)
    append_pages(warehouse, pages_df)
    compact_bronze(warehouse)

    null_key_row, wide_row = warehouse.bronze.read().orderBy("unique_key").collect()
    assert len(added_columns) == 200
    assert {
        name: wide_row[name] for name in added_columns
    } | wide_row.other_fields == new_fields
    assert null_key_row.other_fields == {"zz": "1.50"}


def test_schema_evolution_matches_regular_load_on_existing_columns(spark, sample_root):
    folder = f"{sample_root}/sf0.01"
    evolved_df = queries.bronze_schema_evolution(spark, folder)
    assert_matches_sql(
        evolved_df.select(*BRONZE_COLUMNS),
        f"FROM bronze_requests UNION ALL {BRONZE_FROM_PAGES}",
        folder,
    )
    added_columns = evolved_df.columns[len(BRONZE_COLUMNS) :]
    assert added_columns and all(
        evolved_df.selectExpr(*(f"count({name})" for name in added_columns)).first()
    )
