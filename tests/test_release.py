"""Tests for releasing records from quarantine. The invalid values are synthetic."""

import json
from unittest.mock import patch

import pytest

from civiclake.layers.silver import ID
from civiclake.plans.load import add_new_fields, append_pages
from civiclake.plans.publish import publish_gold
from civiclake.plans.release import release_quarantine
from civiclake.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    EVE,
    NEXT_DAY,
    SimulatedCrash,
    at,
    make_page,
    make_pages_df,
    make_record,
    make_silver_df,
    silver_row,
    values,
)

BAD_ZIP = {"incident_zip": "N/A", "resolution_action_updated_date": f"{DAY}T12:00:00"}
RECORDS = [
    *[make_record(1, agency="A" * 51, city="kept", Ward="7", **BAD_ZIP)] * 2,
    make_record(2, city="later action", **BAD_ZIP),
    make_record(3, city="same action", **BAD_ZIP),
    make_record("x"),
]


def test_records_are_released_exactly_once_after_crash_at_each_step(spark, warehouse):
    existing_rows = [
        *[silver_row(2, day=EVE)] * 2,
        silver_row(3, day=NEXT_DAY, dt_resolution_action_updated=at("12:00")),
    ]
    warehouse.silver.append(make_silver_df(spark, *existing_rows))
    publish_gold(warehouse)
    pages_df = make_pages_df(spark, make_page(RECORDS), make_page("[{", 100))
    add_new_fields(warehouse.bronze, pages_df)
    append_pages(warehouse, pages_df)

    for table in ("bronze", "silver", "page_quarantine"):
        reopened_warehouse = Warehouse(warehouse.root)
        with patch.object(
            reopened_warehouse.tables[table].log, "commit", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            release_quarantine(reopened_warehouse)
    release_quarantine(warehouse)

    assert values(
        warehouse.bronze.read(), "unique_key", "agency", "incident_zip", "ward"
    ) == [
        (key, None, None, ward)
        for key, ward in [(1, "7"), (1, "7"), (2, None), (3, None)]
    ]
    assert values(warehouse.silver.read(), ID, "nm_city") == [
        (1, "kept"),
        *[(2, "later action")] * 2,
        (3, None),
    ]
    assert values(warehouse.gold.read(), "dt_reference") == [DAY, DAY, NEXT_DAY]
    assert values(warehouse.page_quarantine.read(), "reason") == [
        "unique_key: bad_integer",
        "unreadable_page",
    ]
    nulled_columns, raw_record = values(
        warehouse.released_records.read(), "nulled_columns", "raw_record"
    )[0]
    assert (nulled_columns, json.loads(raw_record)["incident_zip"]) == (
        ["agency", "incident_zip"],
        "N/A",
    )

    versions = [table.log.latest() for table in warehouse.tables.values()]
    release_quarantine(warehouse)
    assert [table.log.latest() for table in warehouse.tables.values()] == versions
