"""Tests for the jobs that write the silver and gold layers."""

import random
from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.layers.silver import (
    ID,
    clear_null_markers,
    deduplicate_for_merge,
    get_latest_versions,
)
from civiclake.plans import publish, refine
from civiclake.schema import MEAN_HOURS, REQUEST_COUNT
from tests.builders import (
    DAY,
    EVE,
    NEXT_DAY,
    SimulatedCrash,
    at,
    make_bronze_df,
    bronze_row,
    make_record,
    make_silver_df,
    silver_row,
    make_source_df,
    values,
)
from tests.stages import recorded_shuffles


def read_gold_counts(warehouse) -> list:
    return values(warehouse.gold.read(), "dt_reference", REQUEST_COUNT)


def test_versions_are_ranked_by_timestamps_then_code_point(spark):
    bronze_df = make_bronze_df(
        spark,
        bronze_row(
            1, "09:00", resolution_action_updated_date=at("23:00"), city="loses"
        ),
        bronze_row(1, city="wins"),
        bronze_row(2, closed_date=at("23:00"), city="loses"),
        bronze_row(2, resolution_action_updated_date=at("11:00"), city="wins"),
        bronze_row(3, agency="Ｚ", city="loses"),
        bronze_row(3, agency="🌳", city="wins"),
    )
    assert values(get_latest_versions(bronze_df), "nm_city") == ["wins"] * 3


def test_null_markers_are_cleared_only_in_selected_columns(spark):
    bronze_df = make_bronze_df(
        spark, bronze_row(1, city="N/A", status="N/A", borough="N/A ")
    )
    assert values(
        clear_null_markers(bronze_df, ["city", "borough"]), "city", "status", "borough"
    ) == [(None, "N/A", "N/A ")]


def test_merge_updates_all_matches_without_rewriting_other_partitions(spark, warehouse):
    existing_rows = [
        silver_row(1, day=EVE),
        silver_row(1),
        silver_row(None),
        silver_row(9, day=NEXT_DAY),
    ]
    warehouse.silver.append(make_silver_df(spark, *existing_rows))
    warehouse.bronze.append(
        make_bronze_df(
            spark, *map(bronze_row, [1, 2, None, None]), bronze_row(3, "23:59:59.5")
        )
    )
    files_before = warehouse.silver.read(DaySet.only(NEXT_DAY)).inputFiles()

    refine.merge_silver(warehouse, DaySet.only(DAY), datetime(2030, 6, 1, tzinfo=UTC))

    assert values(
        warehouse.silver.read(), ID, "date(dt_created)", "year(dt_process)"
    ) == [
        (None, DAY, 2025),
        (None, DAY, 2030),
        (1, DAY, 2030),
        (1, DAY, 2030),
        (2, DAY, 2030),
        (9, NEXT_DAY, 2025),
    ]
    assert warehouse.silver.read(DaySet.only(NEXT_DAY)).inputFiles() == files_before


@pytest.mark.parametrize("hot_keys", [[], [7], [None]])
def test_multi_day_merge_shuffles_full_rows_once_and_prunes_hot_key_rows(
    spark, warehouse, hot_keys
):
    rng, days = random.Random(0), [EVE, DAY, NEXT_DAY]
    keys = [*range(2000), *hot_keys * 3000]
    rows = [
        bronze_row(
            key, day=rng.choice(days), resolution_description=rng.randbytes(500).hex()
        )
        for key in keys
    ]
    warehouse.bronze.append(make_bronze_df(spark, *rows))

    with recorded_shuffles(spark) as shuffles:
        refine.merge_silver(warehouse)

    # Each description adds between 500 and 1,000 bytes to a shuffle, regardless of compression.
    assert 500 < sum(shuffle.size for shuffle in shuffles) / 2000 < 1500
    assert values(warehouse.silver.read().drop("dt_process")) == values(
        deduplicate_for_merge(warehouse.bronze.read())
    )


@pytest.mark.parametrize("keep_later_days", [False, True])
def test_multi_day_merge_handles_date_changes_duplicates_and_null_keys(
    spark, warehouse, keep_later_days
):
    moved = [
        bronze_row(1, "23:00", EVE),
        bronze_row(1, "00:00", city="a"),
        bronze_row(1, "00:00", city="b"),
    ]
    past_cutoff = [bronze_row(2, day=EVE), bronze_row(2, "23:59:59.5")]
    null_keys = [
        bronze_row(None, day=EVE),
        bronze_row(None),
        bronze_row(None, city="c"),
    ]
    duplicates = [bronze_row(3, city="d"), bronze_row(4, day=EVE)] * 2
    null_dates = [{"unique_key": 5}, {}]
    warehouse.bronze.append(
        make_bronze_df(
            spark, *moved, *past_cutoff, *null_keys, *duplicates, *null_dates
        )
    )
    warehouse.silver.append(
        make_silver_df(
            spark, silver_row(3), silver_row(4), silver_row(None, day=NEXT_DAY)
        )
    )

    refine.merge_silver(warehouse, DaySet.between(EVE), keep_later_days=keep_later_days)

    assert values(warehouse.silver.read(), ID, "date(dt_created)", "nm_city") == [
        (None, EVE, None),
        (None, DAY, "c"),
        (None, NEXT_DAY, None),
        (1, DAY, "b"),
        (2, EVE, None),
        (3, DAY, "d"),
        (4, DAY if keep_later_days else EVE, None),
    ]
    assert values(warehouse.silver.read(DaySet.only(EVE)), ID) == (
        [None, 2] if keep_later_days else [None, 2, 4]
    )


def test_multi_day_merge_of_empty_input_leaves_silver_empty(warehouse):
    refine.merge_silver(warehouse)
    assert warehouse.silver.exists() and warehouse.silver.read().isEmpty()


def test_gold_excludes_open_requests_from_mean_and_null_ids_from_count(
    spark, warehouse
):
    closed_rows = [silver_row(1, dt_closed=at("14:00"))] * 2 + [
        silver_row(None, dt_closed=at("08:00"))
    ]
    warehouse.silver.append(
        make_silver_df(spark, *closed_rows, silver_row(2), silver_row(None, day=EVE))
    )
    publish.publish_gold(warehouse)
    assert values(warehouse.gold.read(), "dt_reference", MEAN_HOURS, REQUEST_COUNT) == [
        (EVE, None, 0),
        (DAY, 2.0, 2),
    ]


def test_refresh_republishes_only_changed_days(spark, warehouse):
    warehouse.silver.append(
        make_silver_df(spark, silver_row(1, day=EVE), silver_row(9, day=NEXT_DAY))
    )
    warehouse.bronze.append(make_bronze_df(spark, bronze_row(1)))
    assert publish.refresh_gold(warehouse) == ALL_DAYS

    refine.merge_silver(warehouse, DaySet.only(DAY))
    assert publish.refresh_gold(warehouse) == DaySet.of([EVE, DAY])
    assert read_gold_counts(warehouse) == [(DAY, 1), (NEXT_DAY, 1)]
    assert not publish.refresh_gold(warehouse)


def test_late_updates_are_applied_exactly_once_after_crash(spark, warehouse):
    warehouse.silver.append(
        make_silver_df(spark, silver_row(1, day=EVE), silver_row(9, day=NEXT_DAY))
    )
    publish.publish_gold(warehouse)
    action_fields = {"resolution_action_updated_date": f"{NEXT_DAY}T10:00:00"}
    source_df = make_source_df(
        spark,
        make_record(1, status="Closed", **action_fields),
        make_record(2, **action_fields),
        make_record(9, status="No action"),
    )

    with patch.object(
        warehouse.silver.log, "commit", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        refine.apply_late_updates(warehouse, source_df)
    assert refine.apply_late_updates(warehouse, source_df) == DaySet.of([EVE, DAY])

    assert values(warehouse.silver.read(), ID, "nm_status") == [
        (1, "Closed"),
        (9, None),
    ]
    assert read_gold_counts(warehouse) == [(DAY, 1), (NEXT_DAY, 1)]
    assert not refine.apply_late_updates(warehouse, source_df)


def test_withdrawn_requests_are_removed_from_silver_and_gold_and_quarantined(
    spark, warehouse
):
    existing_rows = [
        silver_row(1),
        silver_row(2),
        silver_row(None),
        silver_row(3, day=EVE),
        silver_row(4, day=NEXT_DAY),
    ]
    warehouse.silver.append(make_silver_df(spark, *existing_rows))
    publish.publish_gold(warehouse)
    source_df = make_source_df(spark, make_record(1, incident_zip="does not fit"))

    with pytest.raises(ValueError, match="is it complete"):
        refine.apply_withdrawals(warehouse, source_df, max_share=0.7)
    assert refine.apply_withdrawals(
        warehouse, source_df, DaySet.between(last=DAY)
    ) == DaySet.of([EVE, DAY])

    assert values(warehouse.silver.read(), ID) == [None, 1, 4]
    assert values(warehouse.silver_quarantine.read(), ID, "reason") == [
        (2, "withdrawn"),
        (3, "withdrawn"),
    ]
    assert read_gold_counts(warehouse) == [(DAY, 1), (NEXT_DAY, 1)]


def test_key_repair_quarantines_removed_rows_exactly_once_after_crash(spark, warehouse):
    existing_rows = [
        silver_row(1),
        silver_row(1),
        silver_row(1, day=EVE),
        silver_row(None),
        silver_row(2),
    ]
    warehouse.silver.append(make_silver_df(spark, *existing_rows))
    with patch.object(
        warehouse.silver.log, "commit", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        refine.repair_silver_keys(warehouse)

    assert refine.repair_silver_keys(warehouse)
    assert values(warehouse.silver.read(), ID, "date(dt_created)") == [
        (1, DAY),
        (2, DAY),
    ]
    assert values(warehouse.silver_quarantine.read(), "reason") == [
        "no_id",
        "superseded",
        "superseded",
    ]

    repaired_version = warehouse.silver.log.latest()
    assert refine.repair_silver_keys(warehouse)
    assert warehouse.silver.log.latest() == repaired_version


def test_rebuild_replaces_silver_and_quarantines_rows_missing_key_or_creation_time(
    spark, warehouse
):
    warehouse.silver.append(make_silver_df(spark, silver_row(9, day=EVE)))
    warehouse.bronze.append(
        make_bronze_df(
            spark, bronze_row(1, "23:59:59.5"), bronze_row(None), {"unique_key": 2}
        )
    )
    assert refine.rebuild_silver(warehouse)
    assert values(warehouse.silver.read(), ID) == [1]
    assert values(warehouse.bronze_quarantine.read(), "reason") == [
        "no_creation_time",
        "no_key",
    ]


def test_duplicate_id_across_two_days_blocks_publishing_both(spark, warehouse):
    warehouse.silver.append(
        make_silver_df(
            spark, silver_row(1, day=EVE), silver_row(1), silver_row(2, day=NEXT_DAY)
        )
    )
    publish_status_df = publish.publish_passing_days(warehouse)
    assert values(publish_status_df, "dt_reference", "published") == [
        (EVE, False),
        (DAY, False),
        (NEXT_DAY, True),
    ]
    assert read_gold_counts(warehouse) == [(NEXT_DAY, 1)]
    assert values(warehouse.test_failures.read(), ID, "reason") == [(1, "unique")] * 2
