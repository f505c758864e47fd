from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.functions.days import ALL_DAYS, NO_DAYS, DaySet, as_day
from civiclake.functions.wallclock import (
    HOUR,
    truncate_to_hour,
    in_extract_window,
    in_silver_window,
    micros_between,
)
from tests.builders import DAY, EVE, NEXT_DAY, at, make_bronze_df, bronze_row, values

SAMPLE_DAYS = [None, date.min, date.max, *(DAY + timedelta(days=n) for n in range(8))]
day_sets = st.sets(st.sampled_from(SAMPLE_DAYS))


@settings(deadline=None, database=None)
@given(day_sets, day_sets)
def test_day_set_operations_match_builtin_sets(left, right):
    def get_members(days: DaySet) -> set:
        return {day for day in SAMPLE_DAYS if day in days}

    assert get_members(DaySet.of(left) | DaySet.of(right)) == left | right
    assert DaySet.of(left) - DaySet.of(right) == DaySet.of(left - right)
    assert get_members(~DaySet.of(left)) == set(SAMPLE_DAYS) - left
    assert bool(DaySet.of(left)) == bool(left)
    assert DaySet.of(left).is_one_day == (len(left) == 1 and None not in left)


@pytest.mark.parametrize(
    "day", ["YYYY-MM-DD", "2025-02-30", "", None, datetime(2025, 4, 16)]
)
def test_as_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        as_day(day)


def test_reversed_date_range_raises():
    with pytest.raises(ValueError):
        DaySet.between(DAY, EVE)


def test_day_set_filter_covers_full_calendar_days(spark):
    bronze_df = make_bronze_df(
        spark,
        bronze_row(1, "00:00"),
        bronze_row(2, "23:59:59.999999"),
        bronze_row(3, "00:00", NEXT_DAY),
        {"unique_key": 4},
    )
    expected = {
        DaySet.only(DAY): [1, 2],
        ~DaySet.only(DAY): [3, 4],
        DaySet.between(): [1, 2, 3],
        ALL_DAYS: [1, 2, 3, 4],
    }
    for days, keys in {**expected, NO_DAYS: []}.items():
        assert (
            values(bronze_df.filter(days.covers("created_date")), "unique_key") == keys
        )


def test_extract_and_silver_have_different_day_bounds(spark):
    times = [
        "00:00",
        "00:00:00.000001",
        "23:59:59",
        "23:59:59.000001",
        "23:59:59.999",
        "23:59:59.999001",
    ]
    bronze_df = make_bronze_df(
        spark, *(bronze_row(key, time_of_day) for key, time_of_day in enumerate(times))
    )
    assert values(
        bronze_df.filter(in_extract_window("created_date")), "unique_key"
    ) == [1, 2, 3, 4]
    assert values(bronze_df.filter(in_silver_window("created_date")), "unique_key") == [
        0,
        1,
        2,
    ]


def test_wallclock_functions_ignore_session_dst_transition(spark):
    day = date(2025, 3, 30)
    bronze_df = make_bronze_df(
        spark, bronze_row(1, "02:30", day, closed_date=at("04:30", day))
    )
    result_df = bronze_df.select(
        micros_between("created_date", "closed_date"), truncate_to_hour("created_date")
    )
    assert values(result_df) == [(2 * HOUR, at("02:00", day))]
