"""Tests for boundary values and phrasing that random data rarely covers. The resolution descriptions are synthetic."""

from datetime import timedelta

from civiclake.reports import outcomes, queries, repeats, volume
from civiclake.sources.dataset import Dataset
from tests.builders import DAY, EVE, NEXT_DAY, at, make_silver_df, silver_row, values

COMPLAINT_FIELDS = {"cd_bbl": 1, "nm_complaint_type": "Noise"}


def test_daily_volume_exactly_at_threshold_is_not_a_spike(spark):
    # Both baselines have a mean of 2 and a standard deviation of 1.
    counts_by_type = {"tie": [1, 3] * 7 + [5], "spike": [1, 3] * 7 + [6]}
    rows = [
        silver_row(
            None, day=DAY + timedelta(days=day_offset), nm_complaint_type=complaint_type
        )
        for complaint_type, daily_counts in counts_by_type.items()
        for day_offset, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    assert values(volume.volume_spikes(make_silver_df(spark, *rows))) == [
        ("spike", DAY + timedelta(days=14), 6, 2.0, 1.0)
    ]


def test_gap_of_exactly_24_hours_continues_episode(spark):
    times = [("10:00", EVE), ("10:00", DAY), ("10:00:00.000001", NEXT_DAY)]
    silver_df = make_silver_df(
        spark,
        *(silver_row(key, *time, **COMPLAINT_FIELDS) for key, time in enumerate(times)),
    )
    assert values(
        repeats.complaint_episodes(silver_df), "last_created", "requests"
    ) == [(at("10:00"), 2)]


def test_recurrence_must_be_strictly_after_closure_and_within_720_hours(spark):
    closed_row = silver_row(1, dt_closed=at("11:00"), **COMPLAINT_FIELDS)
    repeat_rows = [
        silver_row(2, "11:00", **COMPLAINT_FIELDS),
        silver_row(3, "11:00", DAY + timedelta(days=30), **COMPLAINT_FIELDS),
    ]
    recurrence_df = repeats.recurrence_after_close(
        make_silver_df(spark, closed_row, closed_row, *repeat_rows)
    )
    assert values(recurrence_df, "closings", "recurred", "mean_hours_to_recur") == [
        (2, 2, 720.0)
    ]


def test_outcome_is_classified_by_first_match_in_full_description(spark):
    expected = {
        None: "no_answer",
        " n/a ": "no_answer",
        "The lamp was REPAIRED.": "fixed",
        "The lamp could not be repaired.": "not_fixed",
        "The crew could not\nget in. A warning may follow.": "no_access",
        "Filler. " * 2000 + "We found no evidence.": "nothing_found",
        "The prefixed form is unrelated.": "unrecognized",
        "水漏れ": "unrecognized",
        "No summons was issued.": "no_action",
        "A warning was not given.": "no_action",
        "No violation was issued and the leak was fixed.": "fixed",
        "The problem wasn't fixed.": "not_fixed",
        "We cannot repair the hydrant.": "not_fixed",
        "The repairs have not been completed.": "not_fixed",
        "The lamp will be repaired next year.": "still_pending",
        "The tree will be inspected and removed.": "still_pending",
        "The owner was told to fix the stairs. A fine may follow.": "still_pending",
        "This is not a duplicate.": "unrecognized",
        "This is not a duplicate. The crew repaired it.": "fixed",
        "It was not referred, but a summons was issued.": "penalty",
        "The police responded and took action to fix the condition.": "fixed",
        "Officers came and decided that action was not necessary.": "no_action",
        "The inspector didn’t find any mould.": "nothing_found",
        "This does not fall under the department's jurisdiction.": "referred",
        "Nobody was at home.": "no_access",
    }
    description_column = "nm_resolution_description"
    silver_df = make_silver_df(
        spark, *(silver_row(None, **{description_column: text}) for text in expected)
    )
    assert (
        dict(
            values(
                silver_df.select(
                    description_column, outcomes.classify_outcome(description_column)
                )
            )
        )
        == expected
    )


def test_outcome_groups_cover_all_requests_with_at_most_one_percent_unrecognized(
    spark, sample_root
):
    dataset_dir = f"{sample_root}/sf0.01"
    groups = queries.resolution_outcome_groups(spark, dataset_dir).toPandas()
    assert groups.requests.sum() == Dataset(spark, dataset_dir).silver.count()
    assert (
        groups.requests[groups.outcome == outcomes.UNRECOGNIZED].sum()
        <= 0.01 * groups.requests.sum()
    )
