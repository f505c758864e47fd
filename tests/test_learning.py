"""Test each model against a simple baseline on held-out requests, and on tables with little training data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from civiclake.layers.duckdb_sql import HOURS
from civiclake.learning import forecast, queries, zones
from civiclake.reports.places import X_COLUMN, Y_COLUMN
from tests.builders import at, make_silver_df, silver_row, values, write_snapshot
from tests.compare import fetch_sql_rows
from tests.odd_snapshot import write_edge_case_snapshot

TRAIN_FROM_CLAUSE = (
    f"FROM silver_requests WHERE dt_created < '{queries.FIRST_TEST_DAY}'"
)
TEST_FROM_CLAUSE = (
    f"FROM silver_requests WHERE dt_created >= '{queries.FIRST_TEST_DAY}'"
)
TEST_DAY = date(2025, 5, 20)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, sample_root) -> str:
    return f"{sample_root}/{request.param}"


def make_closed_request(day: date, hours: int, agency: str) -> dict:
    """Build a silver row for a request that is due after two hours and closed after `hours`."""
    timestamps = {
        "dt_due": at("12:00", day),
        "dt_closed": at("10:00", day) + timedelta(hours=hours),
    }
    return silver_row(None, day=day, cd_agency=agency, **timestamps)


def collect_predictions(spark, folder: str) -> tuple[list, list, list]:
    return (
        values(queries.resolution_time_model(spark, folder), "predicted_hours"),
        values(queries.agency_routing_model(spark, folder), "predicted_agency"),
        values(queries.overdue_risk_model(spark, folder), "risk"),
    )


def assert_compact_zones(zones_pdf: pd.DataFrame) -> None:
    points = zones_pdf[["x", "y"]].to_numpy(float)
    weights = zones_pdf.requests.to_numpy()
    centroids_pdf = (
        zones_pdf[["zone_id", "centre_x", "centre_y"]]
        .drop_duplicates()
        .sort_values("zone_id")
    )
    assert list(centroids_pdf.zone_id) == list(range(20))
    centroids = centroids_pdf[["centre_x", "centre_y"]].to_numpy()

    def root_mean_square(offsets):
        return np.sqrt(np.average((offsets**2).sum(axis=1), weights=weights))

    spread = root_mean_square(points - np.average(points, axis=0, weights=weights))
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(points)), zones_pdf.zone_id], distances.min(axis=1)
    )
    assert root_mean_square(points - centroids[zones_pdf.zone_id]) <= 0.35 * spread
    for zone_id, centroid in enumerate(centroids):
        mean = np.average(
            points, axis=0, weights=weights * (zones_pdf.zone_id == zone_id)
        )
        assert np.linalg.norm(mean - centroid) <= 0.02 * spread


def test_resolution_time_model_beats_median_baseline(spark, sample):
    ((median,),) = fetch_sql_rows(
        f"SELECT median({HOURS}) {TRAIN_FROM_CLAUSE} AND dt_closed >= dt_created",
        sample,
    )
    ((expected_hours,),) = fetch_sql_rows(
        f"SELECT list_sort(list({HOURS})) {TEST_FROM_CLAUSE} AND dt_closed >= dt_created",
        sample,
    )
    predictions_pdf = queries.resolution_time_model(spark, sample).toPandas()

    def mean_absolute_log_error(predicted):
        return np.abs(
            np.log1p(predicted) - np.log1p(predictions_pdf.actual_hours)
        ).mean()

    assert sorted(predictions_pdf.actual_hours) == pytest.approx(expected_hours)
    assert mean_absolute_log_error(
        predictions_pdf.predicted_hours
    ) <= 0.7 * mean_absolute_log_error(median)


def test_routing_model_beats_most_frequent_agency_per_complaint_type(spark, sample):
    ((row_count, baseline_correct),) = fetch_sql_rows(
        f"""SELECT count(*), count(*) FILTER (cd_agency = coalesce(usual, (SELECT mode(cd_agency) {TRAIN_FROM_CLAUSE})))
            FROM ({TEST_FROM_CLAUSE} AND cd_agency IS NOT NULL)
            LEFT JOIN (SELECT nm_complaint_type, mode(cd_agency ORDER BY cd_agency) AS usual {TRAIN_FROM_CLAUSE} GROUP BY ALL)
            USING (nm_complaint_type)""",
        sample,
    )
    is_correct = values(
        queries.agency_routing_model(spark, sample), "predicted_agency = cd_agency"
    )
    assert len(is_correct) == row_count
    assert sum(is_correct) > baseline_correct


def test_overdue_risk_model_meets_auc_threshold(spark, sample):
    predictions_pdf = queries.overdue_risk_model(spark, sample).toPandas()
    overdue_count = predictions_pdf.missed.sum()
    on_time_count = (~predictions_pdf.missed).sum()
    mann_whitney_u = (
        predictions_pdf.risk.rank()[predictions_pdf.missed].sum()
        - overdue_count * (overdue_count + 1) / 2
    )
    assert mann_whitney_u >= 0.65 * overdue_count * on_time_count


def test_forecast_beats_agency_daily_mean_baseline(spark, sample_root):
    folder = f"{sample_root}/sf0.1"
    forecast_pdf = queries.daily_volume_forecast(spark, folder).toPandas()
    first_day = f"DATE '{forecast_pdf.dt_reference.min()}'"
    agency_means = fetch_sql_rows(
        f"""SELECT cd_agency, count(*) / (SELECT {first_day} - min(dt_created)::DATE FROM silver_requests)
            FROM silver_requests WHERE dt_created < {first_day} AND cd_agency IS NOT NULL GROUP BY cd_agency""",
        folder,
    )
    baseline_error = (
        (forecast_pdf.cd_agency.map(dict(agency_means)) - forecast_pdf.actual_requests)
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 7 * len(agency_means)
    assert (
        forecast_pdf.forecast_requests - forecast_pdf.actual_requests
    ).abs().sum() <= 0.9 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_test_days(spark):
    days = [date(2025, 3, 3) + timedelta(days=n) for n in range(35)]
    counts = {day: 5 if day.weekday() == 6 else 20 for day in days[:28]} | {
        days[9]: 300,
        days[-1]: 99,
    }
    rows = [
        silver_row(None, day=day, cd_agency="A")
        for day, count in counts.items()
        for _ in range(count)
    ]
    actual = values(
        forecast.backtest(make_silver_df(spark, *rows)),
        "actual_requests",
        "round(forecast_requests, 6)",
    )
    assert actual == [(0, 20.0)] * 6 + [(99, 5.0)]


@pytest.mark.parametrize("open_on", [(0, 1, 2, 3, 4), (0, 2, 4)])
def test_forecast_is_zero_for_weekdays_without_requests(spark, open_on):
    days = [date(2025, 3, 3) + timedelta(days=n) for n in range(47)]
    rows = [
        silver_row(None, day=day, cd_agency="A")
        for day in days
        if day.weekday() in open_on
    ] * 70
    outlier_row = silver_row(None, day=date(1900, 1, 1), cd_agency="A")
    actual = values(
        forecast.backtest(make_silver_df(spark, *rows, outlier_row)),
        "actual_requests",
        "round(forecast_requests, 6)",
    )
    assert actual == [(0, 0.0)] * (7 - len(open_on)) + [(70, 70.0)] * len(open_on)


def test_zones_are_compact(spark, sample):
    assert_compact_zones(queries.service_zones(spark, sample).toPandas())


def test_each_point_gets_its_own_zone_when_fewer_points_than_zones(spark):
    rows = [silver_row(None, **{X_COLUMN: x, Y_COLUMN: 5}) for x in (1, 1, -2, None)]
    assert values(zones.service_zones(make_silver_df(spark, *rows))) == [
        (-2, 5, 1, 0, -2.0, 5.0),
        (1, 5, 2, 1, 1.0, 5.0),
    ]


def test_edge_case_rows_get_valid_predictions(spark, tmp_path):
    folder = write_edge_case_snapshot(tmp_path)
    hours, agencies, risks = collect_predictions(spark, folder)
    assert hours and all(0 <= value < np.inf for value in hours)
    assert agencies and None not in agencies
    assert risks and all(0 <= risk <= 1 for risk in risks)
    assert set(
        values(
            queries.daily_volume_forecast(spark, folder),
            "forecast_requests BETWEEN 0 AND 1e6",
        )
    ) == {True}
    assert_compact_zones(queries.service_zones(spark, folder).toPandas())


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    test_rows = [make_closed_request(TEST_DAY, 500, "LATER")] * 2
    test_only_snapshot = write_snapshot(tmp_path / "untrained", silver=test_rows)
    assert collect_predictions(spark, test_only_snapshot) == (
        [0, 0],
        [None, None],
        [0.5, 0.5],
    )

    one_example_snapshot = write_snapshot(
        tmp_path / "trained",
        silver=[make_closed_request(date(2025, 5, 7), 1, "FIRST"), *test_rows],
    )
    assert collect_predictions(spark, one_example_snapshot) == (
        pytest.approx([1, 1]),
        ["FIRST", "FIRST"],
        [0.5, 0.5],
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    folder = write_snapshot(tmp_path)
    assert collect_predictions(spark, folder) == ([], [], [])
    assert (
        queries.daily_volume_forecast(spark, folder).count()
        == queries.service_zones(spark, folder).count()
        == 0
    )
