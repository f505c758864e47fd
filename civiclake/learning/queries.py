"""Model queries over a dataset. Predictive models train on earlier requests and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.days import DaySet
from civiclake.layers.silver import ID
from civiclake.learning import forecast, overdue_risk, resolution_time, routing, zones
from civiclake.sources.dataset import Dataset

FIRST_TEST_DAY = date(2025, 5, 8)


def resolution_time_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the actual and predicted hours to close for each closed test request."""
    train_df, test_df = _train_test_split(
        resolution_time.with_actual_hours(Dataset(spark, data_dir).silver),
        first_test_day,
    )
    predictions_df = resolution_time.predict(resolution_time.fit(train_df), test_df)
    return predictions_df.select(ID, "dt_created", "actual_hours", "predicted_hours")


def agency_routing_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the actual and predicted agency for each test request with a non-null agency."""
    train_df, test_df = _train_test_split(
        Dataset(spark, data_dir).silver.filter("cd_agency IS NOT NULL"), first_test_day
    )
    return routing.predict(routing.fit(train_df), test_df).select(
        ID, "dt_created", "cd_agency", "predicted_agency"
    )


def overdue_risk_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the overdue label and predicted risk at intake for each test request with a known outcome."""
    train_df, test_df = _train_test_split(
        overdue_risk.with_overdue_label(Dataset(spark, data_dir).silver), first_test_day
    )
    return overdue_risk.predict(overdue_risk.fit(train_df), test_df).select(
        ID, "dt_created", "missed", "risk"
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast request counts per agency for the last seven days."""
    return forecast.backtest(Dataset(spark, data_dir).silver)


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct request location to one of 20 compact zones."""
    return zones.service_zones(Dataset(spark, data_dir).silver)


def _train_test_split(
    requests: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    test_days = DaySet.between(first_test_day)
    train_days = DaySet.between() - test_days
    return requests.filter(train_days.covers("dt_created")), requests.filter(
        test_days.covers("dt_created")
    )
