"""Forecast daily request volume per agency.

Citywide volume has strong weekly seasonality, a slow trend and occasional outliers such as storms or outages.
The forecast is therefore an exponentially weighted mean over past non-outlier days of the same weekday, with
missing days counted as 0. Small agencies have too little data, so their seasonality is shrunk toward the city's.
"""

import math
import statistics
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ONE_DAY
from civiclake.functions.wallclock import day_of
from civiclake.session import materialize

HALF_LIFE_DAYS = 21

# Weights fall below 0.001 after ten half-lives. The outlier baseline uses only the most recent weeks.
_HISTORY_DAYS = 10 * HALF_LIFE_DAYS
_BASELINE_WEEKS = 9

# Prior strength: the weekday request count at which agency and citywide seasonality have equal weight.
PRIOR_REQUESTS = 50


def daily_counts(silver: DataFrame) -> DataFrame:
    """Count requests per `cd_agency` and `dt_reference`; days with no requests are omitted."""
    return silver.groupBy("cd_agency", day_of("dt_created").alias("dt_reference")).agg(
        F.count("*").alias("requests")
    )


def forecast(history: DataFrame, first_day: date, horizon_days: int = 7) -> DataFrame:
    """Compute `forecast_requests` from `first_day` onward for each agency in `history` (`daily_counts` output)."""
    # Safe to collect: there is one citywide total per calendar day, regardless of table size.
    totals = dict(history.groupBy("dt_reference").agg(F.sum("requests")).collect())
    lookback_days = min(
        (first_day - min(totals, default=first_day)).days, _HISTORY_DAYS
    )
    city_counts = {
        day: totals.get(day, 0)
        for day in (first_day - ONE_DAY * lag for lag in range(lookback_days, 0, -1))
    }
    weights = _day_weights(city_counts)
    city_total = (
        sum(weight * city_counts[day] for day, weight in weights.items()) or 1.0
    )
    weighted_requests = F.col("requests") * _lookup_day_weight("dt_reference", weights)

    forecasts = []
    for day in (first_day + ONE_DAY * offset for offset in range(horizon_days)):
        weekdays = (
            [day.weekday()]
            if any(past_day.weekday() == day.weekday() for past_day in weights)
            else list(range(7))
        )
        weekday_weights = {
            past_day: weight
            for past_day, weight in weights.items()
            if past_day.weekday() in weekdays
        }
        expected = F.sum(weighted_requests) * (
            sum(
                weight * city_counts[past_day]
                for past_day, weight in weekday_weights.items()
            )
            / city_total
        )
        observed = F.sum(
            F.when(
                F.weekday("dt_reference").isin(weekdays), weighted_requests
            ).otherwise(0)
        )
        smoothed = expected * (observed + PRIOR_REQUESTS) / (expected + PRIOR_REQUESTS)
        daily_forecast = smoothed / (sum(weekday_weights.values()) or 1.0)
        forecasts.append(
            F.struct(
                F.lit(day).alias("dt_reference"),
                daily_forecast.alias("forecast_requests"),
            )
        )
    agency_forecasts = history.groupBy("cd_agency").agg(
        F.array(*forecasts).alias("days")
    )
    return agency_forecasts.select("cd_agency", F.inline("days"))


def backtest(silver: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Hold out the last `horizon_days` days, forecast them from earlier data and join the `actual_requests`."""
    counts = materialize(daily_counts(silver))
    (last_day,) = counts.agg(F.max("dt_reference")).first()
    first_day = (last_day or date.today()) - ONE_DAY * (horizon_days - 1)
    history = counts.filter(
        F.isnotnull("cd_agency") & (F.col("dt_reference") < first_day)
    )
    joined = forecast(history, first_day, horizon_days).join(
        counts, ["cd_agency", "dt_reference"], "left"
    )
    actual = F.zeroifnull("requests").alias("actual_requests")
    return joined.select("cd_agency", "dt_reference", actual, "forecast_requests")


def _day_weights(city_counts: Mapping[date, int]) -> dict[date, float]:
    """Return decay weights for days within 25% or three Poisson standard deviations of their weekday's median."""
    weights = {}
    for weekday in {day.weekday() for day in city_counts}:
        totals = {
            day: total for day, total in city_counts.items() if day.weekday() == weekday
        }
        baseline = statistics.median_high(list(totals.values())[-_BASELINE_WEEKS:])
        latest_day = max(totals)
        for day, total in totals.items():
            if abs(total - baseline) <= max(baseline / 4, 3 * math.sqrt(baseline)):
                weights[day] = 0.5 ** ((latest_day - day).days / HALF_LIFE_DAYS)
    return weights


def _lookup_day_weight(day_col: str, weights: Mapping[date, float]) -> Column:
    entries = ", ".join(
        f"DATE'{past_day}', {weight}D" for past_day, weight in weights.items()
    )
    return F.expr(f"zeroifnull(CAST(map({entries}) AS MAP<DATE, DOUBLE>)[{day_col}])")
