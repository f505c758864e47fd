"""Request volume reports: by period, dimension, channel and hour, and compared with previous weeks.

Window functions in this module run on aggregated rows, so the calendar and dimension cardinality keep them small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from civiclake.functions.measures import (
    mean_hours_from_total,
    mean_hours,
    micros_to_close,
    share_within,
    total_micros,
)
from civiclake.functions.wallclock import day_of, month_of, explode_periods, week_of
from civiclake.layers.silver import ID
from civiclake.schema import MEAN_HOURS, REQUEST_COUNT

DASHBOARD_DIMENSIONS = (
    "nm_agency",
    "nm_complaint_type",
    "cd_borough",
    "nm_open_data_channel_type",
    "nm_status",
)


def period_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate the gold measures by week and by month, per agency and complaint type, weighting rows equally."""
    periods = explode_periods("dt_created", "week", "month")
    exploded = silver.select(
        periods, "nm_agency", "nm_complaint_type", ID, micros_to_close().alias("micros")
    )
    return exploded.groupBy(
        "period_type", "period_start", "nm_agency", "nm_complaint_type"
    ).agg(
        F.count_distinct(ID).alias(REQUEST_COUNT),
        F.count("micros").alias("qt_closed"),
        mean_hours(F.col("micros")).alias(MEAN_HOURS),
    )


def dimension_totals(
    silver: DataFrame, dimensions: Sequence[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Compute the gold measures with all subtotals. `total_level` has one bit set per rolled-up dimension.

    A cube replicates each input row once per grouping set, so its input is kept small: IDs that fall in
    a single finest-grain group (nearly all) are pre-aggregated, and only the rest need a distinct count.
    """
    micros = micros_to_close()
    per_id = silver.groupBy(ID, *dimensions).agg(
        total_micros(micros).alias("micros"), F.count(micros).alias("closed")
    )
    in_multiple_groups = F.count("*").over(Window.partitionBy(ID)) > 1
    pre_aggregated = (
        per_id.withColumn("spread_id", F.when(in_multiple_groups, F.col(ID)))
        .groupBy(*dimensions, "spread_id")
        .agg(
            (F.count(ID) - F.count("spread_id")).alias("single_ids"),
            F.sum("micros").alias("micros"),
            F.sum("closed").alias("closed"),
        )
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        (F.sum("single_ids") + F.count_distinct("spread_id")).alias(REQUEST_COUNT),
        mean_hours_from_total(F.sum("micros"), F.sum("closed")).alias(MEAN_HOURS),
    )
    return totals.select("total_level", *dimensions, REQUEST_COUNT, MEAN_HOURS)


def top_complaints(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent complaint types per month and borough, with their share of that group's requests."""
    counts = (
        silver.dropna(subset=[ID, "nm_complaint_type"])
        .groupBy(
            month_of("dt_created").alias("month_start"),
            "cd_borough",
            "nm_complaint_type",
        )
        .agg(F.count_distinct(ID).alias(REQUEST_COUNT))
    )
    rank_window = Window.partitionBy("month_start", "cd_borough").orderBy(
        F.desc(REQUEST_COUNT), "nm_complaint_type"
    )
    ranked = counts.select(
        "month_start",
        "cd_borough",
        F.row_number().over(rank_window).alias("place"),
        "nm_complaint_type",
        REQUEST_COUNT,
        share_within(REQUEST_COUNT, "month_start", "cd_borough").alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def rolling_week_trend(silver: DataFrame) -> DataFrame:
    """Compute rolling 7-day volume and mean hours per agency and day, comparing volume with the prior 7 days."""
    micros = micros_to_close()
    daily = silver.groupBy("nm_agency", day_of("dt_created").alias("dt_reference")).agg(
        F.count("*").alias("requests"),
        total_micros(micros).alias("micros"),
        F.count(micros).alias("closed"),
    )
    current_week = _trailing_days_window("nm_agency", 6, 0)
    previous_week = _trailing_days_window("nm_agency", 13, 7)
    current = F.sum("requests").over(current_week)
    previous = F.sum("requests").over(previous_week)
    return daily.select(
        "nm_agency",
        "dt_reference",
        "requests",
        current.alias("requests_7d"),
        F.zeroifnull(previous).alias("previous_7d"),
        (current / previous).alias("week_ratio"),
        mean_hours_from_total(
            F.sum("micros").over(current_week), F.sum("closed").over(current_week)
        ).alias("mean_hours_7d"),
    )


def channel_mix(silver: DataFrame) -> DataFrame:
    """Compute each reporting channel's request count, share and mean hours to close, per week and borough."""
    keys = ["week_start", "cd_borough", "nm_open_data_channel_type"]
    channels = (
        silver.withColumn("week_start", week_of("dt_created"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("requests"),
            mean_hours(micros_to_close()).alias("mean_hours"),
        )
    )
    return channels.select(
        *keys,
        "requests",
        share_within("requests", *keys[:2]).alias("share"),
        "mean_hours",
    )


def hour_of_week_profile(silver: DataFrame) -> DataFrame:
    """Count each agency's requests for all 168 hours of the week (Monday = 1), zero-filling empty hours."""
    hourly_counts = silver.groupBy(
        "nm_agency", F.expr("weekday(dt_created) * 24 + hour(dt_created) AS slot")
    ).count()
    per_agency = hourly_counts.groupBy("nm_agency").agg(
        F.expr("map_from_entries(collect_list(struct(slot, count))) AS by_slot"),
        F.sum("count").alias("total"),
    )
    return per_agency.selectExpr("*", "explode(sequence(0, 167)) AS slot").selectExpr(
        "nm_agency",
        "int(slot DIV 24 + 1) AS day_of_week",
        "pmod(slot, 24) AS hour_of_day",
        "zeroifnull(by_slot[slot]) AS requests",
        "zeroifnull(by_slot[slot]) / total AS share",
    )


def volume_spikes(
    silver: DataFrame,
    baseline_days: int = 14,
    z_threshold: int = 3,
    min_requests: int = 5,
) -> DataFrame:
    """Find days when a complaint type's volume is over `z_threshold` standard deviations above its trailing mean."""
    daily = silver.groupBy(
        "nm_complaint_type", day_of("dt_created").alias("dt_reference")
    ).agg(F.count("*").alias("requests"))
    first_day = daily.agg(F.min("dt_reference")).scalar()
    baseline = _trailing_days_window("nm_complaint_type", baseline_days, 1)
    # Scaling by the number of days keeps both sides integral, so rounding cannot turn a tie into a spike.
    requests = F.col("requests").cast("decimal(15,0)")
    total = F.zeroifnull(F.sum(requests).over(baseline))
    scaled_variance = (
        baseline_days * F.zeroifnull(F.sum(requests * requests).over(baseline))
        - total * total
    )
    stats = daily.withColumns(
        {
            "total": total,
            "spread": scaled_variance,
            "excess": baseline_days * requests - total,
        }
    )
    spikes = stats.filter(
        F.datediff("dt_reference", first_day) >= baseline_days
    ).filter(
        f"requests >= {min_requests} AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
    )
    return spikes.selectExpr(
        "nm_complaint_type",
        "dt_reference",
        "requests",
        f"double(total) / {baseline_days} AS baseline_mean",
        f"sqrt(spread) / {baseline_days} AS baseline_sd",
    )


def _trailing_days_window(
    key: str, start_days_ago: int, end_days_ago: int
) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date("dt_reference"))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )
