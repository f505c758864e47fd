"""Approximate reports built on fixed-size sketches, for cases where an exact result would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.functions.measures import micros_to_close
from civiclake.functions.wallclock import HOUR, day_of, month_of, explode_periods
from civiclake.reports.speed import PERCENTILES
from civiclake.sources.tables import DayPartitionedTable


def daily_sketches(bronze: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of request IDs and tax lots per day and agency.

    With 14 bits a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    by_day = bronze.filter("created_date IS NOT NULL").groupBy(
        day_of("created_date").alias("day"), "agency"
    )
    return by_day.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("unique_key", precision_bits).alias("requests"),
        F.hll_sketch_agg("bbl", precision_bits).alias("lots"),
    )


def refresh_distinct_counts(
    sketch_table: DayPartitionedTable, bronze: DataFrame, days: DaySet = ALL_DAYS
) -> DataFrame:
    """Rebuild the stored sketches for `days` from `bronze` and return the estimates for all stored periods."""
    sketch_table.replace(
        daily_sketches(bronze.filter(days.covers("created_date"))), days
    )
    return distinct_per_period(sketch_table.read())


def distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct requests and tax lots per agency by day, week and month, using only `daily_sketches`."""
    period_sketches = sketches.select(
        "*", explode_periods("day", "day", "week", "month")
    )
    return period_sketches.groupBy("period_type", "period_start", "agency").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("requests")).alias("approx_requests"),
        F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("approx_lots"),
    )


def resolution_percentiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of hours to close per month and borough, within a relative error of `rank_error` in rank."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = F.percentile_approx(
        micros_to_close() / HOUR, quantiles, int(1 / rank_error)
    )
    groups = silver.filter("dt_closed IS NOT NULL").groupBy(
        month_of("dt_created").alias("month_start"), "cd_borough"
    )
    return groups.agg(
        F.count("*").alias("qt_closed"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def frequent_addresses(silver: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find the (address, borough) pairs with at least 1 / `support_denominator` of all requests that have an address.

    Each task keeps a frequent-items sketch, and sketches are merged in two stages, so no address rows are
    shuffled. Counts are never underestimated, and are overestimated by less than 0.3 times the threshold.
    """
    max_items_tracked = 12 * support_denominator
    addresses = silver.filter("nm_incident_address <> ''").selectExpr(
        "to_json(struct(nm_incident_address, cd_borough)) AS place",
        "pmod(spark_partition_id(), 1024) AS shard",
    )
    shard_sketches = addresses.groupBy("shard").agg(
        F.expr(f"approx_top_k_accumulate(place, {max_items_tracked}) AS sketch"),
        F.count("*").alias("requests"),
    )
    # Without a grouping key, a task that has no rows would emit an empty sketch, which Spark cannot serialize.
    merged_sketch = shard_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("requests").alias("total_requests"),
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * support_denominator}))",
        "total_requests",
    )
    frequent_items = top_items.filter(
        f"count * {support_denominator} >= total_requests"
    )
    decoded = frequent_items.withColumn(
        "place", F.from_json("item", "nm_incident_address STRING, cd_borough STRING")
    )
    return decoded.selectExpr("place.*", "count AS approx_requests", "total_requests")
