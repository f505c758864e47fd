"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

BINS_PER_DOUBLING = 64
MAX_SUB_BINS = 1 << 16


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return `row_count` and each named percentile p per group: the integer `value_column` at rank ceil(p * n / 100).

    No group is sorted or collected. A log-scale histogram of at most a few thousand bins locates the bin
    containing each target rank. Those bins are repeatedly split into up to `MAX_SUB_BINS` sub-bins until each
    contains one distinct value. `df` is scanned twice, regardless of the number of iterations.
    """
    log_scale_sql = f"signum({value_column}) * log2(1 + abs(CAST({value_column} AS DOUBLE))) * {BINS_PER_DOUBLING}"
    binned_df = df.filter(f"{value_column} IS NOT NULL").selectExpr(
        *keys, value_column, f"floor({log_scale_sql}) AS bin"
    )

    group_window = Window.partitionBy(*keys)
    totals = {
        "row_count": F.sum("count").over(group_window),
        "through": F.sum("count").over(group_window.orderBy("bin")),
    }
    histogram_df = (
        binned_df.groupBy(*keys, "bin")
        .agg(F.count("*").alias("count"), *_min_max_columns(value_column))
        .withColumns(totals)
    )
    # Check whether a bin or sub-bin contains a target rank; `through` is the cumulative count including that bin.
    rank_conditions = {
        name: f"(row_count * {percentile} + 99) DIV 100 BETWEEN through - count + 1 AND through"
        for name, percentile in percentiles.items()
    }
    is_target_bin = " OR ".join(rank_conditions.values())
    target_bins_df = materialize(histogram_df.filter(is_target_bin))

    candidates_df = null_safe_join(
        binned_df, target_bins_df.select(*keys, "bin"), [*keys, "bin"]
    )
    value_counts_df = materialize(
        candidates_df.groupBy(*keys, "bin", value_column).count()
    )
    while not target_bins_df.filter("low < high").isEmpty():
        target_bins_df = materialize(
            _subdivide_ranges(
                target_bins_df, value_counts_df, keys, value_column
            ).filter(is_target_bin)
        )
    percentile_exprs = [
        F.expr(f"max(low) FILTER (WHERE {condition}) AS {name}")
        for name, condition in rank_conditions.items()
    ]
    return target_bins_df.groupBy(*keys, "row_count").agg(*percentile_exprs)


def _subdivide_ranges(
    ranges_df: DataFrame,
    value_counts_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Split each range into at most `MAX_SUB_BINS` equal-width sub-bins and compute their cumulative counts."""
    bounds_df = ranges_df.selectExpr(
        *keys, "bin", "row_count", "low", "high", "through - count AS below"
    )
    in_range_df = null_safe_join(value_counts_df, bounds_df, [*keys, "bin"]).filter(
        f"{value_column} BETWEEN low AND high"
    )
    sub_bin_index = F.expr(
        f"({value_column} - low) DIV ((high - low) DIV {MAX_SUB_BINS} + 1) AS slice"
    )
    grouped = in_range_df.groupBy(*keys, "bin", "row_count", "below", sub_bin_index)
    sub_bins_df = grouped.agg(
        F.sum("count").alias("count"), *_min_max_columns(value_column)
    )
    range_window = Window.partitionBy(*keys, "below").orderBy("slice")
    return sub_bins_df.withColumn(
        "through", F.col("below") + F.sum("count").over(range_window)
    )


def _min_max_columns(value_column: str) -> list[Column]:
    return [F.min(value_column).alias("low"), F.max(value_column).alias("high")]
