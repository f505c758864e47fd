"""Deduplication by key and row replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize

# Keys above this row count are hot. The number of hot keys collected is capped regardless of table size.
_HOT_KEY_ROWS = 1000
_MAX_HOT_KEYS = 10_000


def total_order(columns: Sequence[str], order_by: Sequence[str]) -> list[str]:
    """Return `order_by` followed by the remaining columns in their original order, so only identical rows tie."""
    return [*order_by, *(name for name in columns if name not in order_by)]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by `total_order`. Nulls sort lowest and strings sort by code point.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row
    per key regardless of the number of duplicates.
    """
    order_sql = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in total_order(df.columns, order_by)
        if name not in keys
    )
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql}) AS _rank",
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def deduplicate_on_latest_day(
    df: DataFrame,
    keys: Sequence[str],
    day_column: str,
    order_by: Sequence[str],
    existing_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `deduplicate_by_key` to the rows from each key's latest day. `day_column` must not be null.

    `existing_keys_df` supplies additional (key, day) pairs; keys that have a later day there are dropped.

    Full rows are shuffled once, range-partitioned by day and key, and returned sorted by day, ready to write.
    Superseded days are found up front from the key and day columns, and get a tombstone that outranks the key's rows.
    """
    key_days_df = (
        df.select(*keys, day_column)
        if existing_keys_df is None
        else df.select(*keys, day_column).unionByName(existing_keys_df)
    )
    key_counts_df = key_days_df.groupBy(*keys).agg(
        F.count("*").alias("_copies"), F.collect_set(day_column).alias("_days")
    )
    duplicate_keys_df = materialize(key_counts_df.filter("_copies > 1"))
    superseded_days_sql = (
        f"explode(array_remove(_days, array_max(_days))) AS {day_column}"
    )
    tombstones_df = duplicate_keys_df.selectExpr(
        *keys, superseded_days_sql, "true AS _has_left"
    )
    combined_df = _deduplicate_hot_keys(
        df, duplicate_keys_df, keys, day_column, order_by
    ).unionByName(tombstones_df, allowMissingColumns=True)
    deduplicated_df = deduplicate_by_key(
        combined_df.repartitionByRange(day_column, *keys),
        [day_column, *keys],
        ["_has_left", *order_by],
    )
    return deduplicated_df.filter("_has_left IS NULL").drop("_has_left")


def replicate_rows(
    df: DataFrame, count_column: str, chunk_rows: int = 100_000
) -> DataFrame:
    """Repeat each row `count_column` times, which must be positive. Large counts are chunked across tasks."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_column} - 1, {chunk_rows})) AS _made"
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    replicated_df = repartitioned_df.selectExpr(
        "*",
        f"explode(sequence(1L, least({count_column} - _made, {chunk_rows}))) AS _copy",
    )
    return replicated_df.drop(count_column, "_made", "_copy")


def _deduplicate_hot_keys(
    df: DataFrame,
    duplicate_keys_df: DataFrame,
    keys: Sequence[str],
    day_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Reduce the hottest keys in `duplicate_keys_df` to one row per day, as range partitioning cannot split a key."""
    hot_keys_df = (
        duplicate_keys_df.filter(F.col("_copies") > _HOT_KEY_ROWS)
        .orderBy(F.desc("_copies"))
        .limit(_MAX_HOT_KEYS)
    )
    if not (
        hashes := [
            key_hash for (key_hash,) in hot_keys_df.select(F.xxhash64(*keys)).collect()
        ]
    ):
        return df
    is_hot = F.xxhash64(*keys).isin(hashes)
    return df.filter(~is_hot).unionByName(
        deduplicate_by_key(df.filter(is_hot), [day_column, *keys], order_by)
    )
