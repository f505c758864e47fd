"""Many-to-one joins against lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on identically named keys, using null-safe equality.

    Adaptive query execution splits a skewed key of `df` across tasks, but only if both sides are shuffled
    directly below the join. A plain join to an aggregate reuses the aggregate's shuffle, which disables
    skew handling; the null-safe condition preserves it.

    Call `materialize` on `lookup_df` first if it is usually small. Spark then knows its size before shuffling
    `df`, and broadcasts it only if it is below the session's broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
