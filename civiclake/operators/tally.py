"""Per-key counts combined across multiple DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum every non-key column per key, treating true as 1 and missing values as 0.

    This replaces one aggregation per DataFrame and a chain of full outer joins with a single shuffle.
    """
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sum_exprs = [
        F.expr(f"coalesce(sum(CAST({name} AS BIGINT)), 0) AS {name}")
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sum_exprs)
