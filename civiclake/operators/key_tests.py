"""The `unique` and `not_null` data tests, for any column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.operators.tally import sum_by_key
from civiclake.session import materialize


def find_failing_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their `test_name` and row count (`copies`). Nulls never fail `unique`."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("copies"))
    failing_keys_df = counts_df.filter(f"{key} IS NULL OR copies > 1")
    return failing_keys_df.selectExpr(
        "*", f"if({key} IS NULL, 'not_null', 'unique') AS test_name"
    )


def failing_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the full failing rows with their `test_name`. Rows are shuffled only if many keys fail."""
    return null_safe_join(
        df, materialize(find_failing_keys(df, key).drop("copies")), [key]
    )


def run_key_tests(
    df: DataFrame, key: str, failures_df: DataFrame | None = None
) -> DataFrame:
    """Run both tests and return exactly two rows: test_name, tested_rows, failures, failing_rows, passed.

    All counts come from one aggregation on the key column. If `failures_df` (the output of `failing_rows`)
    is given, only those rows are grouped and `df` is just counted.
    """
    counts_df = (
        (df if failures_df is None else failures_df)
        .groupBy(key)
        .agg(F.count("*").alias("tested_rows"))
    )
    counts_df = counts_df.selectExpr(
        "tested_rows",
        f"if({key} IS NULL, tested_rows, 0) AS null_rows",
        f"{key} IS NOT NULL AND tested_rows > 1 AS repeated_keys",
        "if(repeated_keys, tested_rows, 0) AS repeated_rows",
    )
    metric_dfs = (
        [counts_df]
        if failures_df is None
        else [counts_df.drop("tested_rows"), df.selectExpr("1 AS tested_rows")]
    )
    totals_df = sum_by_key([], *metric_dfs)
    unpivot_sql = "stack(2, 'not_null', null_rows, null_rows, 'unique', repeated_keys, repeated_rows)"
    results_df = totals_df.selectExpr(
        "tested_rows", f"{unpivot_sql} AS (test_name, failures, failing_rows)"
    )
    return results_df.selectExpr(
        "test_name", "tested_rows", "failures", "failing_rows", "failures = 0 AS passed"
    )
