"""Declarative data tests, configured per table and column.

A suite maps tables to columns to lists of tests, as in this JSON:

    {"silver": {"id_service_request": ["unique", "not_null",
                                       {"relationships": {"to": "bronze", "field": "unique_key"}}],
                "nm_status": [{"accepted_values": ["Open", "Closed"]}]}}

Values are compared exactly as stored, and nulls fail only `not_null`. All tests on a column share one
scan and one aggregation, so heavily skewed values are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join

Suite = Mapping[str, Mapping[str, Sequence[str | Mapping[str, object]]]]

# These tests count distinct failing values; the others count failing rows.
_VALUE_LEVEL_TESTS = ("unique", "accepted_values")


class DataTests:
    """A test `suite` bound to named `tables`. Unknown tables, columns or tests raise on construction."""

    def __init__(self, suite: Suite, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._verdicts = {
            (table, column): self._judged_values(table, column, tests)
            for table, columns in suite.items()
            for column, tests in columns.items()
        }
        if not suite or not all(suite.values()):
            raise ValueError("a suite needs a table, and each of its tables a column")

    def results(self) -> DataFrame:
        """Return one row per test: table_name, column_name, test_name, tested_rows, failures, failing_rows, passed."""
        result_dfs = []
        for (table, column), flagged_df in self._verdicts.items():
            totals_df = flagged_df.agg(
                F.array(
                    *map(_totals, flagged_df.drop("_value", "_copies").columns)
                ).alias("tests")
            )
            result_dfs.append(
                totals_df.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "tests",
                )
            )
        results_df = reduce(lambda left, right: left.union(right), result_dfs)
        results_df = results_df.select("table_name", "column_name", F.inline("tests"))
        return results_df.withColumn("passed", F.col("failures") == 0)

    def failing_rows(self, table: str, column: str, test: str) -> DataFrame:
        """Return the full rows that fail the given test."""
        failing_values_df = (
            self._verdicts[table, column].filter(F.col(test)).select("_value")
        )
        df = self._tables[table].withColumn("_value", self._column(table, column))
        return null_safe_join(df, failing_values_df, ["_value"], "left_semi").drop(
            "_value"
        )

    def _judged_values(self, table: str, column: str, tests: Sequence) -> DataFrame:
        """Return each distinct `_value` with its row count (`_copies`) and a failure flag named after each test."""
        value = F.col("_value")
        row_count = F.count("*").alias("_copies")
        tested_col = self._column(table, column).alias("_value")
        values_df = self._tables[table].groupBy(tested_col).agg(row_count)
        test_specs = [
            entry
            for test in tests
            for entry in ({test: None} if isinstance(test, str) else test).items()
        ]
        if not test_specs or len(dict(test_specs)) < len(test_specs):
            raise ValueError(
                f"{table}.{column} needs at least one test, and may have each only once"
            )
        for name, config in test_specs:
            match name, config:
                case "not_null", None:
                    is_failure = value.isNull()
                case "unique", None:
                    is_failure = value.isNotNull() & (F.col("_copies") > 1)
                case "accepted_values", [*accepted]:
                    is_failure = value.isNotNull() & ~F.coalesce(
                        value.isin(accepted), F.lit(False)
                    )
                case "relationships", {"to": parent, "field": field}:
                    parent_keys = self._column(parent, field).alias("_value")
                    parent_keys = (
                        self._tables[parent]
                        .select(parent_keys, F.lit(True).alias(name))
                        .distinct()
                    )
                    values_df = null_safe_join(
                        values_df, parent_keys, ["_value"], "left"
                    )
                    is_failure = value.isNotNull() & F.isnull(name)
                case _:
                    raise ValueError(
                        f"unknown or malformed test on {table}.{column}: {name}"
                    )
            values_df = values_df.withColumn(name, is_failure)
        return values_df

    def _column(self, table: str, column: str) -> Column:
        if table not in self._tables or column not in self._tables[table].columns:
            raise ValueError(f"unknown table or column: {table}.{column}")
        return F.col(f"`{column}`")


def _totals(test: str) -> Column:
    failing_row_count = F.zeroifnull(F.sum(F.when(F.col(test), F.col("_copies"))))
    return F.struct(
        F.lit(test).alias("test_name"),
        F.zeroifnull(F.sum("_copies")).alias("tested_rows"),
        (F.count_if(test) if test in _VALUE_LEVEL_TESTS else failing_row_count).alias(
            "failures"
        ),
        failing_row_count.alias("failing_rows"),
    )
