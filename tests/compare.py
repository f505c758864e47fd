"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.sources.dataset import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _normalize_and_sort(actual).columns,
        _normalize_and_sort(expected).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def mask_process_time(silver_df: DataFrame, start_time: datetime) -> DataFrame:
    """Set `dt_process` to null for rows written at or after `start_time`, matching the reference SQL."""
    return silver_df.withColumn(
        "dt_process", F.when(F.col("dt_process") < start_time, F.col("dt_process"))
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Normalize the JSON and timestamp columns, then sort by all columns with float columns last."""
    columns = dict(zip(table.column_names, table.columns))
    if "location" in columns:
        texts = columns["location"].to_pylist()
        columns["location"] = pa.array(
            [text and _normalize_json(text) for text in texts], pa.string()
        )
    if "dt_process" in columns:
        columns["dt_process"] = columns["dt_process"].cast(pa.timestamp("us", "UTC"))
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _normalize_json(text: str) -> str:
    """Normalize JSON whitespace and escaping, and unwrap JSON-encoded strings."""
    try:
        parsed = json.loads(text)
    except ValueError:
        return text
    return _normalize_json(parsed) if isinstance(parsed, str) else json.dumps(parsed)
