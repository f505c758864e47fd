"""Test data builders. Each row is a dict containing only the columns relevant to the test."""

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.schema import BRONZE_SCHEMA, PAGE_SCHEMA, RECORD_SCHEMA, SILVER_SCHEMA
from civiclake.sources.dataset import BRONZE, PAGES, SCHEMAS, SILVER, SOURCE

EVE = date(2025, 4, 15)
DAY = date(2025, 4, 16)
NEXT_DAY = date(2025, 4, 17)
EARLIER_RUN = datetime(2025, 6, 1, tzinfo=UTC)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends `BaseException` so that retry logic does not catch it."""


def at(clock: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}")


def make_record(key, clock: str = "10:00:00", day: date = DAY, **fields) -> dict:
    return {
        "unique_key": None if key is None else str(key),
        "created_date": f"{day}T{clock}",
        **fields,
    }


def make_page(
    content: str | list,
    offset: int = 0,
    day: date = DAY,
    modified_at: datetime = EARLIER_RUN,
) -> dict:
    """Build a landed page from a list of records or a raw response body."""
    body = content if isinstance(content, str) else json.dumps(content, indent=4)
    metadata = {
        "page_path": f"{day}/{offset}.json",
        "date_reference": day,
        "page_offset": offset,
    }
    return {**metadata, "modified_at": modified_at, "body": body}


def bronze_row(key, clock: str = "10:00", day: date = DAY, **columns) -> dict:
    return {"unique_key": key, "created_date": at(clock, day), **columns}


def silver_row(key, clock: str = "10:00", day: date = DAY, **columns) -> dict:
    return {
        "id_service_request": key,
        "dt_created": at(clock, day),
        "dt_process": EARLIER_RUN,
        **columns,
    }


def make_source_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, RECORD_SCHEMA)


def make_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, PAGE_SCHEMA)


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, BRONZE_SCHEMA)


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, SILVER_SCHEMA)


def write_snapshot(folder: Path, source=(), pages=(), bronze=(), silver=()) -> str:
    for table, rows in {
        SOURCE: source,
        PAGES: pages,
        BRONZE: bronze,
        SILVER: silver,
    }.items():
        write_parquet(folder / f"{table}.parquet", rows, SCHEMAS[table])
    return str(folder)


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows, schema), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns or expressions as sorted tuples (nulls first), or as scalars if only one is given."""
    rows = [tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    assert not {name for row in rows for name in row} - set(schema.names)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema), schema)
