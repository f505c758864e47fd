"""The interface for paginated sources of daily records, and a table-backed implementation."""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import DaySet, collect_distinct_days
from civiclake.functions.parsing import is_json_object, safe_cast_sql
from civiclake.functions.wallclock import day_of, in_extract_window
from civiclake.operators.filters import filter_without_pushdown
from civiclake.schema import FLAT_FIELDS, RECORD_FIELDS, TIME
from civiclake.session import get_shuffle_partitions
from civiclake.sources.export import SortedExport, write_sorted_export

PAGE_COLUMNS = "date_reference DATE, page_offset BIGINT, body STRING"


@dataclass(frozen=True)
class Paging:
    """Pagination settings for a day: `limit` records per page, from `first_offset` up to `stop_offset`."""

    limit: int = 1000
    first_offset: int = 0
    stop_offset: int | None = None

    def __post_init__(self):
        if self.limit < 1 or self.first_offset < 0:
            raise ValueError(
                f"the page limit must be positive and the first offset at least 0: {self}"
            )

    def offsets(self, num_records: int = sys.maxsize) -> range:
        """Return the page offsets to request for a day with `num_records` records."""
        stop = (
            num_records
            if self.stop_offset is None
            else min(num_records, self.stop_offset)
        )
        return range(self.first_offset, stop, self.limit)


class PagedSource(Protocol):
    """A paginated source that an extract reads from."""

    def days(self, requested_days: DaySet) -> list[date]:
        """Return the requested days for which the source may have records."""

    def pages(self, days: Sequence[date], paging: Paging) -> DataFrame:
        """Return one row per non-empty page: date_reference, page_offset and body (a JSON array of records)."""


class TableSource:
    """Serves a table of source records, such as a bulk export, as pages ordered by creation time."""

    def __init__(self, records: DataFrame):
        self.records = records

    def days(self, requested_days: DaySet) -> list[date]:
        """Return the requested days that have records."""
        return sorted(
            collect_distinct_days(self._created_on(requested_days), "date_reference")
        )

    def export(self, days: DaySet) -> SortedExport:
        """Export the records for `days`, sorted once so they can be served at any limit and offset."""
        # Break timestamp ties with a content hash so pagination is deterministic across runs.
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in RECORD_FIELDS)
        records = self._created_on(days).selectExpr(
            "*", f"xxhash64({hash_inputs}) AS fingerprint"
        )
        return write_sorted_export(
            records, "date_reference", ["created", "fingerprint"], record_json()
        )

    def pages(self, days: Sequence[date], paging: Paging) -> DataFrame:
        """Read pages directly from the export, one contiguous range per task, so records are shuffled only once."""
        export = self.export(DaySet.of(days))
        day_offsets = [
            (day, paging.offsets(count)) for day, count in export.counts().items()
        ]
        first_page_ids = [0, *accumulate(len(offsets) for _, offsets in day_offsets)]

        def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page_id in (
                page_id for batch in batches for page_id in batch["id"].to_pylist()
            ):
                day_index = bisect_right(first_page_ids, page_id) - 1
                day = day_offsets[day_index][0]
                offset = day_offsets[day_index][1][page_id - first_page_ids[day_index]]
                page = {
                    "date_reference": day,
                    "page_offset": offset,
                    "body": export(day, paging.limit, offset),
                }
                yield pa.RecordBatch.from_pylist([page])

        spark = self.records.sparkSession
        num_pages = first_page_ids[-1]
        return spark.range(
            0, num_pages, 1, max(1, min(num_pages, get_shuffle_partitions(spark)))
        ).mapInArrow(read_pages, PAGE_COLUMNS)

    def _created_on(self, days: DaySet) -> DataFrame:
        candidates = self.records.filter(_pushdown_day_filter(days))
        parsed = candidates.selectExpr(
            "*", f"{safe_cast_sql('created_date', TIME)} AS created"
        )
        filtered = filter_without_pushdown(
            parsed, days.covers("created") & in_extract_window("created")
        )
        return filtered.withColumn("date_reference", day_of("created"))


def _pushdown_day_filter(days: DaySet) -> Column:
    """Build a predicate on the raw `created_date` string that can be pushed down to use Parquet statistics."""
    ranges = [
        f"created_date BETWEEN '{first}' AND '{last}~'" for first, last in days.spans
    ]
    return F.expr(" OR ".join([*ranges, "startswith(created_date, ' ')"]))


def record_json() -> Column:
    """Serialize a record to JSON, omitting null fields. `location` is nested if it is a JSON object, else a string."""
    flat_json_sql = f"to_json(struct({', '.join(FLAT_FIELDS)}))"
    nested_json = F.expr(
        f"""concat(trim(TRAILING '}}' FROM {flat_json_sql}), ',"location":', location, '}}')"""
    )
    plain_json = F.expr(f"to_json(struct({', '.join(RECORD_FIELDS)}))")
    return F.when(is_json_object(F.col("location")), nested_json).otherwise(plain_json)
