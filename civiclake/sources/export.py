"""A sorted export of source records that supports random access to any page of any day."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize
from civiclake.sources.files import arrow_file_system

# Reading a page loads every row group it overlaps, so row groups should not be much larger than a page.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "500",
    "parquet.enable.dictionary": "false",
}


class _FileSegment(NamedTuple):
    """A contiguous range of one day's records within a single file."""

    file: str
    first_row: int
    rows: int


class SortedExport:
    """Serves pages like the paginated API. Each day ends at its recorded row count; a missing file raises an error."""

    def __init__(self, segments_by_day: Mapping[date, Sequence[_FileSegment]]):
        self._stretches = segments_by_day
        self._last_opened: tuple[str, pq.ParquetFile, list[int]] | None = None

    def counts(self) -> dict[date, int]:
        """Return the record count for each non-empty day."""
        return {
            day: sum(segment.rows for segment in segments)
            for day, segments in self._stretches.items()
        }

    def __call__(self, day: date, limit: int, offset: int) -> str:
        records = []
        for file, first_row, num_rows in self._stretches.get(day, []):
            if offset < num_rows and offset + limit > 0:
                records += self._read(
                    file,
                    first_row + max(offset, 0),
                    first_row + min(offset + limit, num_rows),
                )
            offset -= num_rows
        return "[\n" + ",\n".join(records) + "\n]"

    def __reduce__(self):
        return SortedExport, (self._stretches,)

    def _read(self, uri: str, start: int, stop: int) -> list[str]:
        if not self._last_opened or self._last_opened[0] != uri:
            file_system, path = arrow_file_system(uri)
            file = pq.ParquetFile(file_system.open_input_file(path))
            row_counts = (
                file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
            )
            self._last_opened = uri, file, [0, *accumulate(row_counts)]
        _, file, bounds = self._last_opened
        row_groups = [
            i
            for i in range(len(bounds) - 1)
            if bounds[i] < stop and bounds[i + 1] > start
        ]
        records = file.read_row_groups(row_groups, ["json"], use_threads=False)["json"]
        return (
            records.slice(start - bounds[row_groups[0]], stop - start)
            .to_numpy()
            .tolist()
        )


def write_sorted_export(
    records: DataFrame, day: str, order_by: Sequence[str], json_col: Column
) -> SortedExport:
    """Write `json_col` for each record, sorted by `day` and `order_by`.

    A single range-partitioned sort splits a high-volume day across as many tasks as needed, and using the input
    partition ID as the last sort key avoids skew even with many identical rows. Ranges are contiguous, so
    the segment index has fewer entries than the number of shuffle partitions plus the number of days.
    """
    sort_keys = [day, *order_by, "_origin"]
    partitioned = records.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys)
    row_id = F.monotonically_increasing_id().alias("serial")
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*sort_keys).select(
            day, json_col.alias("json"), row_id
        ),
        _PARQUET_WRITE_OPTIONS,
    )
    segments_df = sorted_df.groupBy(
        day, F.col("_metadata.file_path").alias("file")
    ).agg(
        F.min("serial").alias("serial"),
        F.min("_metadata.row_index").alias("first_row"),
        F.count("*").alias("rows"),
    )
    segments_by_day: dict[date, list[_FileSegment]] = {}
    for row in sorted(segments_df.collect(), key=lambda row: row.serial):
        segments_by_day.setdefault(row[day], []).append(
            _FileSegment(unquote(row.file), row.first_row, row.rows)
        )
    return SortedExport(segments_by_day)
