"""The landing area: one JSON file per page, at `<day>/<offset>.json`.

Re-extracting a day writes a new folder generation (`<day>.2`, `<day>.3` and so on), which replaces
the previous one only once it is complete. Readers never see a mix of old and new pages, and a failed
extract loses no data. Day folders written by other tools are read as is.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.layers.pages import record_count
from civiclake.session import estimate_scan_tasks, get_shuffle_partitions
from civiclake.sources.files import ANY_FILE_AGE, Folder, arrow_file_system
from civiclake.sources.versions import VersionLog

_FOLDER_NAME_PATTERN = re.compile(r"(\d{4}-\d{2}-\d{2})(?:\.(\d+))?")
_FILE_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_modification_time AS modified_at",
    "value AS body",
)
_LISTING_SCHEMA = "file STRING, modified_at TIMESTAMP, size BIGINT"


class LandingArea:
    """Manages the day folders under `root` and tracks which extracts are complete."""

    def __init__(self, root: Folder):
        self.root = root
        self._log = VersionLog(root)
        self._created: dict[str, Folder] = {}

    def extracts(self) -> Mapping[str, int]:
        """Return the version number of each fully landed day, which changes whenever the day is re-extracted."""
        return {
            day: version for day, version in self._log.latest().marks.items() if version
        }

    def reopen(self, days: Iterable[date]) -> None:
        """Mark `days` for re-extraction. Their existing pages stay readable until they are replaced."""
        self._log.commit(self._log.latest(), {str(day): 0 for day in days})

    def days(self) -> list[date]:
        """Return the days that have a folder, even an empty one."""
        return sorted(self._current_folders())

    def write(
        self,
        pages: DataFrame,
        days: Sequence[date],
        first_offset: int = 0,
        complete: bool = True,
    ) -> None:
        """Overwrite `days` with `pages` (date_reference, page_offset, body).

        A non-zero `first_offset` appends to each day's latest extract instead. `complete` indicates that the
        pages reach the end of each day; a resumed day counts as landed only if all earlier records are present too.
        Executors write the files, and any failed page write fails the job.
        """
        parent, generations = self._log.latest(), self._generations()
        if new_days := {day: [] for day in days if day not in generations}:
            # Register new days as empty so their first folder is not mistaken for one written by another tool.
            parent = self._log.commit(
                replace(parent, folders={**parent.folders, **new_days})
            )
        names = {}
        for day in days:
            latest_generation = max(generations.get(day, [0]))
            if first_offset and latest_generation:
                names[day] = _folder_name(day, latest_generation)
            else:
                names[day] = self._create(_folder_name(day, latest_generation + 1))
        save_pages = partial(_save, self.root.uri, names)
        pages.select("date_reference", "page_offset", "body").mapInArrow(
            save_pages, "saved BOOLEAN"
        ).collect()
        complete_days = (
            []
            if not complete
            else (
                self._without_gaps(names.values(), first_offset)
                if first_offset
                else days
            )
        )
        marks = {
            str(day): parent.number + 1 if day in complete_days else 0 for day in days
        }
        folders = {**parent.folders, **{day: [name] for day, name in names.items()}}
        self._log.commit(replace(parent, folders=folders), marks)
        for name in self._created.keys() & self._superseded():
            self._created.pop(name).discard()

    def read(self, days: DaySet = ALL_DAYS, by_day: bool = False) -> DataFrame:
        """Return one row per page file in `days`: page_path, date_reference, page_offset, modified_at, body.

        Executors list the folders and redistribute the files, so no single process holds the full listing.
        With `by_day`, files are range-partitioned by path into about as many bytes per task as in a file scan:
        a few low-volume days, or part of a high-volume one.
        """
        return self._pages_in(self._names_of(days), by_day)

    def stream(
        self, pages_per_batch: int = 100_000, days: DaySet = ALL_DAYS
    ) -> DataFrame:
        """Stream the non-empty pages in `days` currently visible to `read`. A restart picks up newly landed pages.

        A file stream lists its folders in a single process. Each restart of a stream may use different `days`,
        so a long history can be backfilled without ever listing all of it at once.
        """
        reader = self.root.spark.readStream.options(
            maxFilesPerTrigger=pages_per_batch, **ANY_FILE_AGE
        )
        files = reader.text(
            f"{self.root.pattern(self._names_of(days))}/*.json", wholetext=True
        )
        return _files_to_pages(files.selectExpr(*_FILE_COLUMNS))

    def unused_folders(self) -> list[str]:
        """Return superseded folders for a retention policy to expire. `write` deletes only those it created."""
        return sorted(f"{self.root.uri}/{name}" for name in self._superseded())

    def _names_of(self, days: DaySet) -> list[str]:
        return [name for day, name in self._current_folders().items() if day in days]

    def _pages_in(self, names: Iterable[str], by_day: bool = False) -> DataFrame:
        spark = self.root.spark
        uris = pa.array([f"{self.root.uri}/{name}" for name in names], pa.string())
        files = spark.createDataFrame(pa.table({"uri": uris})).mapInArrow(
            _list_pages, _LISTING_SCHEMA
        )
        if by_day:
            partitioned = files.repartitionByRange(
                estimate_scan_tasks(spark, files.agg(F.sum("size")).first()[0] or 0),
                "file",
            )
        else:
            partitioned = files.repartition(get_shuffle_partitions(spark))
        loaded = partitioned.mapInArrow(_load_pages, f"{_LISTING_SCHEMA}, body BINARY")
        return _files_to_pages(loaded.withColumn("body", F.col("body").cast("string")))

    def _without_gaps(self, names: Iterable[str], resume_offset: int) -> list[date]:
        """Return the days whose pages are all contiguous from offset 0 and reach at least `resume_offset`."""
        end_offset = (F.col("page_offset") + record_count(F.col("body"))).alias("end")
        pages = self._pages_in(names).select(
            "date_reference", "page_offset", end_offset
        )
        previous_end = F.lag("end", default=0).over(
            Window.partitionBy("date_reference").orderBy("page_offset")
        )
        is_contiguous = F.col("page_offset").eqNullSafe(previous_end) & F.isnotnull(
            "end"
        )
        pages_by_day = pages.withColumn("follows", is_contiguous).groupBy(
            "date_reference"
        )
        completeness = pages_by_day.agg(
            F.every("follows") & (F.max("end") >= resume_offset)
        )
        return [day for day, is_complete in completeness.collect() if is_complete]

    def _create(self, name: str) -> str:
        folder = self.root / name
        folder.create()
        self._created[name] = folder
        return name

    def _generations(self) -> dict[date, list[int]]:
        generations: dict[date, list[int]] = {}
        for match in filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self.root.names())
        ):
            generations.setdefault(date.fromisoformat(match[1]), []).append(
                int(match[2] or 1)
            )
        return generations

    def _current_folders(self) -> dict[date, str]:
        defaults = {
            day: [str(day)]
            for day, generations in self._generations().items()
            if 1 in generations
        }
        return {
            day: name
            for day, names in {**defaults, **self._log.latest().folders}.items()
            for name in names
        }

    def _superseded(self) -> set[str]:
        generations = self._generations()
        return {
            _folder_name(day, generation)
            for day, current in self._current_folders().items()
            for generation in generations.get(day, [])
            if generation < int(_FOLDER_NAME_PATTERN.fullmatch(current)[2] or 1)
        }


def _folder_name(day: date, generation: int) -> str:
    return str(day) if generation == 1 else f"{day}.{generation}"


def _files_to_pages(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "substring_index(file, '/', -2) AS page_path", "modified_at", "body"
    ).selectExpr(
        "page_path",
        "try_cast(left(page_path, 10) AS DATE) AS date_reference",
        r"try_cast(regexp_extract(page_path, r'/(.*)\.json$') AS BIGINT) AS page_offset",
        "modified_at",
        "body",
    )


def _save(
    root_uri: str, folder_names: Mapping[date, str], pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each page to a hidden temp file and rename it, so a failed or retried task leaves no partial page."""
    file_system, root = arrow_file_system(root_uri)
    for batch in pages:
        for day, offset, body in zip(*batch.columns):
            folder = f"{root}/{folder_names[day.as_py()]}"
            temp_path = f"{folder}/.{offset}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, f"{folder}/{offset}.json")
    return iter(())


def _list_pages(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in folders:
        for uri in batch["uri"].to_pylist():
            file_system, path = arrow_file_system(uri)
            pages = [
                {
                    "file": f"{uri}/{info.base_name}",
                    "modified_at": info.mtime,
                    "size": info.size,
                }
                for info in file_system.get_file_info(FileSelector(path))
                if info.is_file
                and info.extension == "json"
                and info.base_name[0] not in "._"
            ]
            if pages:
                yield pa.RecordBatch.from_pylist(pages)


def _load_pages(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(arrow_file_system)
    for batch in listings:
        for row_index, uri in enumerate(batch["file"].to_pylist()):
            folder, name = uri.rsplit("/", 1)
            file_system, path = get_file_system(folder)
            with file_system.open_input_stream(f"{path}/{name}") as stream:
                yield batch.slice(row_index, 1).append_column(
                    "body", pa.array([stream.read()], pa.binary())
                )
