"""A commit log of numbered JSON manifests listing the folders that make up a table or the landing area."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql.types import StructType

from civiclake.functions.days import NO_DAYS, DaySet
from civiclake.sources.files import Folder

UNDATED = "undated"

Markers = Mapping[str, int] | None


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so the job is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot; version 0 means that nothing has been committed yet.

    `folders` maps each day to its partition folders. `adopted` is the URI of an external Parquet table whose
    rows are also included, except for the days in `replaced`. `marks` holds job progress markers, which are
    part of the commit and therefore always consistent with the data.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[date | None, list[str]] = field(default_factory=dict)
    adopted: str | None = None
    replaced: DaySet = NO_DAYS
    marks: Mapping[str, int] = field(default_factory=dict)

    @property
    def is_blank(self) -> bool:
        """Whether this version references no data files."""
        return not self.folders and not self.adopted

    def to_json(self) -> str:
        manifest = {
            "schema": self.schema.jsonValue(),
            "folders": {
                str(day or UNDATED): names for day, names in self.folders.items()
            },
            "adopted": self.adopted,
            "replaced": {
                "spans": self.replaced.spans,
                "undated": self.replaced.undated,
            },
            "marks": self.marks,
        }
        return json.dumps(manifest, default=str, indent=1)

    @classmethod
    def from_json(cls, number: int, text: str) -> Version:
        manifest = json.loads(text)
        spans = tuple(
            (parse_day(first), parse_day(last))
            for first, last in manifest["replaced"]["spans"]
        )
        return cls(
            number=number,
            schema=StructType.fromJson(manifest["schema"]),
            folders={
                parse_day(day): names for day, names in manifest["folders"].items()
            },
            adopted=manifest["adopted"],
            replaced=DaySet(spans, manifest["replaced"]["undated"]),
            marks=manifest["marks"],
        )


def parse_day(text: str) -> date | None:
    return None if text == UNDATED else date.fromisoformat(text)


class VersionLog:
    """The commit log stored in `_versions`. The highest-numbered file is the current version."""

    def __init__(self, root: Folder):
        self._folder = root / "_versions"
        self._seen = Version()

    def latest(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so exponential search finds it in a few probes."""
        number, step = self._seen.number, 1
        while step:
            if self._folder.has(f"{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = Version.from_json(
                number, self._folder.read_text(f"{number}.json")
            )
        return self._seen

    def commit(self, draft: Version, marks: Markers = None) -> Version:
        """Commit `draft`, a modified copy of the latest version, as the next version, merging in `marks`."""
        version = replace(
            draft, number=draft.number + 1, marks={**draft.marks, **(marks or {})}
        )
        try:
            self._folder.add_text(f"{version.number}.json", version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another job"
            ) from error
        self._seen = version
        return version
