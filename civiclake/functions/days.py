"""Sets of calendar days that jobs use to scope reads, overwrites and reporting."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def as_day(day: date | str) -> date:
    """Validate a job's day parameter, given as a date or an ISO string such as 2025-04-16, and return a date."""
    if isinstance(day, str):
        return date.fromisoformat(day)
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    raise ValueError(f"a calendar day is required, not {day!r}")


@dataclass(frozen=True)
class DaySet:
    """A set of disjoint, inclusive date ranges. If `undated` is set, it also matches rows with a null date."""

    spans: tuple[tuple[date, date], ...] = ()
    undated: bool = False

    @classmethod
    def of(cls, days: Iterable[date | str | None]) -> DaySet:
        """Build a set from the given days; None matches rows with a null date."""
        days = list(days)
        return cls._merged(
            [(as_day(day),) * 2 for day in days if day is not None], None in days
        )

    @classmethod
    def only(cls, day: date | str) -> DaySet:
        """Build a set containing a single day, which must not be None."""
        return cls.of([as_day(day)])

    @classmethod
    def between(
        cls, first: date | str | None = None, last: date | str | None = None
    ) -> DaySet:
        """Build the inclusive range from `first` to `last`; an omitted bound leaves that end unbounded."""
        first = date.min if first is None else as_day(first)
        last = date.max if last is None else as_day(last)
        if first > last:
            raise ValueError(f"the first day {first} is after the last day {last}")
        return cls(((first, last),))

    @classmethod
    def _merged(cls, spans: Iterable[tuple[date, date]], undated: bool) -> DaySet:
        merged: list[tuple[date, date]] = []
        for first, last in sorted(spans):
            if merged and first - merged[-1][1] <= ONE_DAY:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return cls(tuple(merged), undated)

    @property
    def is_one_day(self) -> bool:
        return (
            not self.undated
            and len(self.spans) == 1
            and self.spans[0][0] == self.spans[0][1]
        )

    def __bool__(self) -> bool:
        return bool(self.spans) or self.undated

    def __contains__(self, day: date | None) -> bool:
        return (
            self.undated
            if day is None
            else any(first <= day <= last for first, last in self.spans)
        )

    def __or__(self, other: DaySet) -> DaySet:
        return DaySet._merged(self.spans + other.spans, self.undated or other.undated)

    def __invert__(self) -> DaySet:
        starts = [
            date.min.toordinal(),
            *(last.toordinal() + 1 for _, last in self.spans),
        ]
        ends = [
            *(first.toordinal() - 1 for first, _ in self.spans),
            date.max.toordinal(),
        ]
        gaps = [
            (date.fromordinal(start), date.fromordinal(end))
            for start, end in zip(starts, ends)
            if start <= end
        ]
        return DaySet(tuple(gaps), not self.undated)

    def __sub__(self, other: DaySet) -> DaySet:
        return ~(~self | other)

    def covers(self, column: str) -> Column:
        """Build a filter for these days on a date or wall-clock column, using ranges for predicate pushdown."""
        if not ~self:
            return F.lit(True)
        predicates = [f"{column} IS NULL"] if self.undated else []
        for first, last in self.spans:
            lower = (
                f"{column} >= DATE'{first}'"
                if first > date.min
                else f"{column} IS NOT NULL"
            )
            upper = f" AND {column} < DATE'{last + ONE_DAY}'" if last < date.max else ""
            predicates.append(f"({lower}{upper})")
        return F.expr(" OR ".join(predicates) or "false")


ALL_DAYS = ~DaySet()
NO_DAYS = DaySet()


def collect_distinct_days(df: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct days in a date or wall-clock column. The result is bounded to one value per day."""
    return [
        day for (day,) in df.selectExpr(f"CAST({column} AS DATE)").distinct().collect()
    ]
