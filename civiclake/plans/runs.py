"""End-to-end pipeline runs: extract, bronze, silver, gold and the key tests, in that order.

In the same commit that writes a day, each layer stores a marker identifying the extract it processed. A
stage is complete for a day when its marker matches the landing area's. A run can therefore be interrupted
at any point and restarted: completed stages are skipped, and no data is lost or loaded twice.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet, as_day
from civiclake.layers.pages import record_count
from civiclake.operators.tally import sum_by_key
from civiclake.plans.checks import check_silver_ids
from civiclake.plans.extract import extract_into
from civiclake.plans.load import LoadError, LoadOptions, append_pages
from civiclake.plans.publish import publish_gold, republish_stale_days
from civiclake.plans.refine import merge_silver
from civiclake.schema import REQUEST_COUNT
from civiclake.sources.paging import PagedSource, Paging
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "bronze", "silver", "gold")


@dataclass(frozen=True)
class PipelineRunner:
    """Runs the pipeline from `source` into `warehouse`, retrying a failed stage up to `retries` times.

    A stage processes up to `days_per_job` days per Spark job and commit, which limits the work lost to an
    interruption. Every run returns whether the key tests passed; a test failure does not trigger a rollback.
    """

    source: PagedSource
    warehouse: Warehouse
    page_limit: int = Paging.limit
    load_options: LoadOptions = LoadOptions()
    days_per_job: int = 92
    retries: int = 3
    retry_wait_seconds: float = 300

    def run_day(self, day: date | str, again: bool = False) -> bool:
        """Run the pipeline for one day. A completed day is skipped unless `again` forces a new extract."""
        return self._run([as_day(day)], again, across_days=False)

    def catch_up(
        self, first: date | str, last: date | str | None = None, again: bool = False
    ) -> bool:
        """Backfill from `first` through `last`, if given. Each stage processes only its pending days.

        Regardless of how days are ordered or split across calls, each request ends up only in its latest day's
        partition: an earlier day's row never overwrites a later day's, and all stale gold days are republished.
        """
        return self._run(
            self.source.days(DaySet.between(as_day(first), last)),
            again,
            across_days=True,
        )

    def _run(self, days: Sequence[date], again: bool, across_days: bool) -> bool:
        if again:
            self.warehouse.landing.reopen(days)
        for stage in STAGES:
            self._retried(stage, partial(self._finish_stage, stage, days, across_days))
        if across_days:
            self._retried("gold", partial(republish_stale_days, self.warehouse))
        return self._retried("tests", partial(check_silver_ids, self.warehouse))

    def _finish_stage(
        self, stage: str, days: Sequence[date], across_days: bool
    ) -> None:
        pending = get_pending_days(self.warehouse, stage, days)
        log.info(
            "stage %s: %d day(s) to run, %d finished",
            stage,
            len(pending),
            len(days) - len(pending),
        )
        for start in range(0, len(pending), self.days_per_job):
            self._run_stage(
                stage, pending[start : start + self.days_per_job], across_days
            )

    def _run_stage(self, stage: str, dates: Sequence[date], across_days: bool) -> None:
        warehouse, days = self.warehouse, DaySet.of(dates)
        if stage == "extract":
            extract_into(warehouse, self.source, dates, Paging(self.page_limit))
            return
        extracts = warehouse.landing.extracts()
        markers = {str(day): extracts[str(day)] for day in dates}
        if stage == "bronze":
            pages = warehouse.landing.read(days, by_day=True)
            append_pages(
                warehouse, pages, days, self.load_options, markers, by_day=True
            )
        elif stage == "silver":
            merge_silver(warehouse, days, marks=markers, keep_later_days=across_days)
        else:
            publish_gold(warehouse, days, markers)

    def _retried[T](self, stage: str, action: Callable[[], T]) -> T:
        for attempt in range(1, self.retries + 1):
            try:
                return action()
            except LoadError:
                raise
            except Exception:
                log.exception(
                    "stage %s failed on attempt %d, next in %g s",
                    stage,
                    attempt,
                    self.retry_wait_seconds,
                )
                time.sleep(self.retry_wait_seconds)
        return action()


def get_pending_days(
    warehouse: Warehouse, stage: str, days: Sequence[date]
) -> list[date]:
    """Return the subset of `days` whose latest extract has not been processed by `stage`."""
    extracts = warehouse.landing.extracts()
    processed = extracts if stage == "extract" else warehouse.tables[stage].marks
    return [
        day
        for day in days
        if str(day) not in extracts or processed.get(str(day)) != extracts[str(day)]
    ]


def run_models(warehouse: Warehouse, days: DaySet) -> bool:
    """Transform existing tables: merge `days` into silver, overwrite them in gold, and run the key tests."""
    merge_silver(warehouse, days)
    publish_gold(warehouse, days)
    return check_silver_ids(warehouse)


def rebuild_from_pages(warehouse: Warehouse, pages: DataFrame) -> bool:
    """Rebuild bronze, silver and gold in an empty warehouse using only the landed pages."""
    if "rebuilt" not in warehouse.bronze.marks:
        if not warehouse.bronze.read().isEmpty():
            raise LoadError("a rebuild needs a warehouse without bronze rows")
        append_pages(warehouse, pages, marks={"rebuilt": 1})
    return run_models(warehouse, ALL_DAYS)


def count_records_by_layer(warehouse: Warehouse, days: DaySet = ALL_DAYS) -> DataFrame:
    """Return the record count per `layer` for `days`. For gold, this is the sum of its request counts."""
    counts = sum_by_key(
        [],
        warehouse.landing.read(days).select(
            record_count(F.col("body")).alias("landed")
        ),
        warehouse.bronze.read(days).selectExpr("1 AS bronze"),
        warehouse.page_quarantine.read(days).selectExpr("1 AS quarantine"),
        warehouse.silver.read(days).selectExpr("1 AS silver"),
        warehouse.gold.read(days).selectExpr(f"{REQUEST_COUNT} AS gold"),
    )
    return counts.unpivot([], None, "layer", "record_count")
