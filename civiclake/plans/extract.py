"""Extract jobs that fetch pages from the source and write them to the landing area."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import as_day, collect_distinct_days
from civiclake.layers.pages import parse_page_records
from civiclake.session import materialize, scratch_scope
from civiclake.sources.landing import LandingArea
from civiclake.sources.paging import PagedSource, Paging
from civiclake.sources.service import PageFetchError, ServiceSource
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keep row groups small: Spark reads thousands of rows per batch, and each row here can be a multi-megabyte page.
_PAGE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "16"}


def scan_source(
    source: PagedSource, days: Sequence[date], paging: Paging = Paging()
) -> DataFrame:
    """Return the source records for `days` with all fields and page lineage, without landing them."""
    pages = source.pages(days, paging)
    return parse_page_records(
        pages.selectExpr(
            "*", "concat(date_reference, '/', page_offset, '.json') AS page_path"
        )
    )


@scratch_scope()
def extract_days(
    source: PagedSource,
    landing: LandingArea,
    days: Sequence[date | str],
    paging: Paging = Paging(),
) -> None:
    """Write the source pages for `days` to the landing area in a single job, leaving other days unchanged.

    Starting at offset 0 overwrites each day's existing pages. Starting at a later offset resumes the
    day's latest extract and preserves its pages below that offset.
    """
    days = sorted({as_day(day) for day in days})
    if days:
        pages = source.pages(days, paging)
        landing.write(
            pages, days, paging.first_offset, complete=paging.stop_offset is None
        )
        log.info("landed %d day(s) from %s to %s", len(days), days[0], days[-1])


@scratch_scope()
def extract_with_log(
    service: ServiceSource,
    warehouse: Warehouse,
    days: Sequence[date | str],
    paging: Paging = Paging(),
) -> list[date]:
    """Extract like `extract_days`, log every request to `extract_attempts`, and return the failed days.

    If a page fails permanently, nothing is landed for its day and the existing pages stay. Other days continue.
    """
    days, started_at = sorted({as_day(day) for day in days}), datetime.now(UTC)
    attempts = materialize(service.attempts(days, paging), _PAGE_WRITE_OPTIONS)
    warehouse.extract_attempts.append(
        attempts.withColumn("run_started", F.lit(started_at))
    )
    failed_days = sorted(
        collect_distinct_days(attempts.filter("outcome = 'failed'"), "date_reference")
    )
    pages = attempts.filter(
        (F.col("outcome") == "page") & ~F.col("date_reference").isin(failed_days)
    )
    fetched_days = [day for day in days if day not in failed_days]
    warehouse.landing.write(
        pages, fetched_days, paging.first_offset, complete=paging.stop_offset is None
    )
    if failed_days:
        log.error(
            "not landed because a page was given up: %s",
            ", ".join(map(str, failed_days)),
        )
    return failed_days


def extract_into(
    warehouse: Warehouse, source: PagedSource, days: Sequence[date], paging: Paging
) -> None:
    """Extract `days` from any source, logging attempts for a `ServiceSource`. Raises if any day fails."""
    if not isinstance(source, ServiceSource):
        extract_days(source, warehouse.landing, days, paging)
    elif failed_days := extract_with_log(source, warehouse, days, paging):
        raise PageFetchError(
            f"{len(failed_days)} day(s) could not be extracted, the first being {failed_days[0]}"
        )


def reland_days(
    source: PagedSource, landing: LandingArea, limit: int = Paging.limit
) -> None:
    """Re-extract every day in the landing area to replace stale or corrupt pages."""
    extract_days(source, landing, landing.days(), Paging(limit))


def restore_pages(landing: LandingArea, archived_pages: DataFrame) -> None:
    """Restore a table of archived pages to the landing area as files, without validating them."""
    landing.write(
        archived_pages,
        collect_distinct_days(archived_pages, "date_reference"),
        complete=False,
    )
