"""Jobs that write the gold table."""

import hashlib
import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet, collect_distinct_days
from civiclake.functions.wallclock import day_of
from civiclake.layers.gold import daily_metrics
from civiclake.operators.tally import sum_by_key
from civiclake.plans.checks import store_test_failures
from civiclake.schema import REQUEST_COUNT
from civiclake.sources.tables import Transaction
from civiclake.sources.versions import Markers, Version
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Marker set once the initial full refresh has published all days, including those of an adopted table.
_REFRESHED_MARKER = "refreshed"


def publish_day(warehouse: Warehouse, day: date | str) -> None:
    """Overwrite one day's gold partition, creating the table if it does not exist."""
    publish_gold(warehouse, DaySet.only(day))


def publish_gold(
    warehouse: Warehouse, days: DaySet = ALL_DAYS, marks: Markers = None
) -> None:
    """Overwrite `days` in gold with metrics computed from silver. Days with no silver rows are cleared."""
    _publish(warehouse, warehouse.silver.log.latest(), days, marks)


def republish_stale_days(warehouse: Warehouse) -> DaySet:
    """Republish and return the days whose silver partitions differ from those gold was built from."""
    silver_version = warehouse.silver.log.latest()
    gold_version = warehouse.gold.log.latest()
    days = silver_version.folders.keys() | gold_version.folders.keys()
    if stale_days := DaySet.of(
        day
        for day in days
        if not _build_lineage_markers(silver_version, [day]).items()
        <= gold_version.marks.items()
    ):
        _publish(warehouse, silver_version, stale_days)
        log.info("republished the gold days that had fallen behind silver")
    return stale_days


def refresh_gold(warehouse: Warehouse) -> DaySet:
    """Republish and return the days that changed in silver since they were last published.

    A daily run overwrites only its own partition, so a request that moved into it is still counted under its old
    day until this job runs. Backfills and repairs are also picked up. The first run is a full refresh.
    """
    if _REFRESHED_MARKER in warehouse.gold.marks:
        return republish_stale_days(warehouse)
    publish_gold(warehouse, marks={_REFRESHED_MARKER: 1})
    return ALL_DAYS


def commit_with_gold(
    warehouse: Warehouse, silver_txn: Transaction, marks: Markers = None
) -> None:
    """Commit a silver transaction and republish the affected days in gold.

    Gold is committed first, so if the job fails between the commits, a rerun detects the same change and does both.
    """
    _publish(warehouse, silver_txn.outcome(), silver_txn.days)
    silver_txn.commit(marks)


def publish_passing_days(warehouse: Warehouse) -> DataFrame:
    """Run the silver key tests and publish only the days with no failing rows.

    Failing days keep their existing gold data, and their failing rows are stored in `test_failures`. Returns one
    row per silver day with its test results and current gold counts.
    """
    failures = store_test_failures(warehouse)
    publish_gold(warehouse, ~DaySet.of(collect_distinct_days(failures, "dt_created")))

    day = day_of("dt_created").alias("dt_reference")
    test_name = F.col("reason")
    report = sum_by_key(
        ["dt_reference"],
        warehouse.silver.read().select(day, F.lit(1).alias("silver_rows")),
        failures.select(
            day,
            (test_name == "not_null").alias("null_id_rows"),
            (test_name == "unique").alias("repeated_id_rows"),
        ),
        warehouse.gold.read().selectExpr(
            "dt_reference", "1 AS gold_rows", f"{REQUEST_COUNT} AS gold_requests"
        ),
    )
    return report.filter("silver_rows > 0").selectExpr(
        "* EXCEPT (gold_rows, gold_requests)",
        "null_id_rows + repeated_id_rows = 0 AS published",
        "gold_rows",
        "gold_requests",
    )


def _publish(
    warehouse: Warehouse, silver_version: Version, days: DaySet, marks: Markers = None
) -> None:
    txn = Transaction(warehouse.gold)
    txn.write(
        daily_metrics(warehouse.silver.read(days, silver_version)),
        replacing=days,
        within=days,
    )
    published_days = (day for day in txn.outcome().folders if day in days)
    txn.commit(
        {**_build_lineage_markers(silver_version, published_days), **(marks or {})}
    )


def _build_lineage_markers(
    silver_version: Version, days: Iterable[date | None]
) -> dict[str, int]:
    """Return one marker per day that fingerprints the silver partition directories it was built from."""
    sources = {
        day: (
            silver_version.folders.get(day),
            bool(silver_version.adopted) and day not in silver_version.replaced,
        )
        for day in days
    }
    digests = {
        day: hashlib.sha256(repr(source).encode()).digest()
        for day, source in sources.items()
    }
    return {
        f"silver {day}": int.from_bytes(digest[:8]) for day, digest in digests.items()
    }
