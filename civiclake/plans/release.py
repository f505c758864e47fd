"""Release rejected records from quarantine so that one invalid value does not exclude a request from gold.

Each release gets a sequence number and is first written to `released_records`. Bronze, silver and the quarantine
then each track what they have already applied, so interrupted or repeated runs are idempotent.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import DaySet, collect_distinct_days
from civiclake.layers.bronze import nullify_invalid_values
from civiclake.layers.silver import (
    ID,
    HAS_KEY_AND_CREATED_DATE,
    get_latest_versions,
    with_process_time,
)
from civiclake.operators.filters import filter_without_pushdown
from civiclake.operators.joins import null_safe_join
from civiclake.operators.merge import stage_merge_if_newer
from civiclake.plans.publish import commit_with_gold
from civiclake.schema import BRONZE_COLUMNS
from civiclake.session import materialize, scratch_scope
from civiclake.sources.tables import DayPartitionedTable
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RELEASE_KEY = "release"
# Reloading a day rejects the same records again, possibly on different pages, so the key excludes the page.
_RECORD_KEY_COLUMNS = ("date_reference", "raw_record")


@scratch_scope()
def release_quarantine(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Load the rejected records that have a valid key and creation time, replacing invalid values with null.

    All are appended to bronze. In silver, the latest record per request is inserted, or overwrites rows with a
    strictly earlier resolution action time; the affected days are republished. `released_records` stores each
    record's raw text and its `nulled_columns`. All other records stay in quarantine with their rejection reason.
    """
    quarantine = warehouse.page_quarantine
    release_log = warehouse.released_records
    cleaned = nullify_invalid_values(quarantine.read().filter("raw_record IS NOT NULL"))
    releasable = materialize(
        filter_without_pushdown(
            cleaned, F.expr(f"{HAS_KEY_AND_CREATED_DATE} AND size(nulled_columns) > 0")
        )
    )
    days = DaySet.of(collect_distinct_days(releasable, "date_reference"))
    if days:
        release_number = release_log.marks.get(_RELEASE_KEY, 0) + 1
        new_records = null_safe_join(
            releasable,
            release_log.read(days).select(*_RECORD_KEY_COLUMNS).distinct(),
            _RECORD_KEY_COLUMNS,
            "left_anti",
        )
        release_log.append(
            new_records.withColumn(_RELEASE_KEY, F.lit(release_number)),
            {_RELEASE_KEY: release_number},
        )
        log.info("release %d is recorded", release_number)

    if (
        pending_rows := _read_pending_releases(warehouse.bronze, release_log)
    ) is not None:
        warehouse.bronze.append(
            _with_added_columns(pending_rows, warehouse.bronze), release_log.marks
        )
    if (
        pending_rows := _read_pending_releases(warehouse.silver, release_log)
    ) is not None:
        latest_rows = with_process_time(
            get_latest_versions(pending_rows.select(*BRONZE_COLUMNS)), run_time
        )
        txn = stage_merge_if_newer(
            warehouse.silver, latest_rows, ID, ["dt_resolution_action_updated"]
        )
        commit_with_gold(warehouse, txn, release_log.marks)
    if days:
        released_keys = releasable.select(*_RECORD_KEY_COLUMNS).distinct()
        quarantine.replace(
            null_safe_join(
                quarantine.read(days), released_keys, _RECORD_KEY_COLUMNS, "left_anti"
            ),
            days,
        )


def _read_pending_releases(
    table: DayPartitionedTable, release_log: DayPartitionedTable
) -> DataFrame | None:
    last_applied = table.marks.get(_RELEASE_KEY, 0)
    return (
        release_log.read().filter(F.col(_RELEASE_KEY) > last_applied)
        if last_applied < release_log.marks.get(_RELEASE_KEY, 0)
        else None
    )


def _with_added_columns(df: DataFrame, bronze: DayPartitionedTable) -> DataFrame:
    """Populate the columns added to bronze by schema evolution from each rejected record's raw JSON."""
    added_ddl = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in bronze.read().dtypes
        if name not in df.columns
    )
    return (
        df.select("*", F.inline(F.array(F.from_json("raw_record", added_ddl))))
        if added_ddl
        else df
    )
