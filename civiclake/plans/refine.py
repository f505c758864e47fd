"""Jobs that write the silver table."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, ONE_DAY, DaySet, collect_distinct_days
from civiclake.functions.parsing import safe_cast_sql
from civiclake.functions.wallclock import day_of
from civiclake.layers.bronze import parse_valid_records
from civiclake.layers.silver import (
    CREATION_DAY,
    ID,
    HAS_KEY_AND_CREATED_DATE,
    RECENCY_COLUMNS,
    deduplicate_for_merge,
    filter_newer_versions,
    get_latest_versions,
    with_process_time,
)
from civiclake.operators.dedup import deduplicate_by_key
from civiclake.operators.filters import filter_without_pushdown
from civiclake.operators.joins import null_safe_join
from civiclake.operators.key_tests import failing_rows
from civiclake.operators.merge import stage_merge
from civiclake.plans.checks import with_quarantine_metadata, check_silver_ids
from civiclake.plans.publish import commit_with_gold
from civiclake.schema import BIGINT
from civiclake.session import materialize, scratch_scope
from civiclake.sources.tables import Transaction
from civiclake.sources.versions import Markers
from civiclake.sources.warehouse import Warehouse


def merge_day(
    warehouse: Warehouse, day: date | str, run_time: datetime | None = None
) -> None:
    """Deduplicate one day of bronze and upsert it into silver, creating the table if it does not exist."""
    merge_silver(warehouse, DaySet.only(day), run_time)


@scratch_scope()
def merge_silver(
    warehouse: Warehouse,
    days: DaySet = ALL_DAYS,
    run_time: datetime | None = None,
    marks: Markers = None,
    keep_later_days: bool = False,
) -> None:
    """Upsert the latest bronze row per request in `days` into silver, equivalent to daily merges in date order.

    With `keep_later_days`, requests that already exist in a later silver partition are left unchanged.
    """
    existing_rows = None
    if keep_later_days and days.spans:
        later_rows = warehouse.silver.read(
            DaySet.between(first=days.spans[0][0] + ONE_DAY)
        )
        existing_rows = None if later_rows.isEmpty() else later_rows
    # Within a single day no request can change partition, so rows are written without sorting by day.
    by_day = existing_rows is not None or not days.is_one_day
    latest_rows = with_process_time(
        deduplicate_for_merge(warehouse.bronze.read(days), by_day, existing_rows),
        run_time,
    )
    stage_merge(
        warehouse.silver,
        latest_rows,
        ID,
        days,
        sorted_by=CREATION_DAY if by_day else None,
    ).commit(marks)


def rebuild_silver(warehouse: Warehouse, run_time: datetime | None = None) -> bool:
    """Overwrite silver with the latest version of every request in bronze. Returns whether the key tests pass."""
    bronze = warehouse.bronze.read()
    warehouse.bronze_quarantine.replace(find_unidentified_rows(bronze))
    warehouse.silver.replace(with_process_time(get_latest_versions(bronze), run_time))
    return check_silver_ids(warehouse)


def find_unidentified_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows missing a key or creation time, formatted for `bronze_quarantine`."""
    reason = F.when(F.isnull("unique_key"), "no_key").otherwise("no_creation_time")
    return with_quarantine_metadata(
        bronze.filter(f"NOT ({HAS_KEY_AND_CREATED_DATE})"), reason
    )


def apply_late_updates(
    warehouse: Warehouse, records: DataFrame, run_time: datetime | None = None
) -> DaySet:
    """Apply late-arriving closures and updates from source `records` to existing requests in silver and gold.

    A daily run misses these because it reads only the requests created on its day. No rows are inserted,
    and only the affected days are republished. Returns those days.
    """
    updates = filter_newer_versions(
        warehouse.silver.read(), get_latest_versions(parse_valid_records(records))
    )
    txn = stage_merge(warehouse.silver, with_process_time(updates, run_time), ID)
    if txn.days:
        commit_with_gold(warehouse, txn)
    return txn.days


@scratch_scope()
def apply_withdrawals(
    warehouse: Warehouse,
    records: DataFrame,
    days: DaySet = ALL_DAYS,
    max_share: float | None = None,
) -> DaySet:
    """Move requests in `days` that were deleted at the source from silver to `silver_quarantine`.

    Merges never delete rows, so gold would otherwise count them indefinitely. `records` must be a full snapshot
    of the source. To guard against a truncated snapshot, set `max_share`: the job fails without writing if a larger
    fraction of rows would be removed. Only the affected days are rewritten and republished. Returns those days.
    """
    txn = Transaction(warehouse.silver)
    source_ids = filter_without_pushdown(
        records.selectExpr(f"{safe_cast_sql('unique_key', BIGINT)} AS {ID}"),
        F.isnotnull(ID),
    )
    existing_rows = txn.before(days).select(ID, "dt_created").dropna(subset=ID)
    withdrawn = materialize(
        null_safe_join(existing_rows, source_ids.distinct(), [ID], "left_anti")
    )
    if max_share is not None and withdrawn.count() > max_share * existing_rows.count():
        raise ValueError(
            f"the export lacks more than {max_share:.0%} of silver's requests; is it complete?"
        )
    if affected_days := DaySet.of(collect_distinct_days(withdrawn, "dt_created")):
        rows = txn.before(affected_days)
        withdrawn_ids = withdrawn.select(ID).distinct()
        _quarantine_once(
            warehouse,
            txn,
            "withdrawals",
            null_safe_join(rows, withdrawn_ids, [ID], "left_semi"),
            F.lit("withdrawn"),
        )
        txn.write(
            null_safe_join(rows, withdrawn_ids, [ID], "left_anti"),
            replacing=affected_days,
        )
        commit_with_gold(warehouse, txn)
    return affected_days


@scratch_scope()
def repair_silver_keys(warehouse: Warehouse) -> bool:
    """Keep the latest row per ID and move duplicates and rows with a null ID to `silver_quarantine`.

    Only partitions that contain a failing row are rewritten. Returns whether the key tests pass afterwards.
    """
    txn = Transaction(warehouse.silver)
    # A materialized row number distinguishes the retained row from its exact duplicates.
    failures = materialize(
        failing_rows(txn.before(), ID).withColumn(
            "row_number", F.monotonically_increasing_id()
        )
    )
    if affected_days := DaySet.of(collect_distinct_days(failures, "dt_created")):
        latest_rows = deduplicate_by_key(
            failures.dropna(subset=ID), [ID], RECENCY_COLUMNS
        )
        reason = F.when(F.isnull(ID), "no_id").otherwise("superseded")
        _quarantine_once(
            warehouse,
            txn,
            "repair",
            failures.join(latest_rows, "row_number", "left_anti"),
            reason,
        )
        valid_rows = null_safe_join(
            txn.before(affected_days), failures.select(ID).distinct(), [ID], "left_anti"
        )
        txn.write(
            valid_rows.unionByName(latest_rows.drop("test_name", "row_number")),
            replacing=affected_days,
        )
        txn.commit()
    return check_silver_ids(warehouse)


def _quarantine_once(
    warehouse: Warehouse,
    txn: Transaction,
    job_name: str,
    removed_rows: DataFrame,
    reason: Column,
) -> None:
    """Quarantine the rows `txn` is about to remove, unless an interrupted run of the same job already did."""
    quarantine = warehouse.silver_quarantine
    if quarantine.marks.get(job_name) != txn.base.number:
        quarantine.append(
            with_quarantine_metadata(removed_rows, reason), {job_name: txn.base.number}
        )
