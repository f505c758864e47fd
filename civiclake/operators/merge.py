"""Single-key MERGE (upsert) for DataFrames and stored tables.

An incoming row overwrites every target row with the same key, so existing duplicates are preserved.
It is inserted if there is no match. Null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet, collect_distinct_days
from civiclake.functions.wallclock import day_of
from civiclake.operators.dedup import deduplicate_by_key, replicate_rows
from civiclake.operators.joins import null_safe_join
from civiclake.session import briefly_materialized
from civiclake.sources.tables import Transaction, DayPartitionedTable


def join_incoming(
    target_df: DataFrame, incoming_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join each target row to its matching incoming row, added as the struct column `incoming`."""
    lookup_df = incoming_df.filter(f"{key} IS NOT NULL").selectExpr(
        key, "struct(*) AS incoming"
    )
    return null_safe_join(target_df, lookup_df, [key], how)


def find_unmatched_rows(
    target_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is null or missing from the target."""
    return incoming_df.join(target_df.select(key).distinct(), key, "left_anti")


def merge(
    target_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the target after upserting `incoming_df`, which must have at most one row per non-null key.

    With `version_columns`, a target row is overwritten only if the incoming row is strictly greater in those columns.
    """
    overwrite_condition = "incoming IS NOT NULL"
    if version_columns:
        incoming_version = ", ".join(f"incoming.{name}" for name in version_columns)
        overwrite_condition += (
            f" AND struct({incoming_version}) > struct({', '.join(version_columns)})"
        )
    updated_df = (
        join_incoming(target_df, incoming_df, key, "left")
        .selectExpr("*", f"{overwrite_condition} AS _overwrite")
        .selectExpr(
            *(
                f"if(_overwrite, incoming.{name}, {name}) AS {name}"
                for name in target_df.columns
            )
        )
    )
    return updated_df.unionByName(find_unmatched_rows(target_df, incoming_df, key))


def stage_merge(
    table: DayPartitionedTable,
    incoming_df: DataFrame,
    key: str,
    incoming_days: DaySet = ALL_DAYS,
    sorted_by: str | None = None,
) -> Transaction:
    """Stage an upsert of `incoming_df` (at most one row per non-null key) into `table`; the caller commits it.

    Every incoming row ends up in the table, so they are written first, which also avoids recomputing them.
    Only the day partitions containing a matching key are then rewritten, without the matched rows.
    A merge of only new keys is therefore just an append. For `sorted_by`, see `Transaction.write`.
    """
    transaction = Transaction(table)
    transaction.write(incoming_df, within=incoming_days, sorted_by=sorted_by)
    if transaction.base.is_blank or not transaction.days:
        return transaction
    written_df = transaction.written()
    match_counts_df = (
        _find_matched_rows(transaction, written_df, key)
        .groupBy(key, day_of(table.day_column).alias("_day"))
        .count()
    )
    with briefly_materialized(match_counts_df, table.root.spark) as matched_df:
        if affected_days := DaySet.of(collect_distinct_days(matched_df, "_day")):
            duplicate_counts_df = (
                matched_df.groupBy(key)
                .agg((F.sum("count") - 1).alias("_further"))
                .filter("_further > 0")
            )
            duplicates_df = replicate_rows(
                written_df.join(duplicate_counts_df, key), "_further"
            )
            unmatched_df = transaction.before(affected_days).join(
                matched_df, key, "left_anti"
            )
            transaction.write(
                unmatched_df.unionByName(duplicates_df), replacing=affected_days
            )
    return transaction


def stage_merge_if_newer(
    table: DayPartitionedTable,
    versions_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
) -> Transaction:
    """Like `stage_merge`, but with multiple versions per key: the latest by `version_columns` overwrites older rows."""
    transaction = Transaction(table)
    latest_df = deduplicate_by_key(versions_df, [key], version_columns)
    if transaction.base.is_blank:
        transaction.write(latest_df)
        return transaction
    with briefly_materialized(latest_df, table.root.spark) as incoming_df:
        affected_days = DaySet.of(
            collect_distinct_days(
                _find_matched_rows(transaction, incoming_df, key), table.day_column
            )
        )
        transaction.write(
            merge(transaction.before(affected_days), incoming_df, key, version_columns),
            replacing=affected_days,
        )
    return transaction


def _find_matched_rows(
    transaction: Transaction, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the table rows matching an incoming key. All partitions are searched, as a row's day may have changed.

    Keys increase over time, so filtering on the key range lets the scan skip most old files.
    """
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    candidates_df = transaction.before().filter(F.col(key).between(min_key, max_key))
    return candidates_df.join(incoming_df, key, "left_semi")
