"""Jobs that load landed pages into the bronze table and maintain it."""

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

from civiclake.functions.days import ALL_DAYS, DaySet, collect_distinct_days
from civiclake.functions.wallclock import day_of
from civiclake.layers.bronze import RESERVED_COLUMNS, UNREADABLE_PAGE, validate_pages
from civiclake.layers.pages import LINEAGE_COLUMNS, OTHER_FIELDS, count_populated_fields
from civiclake.operators.filters import filter_without_pushdown
from civiclake.schema import BRONZE_COLUMNS, RECORD_FIELDS, TEXT
from civiclake.sources.tables import Transaction, DayPartitionedTable
from civiclake.sources.versions import Markers
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Metadata key that stores the source JSON field name of a column added by schema evolution.
_SOURCE_FIELD = "source_field"


class LoadError(ValueError):
    """Raised when pages cannot be loaded as requested. No data has been written."""


@dataclass(frozen=True)
class LoadOptions:
    """`strict` fails the load before writing if any page is unreadable or any record is rejected.

    `decode_addresses` also populates the address columns when the source sends them as JSON-encoded strings.
    """

    strict: bool = False
    decode_addresses: bool = False


def validate_pages_for_bronze(
    bronze: DayPartitionedTable, pages: DataFrame, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Run `validate_pages` against the current schema of `bronze`."""
    records = validate_pages(
        pages,
        _get_added_columns(bronze),
        options.decode_addresses,
        OTHER_FIELDS in bronze.schema.names,
    )
    if options.strict and (
        failure := filter_without_pushdown(
            records.select(*LINEAGE_COLUMNS, "reason"), F.isnotnull("reason")
        ).first()
    ):
        raise LoadError(
            f"{failure.page_path}, record {failure.record_index}: {failure.reason}"
        )
    return records


def stage_entries(
    bronze: DayPartitionedTable, records: DataFrame, by_day: bool = False
) -> tuple[Transaction, DataFrame]:
    """Stage the `records` that passed validation and return the uncommitted transaction and the rejected rows.

    Valid and rejected rows are split in a single pass, so each page is parsed once.
    """
    txn = Transaction(bronze)
    return txn, txn.write_unless(records, F.isnotnull("reason"), by_day)


def append_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    days: DaySet = ALL_DAYS,
    options: LoadOptions = LoadOptions(),
    marks: Markers = None,
    by_day: bool = False,
) -> None:
    """Append valid records from the landing partitions for `days` to bronze and quarantine the rest.

    Creates the table if it does not exist. The quarantine retains only the failures from each day's latest load.
    If the pages were read `by_day`, the task that parses a page also writes its records, avoiding a shuffle.
    """
    records = validate_pages_for_bronze(
        warehouse.bronze, pages.filter(days.covers("date_reference")), options
    )
    txn, rejected = stage_entries(warehouse.bronze, records, by_day)
    warehouse.page_quarantine.replace(rejected, days)
    txn.commit(marks)


def reload_days(
    warehouse: Warehouse, pages: DataFrame, options: LoadOptions = LoadOptions()
) -> list[date]:
    """Overwrite each landed day in bronze with the records in its landing partition created on that day.

    Unlike appending, this is idempotent. Days with an unreadable page would be incomplete, so they are
    left unchanged. Returns the skipped days.
    """
    records = validate_pages_for_bronze(warehouse.bronze, pages, options)
    in_wrong_partition = ~day_of("created_date").eqNullSafe(F.col("date_reference"))
    reason = F.coalesce(
        "reason", F.when(in_wrong_partition, "created_date: not_on_folder_day")
    )
    txn, rejected = stage_entries(
        warehouse.bronze, records.withColumn("reason", reason)
    )
    typed_record_json = F.when(
        F.isnotnull("record_index"), F.to_json(F.struct(*BRONZE_COLUMNS))
    )
    rejected = rejected.withColumn(
        "raw_record", F.coalesce("raw_record", typed_record_json)
    )

    landed_days = DaySet.of(collect_distinct_days(pages, "date_reference"))
    skipped_days = sorted(
        collect_distinct_days(
            rejected.filter(F.col("reason") == UNREADABLE_PAGE), "date_reference"
        )
    )
    warehouse.page_quarantine.replace(rejected, landed_days)
    txn.replace_only(landed_days - DaySet.of(skipped_days))
    txn.commit()
    if skipped_days:
        log.warning(
            "not reloaded because of an unreadable page: %s",
            ", ".join(map(str, skipped_days)),
        )
    return skipped_days


def compact_bronze(warehouse: Warehouse, days: DaySet = ALL_DAYS) -> None:
    """Rewrite bronze to remove exact duplicates caused by retries, keeping every distinct version."""
    txn = Transaction(warehouse.bronze)
    df = txn.before(days)
    if OTHER_FIELDS in df.columns:
        # Map columns are not comparable, so deduplicate on their sorted entries.
        df = df.withColumn("_entries", F.sort_array(F.map_entries(OTHER_FIELDS)))
    deduplicated = df.dropDuplicates(
        [name for name in df.columns if name not in (*LINEAGE_COLUMNS, OTHER_FIELDS)]
    )
    txn.write(deduplicated, replacing=days, within=days)
    txn.commit()


def add_new_fields(
    bronze: DayPartitionedTable, pages: DataFrame, max_new_columns: int = 200
) -> dict[str, str]:
    """Evolve the bronze schema to cover every populated field in `pages`. Returns {new column: source field}.

    The `max_new_columns` most frequent new fields each get a string column; the rest go in the `other_fields` map.
    The new columns are null for existing rows and are populated by subsequent loads.
    """
    known_fields = [*RECORD_FIELDS, *_get_added_columns(bronze).values()]
    new_fields = count_populated_fields(pages).filter(
        (F.col("filled") > 0) & ~F.col("field_name").isin(known_fields)
    )
    field_counts = (
        new_fields.groupBy("field_name")
        .agg(F.sum("filled").alias("uses"))
        .orderBy(F.desc("uses"), "field_name")
    )
    top_fields = [name for name, _ in field_counts.take(max_new_columns + 1)]
    fields_to_add = sorted(top_fields[:max_new_columns])
    if len(top_fields) > max_new_columns:
        bronze.add_columns([StructField(OTHER_FIELDS, MapType(TEXT, TEXT))])
    used_names = {*bronze.schema.names, *RESERVED_COLUMNS}
    columns: dict[str, str] = {}
    for field in fields_to_add:
        columns[_unique_column_name(field, used_names | columns.keys())] = field
    bronze.add_columns(
        StructField(name, TEXT, metadata={_SOURCE_FIELD: field})
        for name, field in columns.items()
    )
    log.info("new bronze columns: %s", ", ".join(columns) or "none")
    return columns


def _get_added_columns(bronze: DayPartitionedTable) -> dict[str, str]:
    return {
        column.name: column.metadata[_SOURCE_FIELD]
        for column in bronze.schema
        if _SOURCE_FIELD in column.metadata
    }


def _unique_column_name(field: str, used_names: Collection[str]) -> str:
    name = re.sub(r"[^a-z0-9]+", "_", field.lower())
    while name in used_names or not name[:1].isalpha():
        name = f"source_{name}"
    return name
