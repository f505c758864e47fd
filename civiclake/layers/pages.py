"""Parse landed pages into raw records.

A page is readable if its body is a JSON array of objects. Any other page yields no records;
truncated or malformed pages are never partially parsed.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.parsing import (
    quote_json_numbers,
    safe_cast_sql,
    parse_json_strict,
)
from civiclake.schema import RECORD_FIELDS, TIME

# Columns that trace a record back to its landed page.
LINEAGE_COLUMNS = ("page_path", "record_index", "date_reference", "page_offset")

# Map column for a record's non-null fields that have no dedicated column.
OTHER_FIELDS = "other_fields"


def parse_page(body: Column, record_type: str) -> Column:
    """Parse a page into an array of `record_type`, or null if the page is unreadable."""

    def null_unless_all_objects(records: Column) -> Column:
        return F.when(F.forall(records, F.isnotnull), records)

    return F.transform(
        F.array(parse_json_strict(body, f"ARRAY<{record_type}>")),
        null_unless_all_objects,
    )[0]


def record_count(body: Column) -> Column:
    """Return the number of records on a page, or null if it is unreadable."""
    return F.array_size(parse_page(body, "STRUCT<unused: STRING>")).cast("bigint")


def explode_page_entries(
    pages: DataFrame,
    fields: Mapping[str, str],
    location_members: Collection[str] = (),
    include_other_fields: bool = False,
) -> DataFrame:
    """Return one row per record, with `fields` (column name to JSON name) as strings and a `readable` flag.

    An empty or unreadable page yields one row with a null `record_index`. Numeric values of
    `location_members` also keep their original formatting. `include_other_fields` adds the `OTHER_FIELDS` column.
    """
    quoted_names = {
        column: "`" + name.replace("`", "``") + "`" for column, name in fields.items()
    }
    source_schema = (
        f"STRUCT<{', '.join(f'{name}: STRING' for name in quoted_names.values())}>"
    )
    target_schema = (
        f"ARRAY<STRUCT<{', '.join(f'{column}: STRING' for column in fields)}>>"
    )

    # The parser normalizes unquoted decimals (1.50 to 1.5) and -0 (to 0). Reparse the few affected pages
    # with those numbers quoted to preserve their original formatting.
    values = ", ".join(f"record.{column}" for column in fields)
    is_decimal = r"value < ':' AND value RLIKE r'\A-?\d+\.\d+(E-?\d+)?\z'"
    has_decimal = f"exists(array({values}), value -> {is_decimal})"
    if location_members:
        has_decimal += rf""" OR record.location RLIKE r'"(?:{"|".join(location_members)})":-?\d+\.'"""
    needs_reparse = F.expr(f"exists(records, record -> {has_decimal})") | F.col(
        "body"
    ).rlike(r"-0\s*[,}]")
    field_names = [
        *(name for name in fields.values() if name.isidentifier()),
        *location_members,
    ]
    reparsed = parse_page(
        quote_json_numbers(F.col("body"), field_names), source_schema
    ).cast(target_schema)

    parsed = pages.withColumn(
        "records", parse_page(F.col("body"), source_schema).cast(target_schema)
    )
    parsed = parsed.withColumn(
        "records", F.when(needs_reparse, reparsed).otherwise(F.col("records"))
    )
    # Compute `readable` first: referencing `records` after the explode would copy the whole page into every row.
    flagged = parsed.withColumn("readable", F.isnotnull("records"))
    if include_other_fields:
        return _with_other_fields(flagged, list(fields.values()))
    entries = flagged.selectExpr(
        "*", "posexplode_outer(records) AS (record_index, record)"
    )
    return entries.selectExpr(*LINEAGE_COLUMNS, "readable", "record.*")


def parse_page_records(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the records of all readable pages, with lineage columns and `fields` (default: all) as strings."""
    entries = explode_page_entries(
        pages, {name: name for name in fields or RECORD_FIELDS}
    )
    return entries.filter("record_index IS NOT NULL").drop("readable")


def summarize_pages(records: DataFrame) -> DataFrame:
    """Aggregate `parse_page_records` output to a record count and creation time range per day and page offset."""
    timestamps = records.selectExpr(
        "date_reference",
        "page_offset",
        f"{safe_cast_sql('created_date', TIME)} AS created",
    )
    return timestamps.groupBy("date_reference", "page_offset").agg(
        F.count("*").alias("record_count"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def count_populated_fields(pages: DataFrame) -> DataFrame:
    """Count the records with a non-null value (`filled`) per partition date and top-level field.

    The row with a null `field_name` holds the day's total record count.
    """
    record = F.explode(parse_page(F.col("body"), "MAP<STRING, STRING>")).alias("record")
    # There are few distinct combinations of populated fields, so pre-aggregate by them before exploding.
    is_filled = F.transform(F.map_values("record"), F.isnotnull).alias("is_filled")
    field_set_counts = (
        pages.select("date_reference", record)
        .select("date_reference", F.map_keys("record").alias("names"), is_filled)
        .groupBy("date_reference", "names", "is_filled")
        .count()
    )
    fields = field_set_counts.selectExpr(
        "*", "filter(names, (name, position) -> is_filled[position]) AS filled_names"
    )
    fields = fields.selectExpr(
        "*", "explode(array_append(array_distinct(names), NULL)) AS field_name"
    )
    populated_count_sql = "sum(if(field_name IS NULL OR array_contains(filled_names, field_name), count, 0)) AS filled"
    return fields.groupBy("date_reference", "field_name").agg(
        F.expr(populated_count_sql)
    )


def _with_other_fields(parsed: DataFrame, known_fields: list[str]) -> DataFrame:
    record_maps = parse_page(
        quote_json_numbers(F.col("body"), [r"\w+"]), "MAP<STRING, STRING>"
    )
    entries = parsed.withColumn("members", record_maps).selectExpr(
        "*", "posexplode_outer(arrays_zip(records, members)) AS (record_index, entry)"
    )
    # JSON allows duplicate keys but a map does not. Keep the last occurrence, as for all other fields.
    reversed_members = F.reverse(F.map_entries("entry.members"))
    unknown_fields = F.array_except(F.map_keys("entry.members"), F.lit(known_fields))
    deduplicated = F.transform(
        unknown_fields,
        lambda name: F.filter(reversed_members, lambda member: member["key"] == name)[
            0
        ],
    )
    other_fields = F.map_from_entries(
        F.filter(deduplicated, lambda member: member["value"].isNotNull())
    )
    return entries.select(
        *LINEAGE_COLUMNS,
        "readable",
        "entry.records.*",
        other_fields.alias(OTHER_FIELDS),
    )
