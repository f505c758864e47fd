"""Checks of the landed pages, to run before a day is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import share_within
from civiclake.layers.bronze import validate_pages
from civiclake.layers.pages import (
    count_populated_fields,
    parse_page_records,
    record_count,
)
from civiclake.operators.joins import null_safe_join
from civiclake.operators.ordered import RunningAggregate, with_running_aggregates
from civiclake.schema import RECORD_FIELDS
from civiclake.session import materialize

_PAGES_PER_BLOCK = 100_000


def page_audit(pages: DataFrame, page_limit: int) -> DataFrame:
    """Per page: whether it is readable, its number of records, whether it is stale, and the gap before it.

    A page is stale if a lower offset of its day was written later, which marks the leftover of an
    earlier, longer extract. A positive `offset_gap` means missing pages, a negative one overlap.
    """
    slot = ["date_reference", "page_offset"]
    neighbours = with_running_aggregates(
        pages.groupBy(*slot).agg(F.max("modified_at").alias("written")),
        keys=["date_reference"],
        order=["page_offset"],
        block=F.expr(f"page_offset DIV {page_limit * _PAGES_PER_BLOCK}"),
        lower_written=RunningAggregate(F.max, F.col("written")),
        expected_offset=RunningAggregate(F.max, F.col("page_offset") + page_limit),
    )
    counted = pages.select(
        "page_path",
        *slot,
        "modified_at",
        record_count(F.col("body")).alias("record_count"),
    )
    return counted.join(neighbours, slot, "left").selectExpr(
        "page_path",
        *slot,
        "record_count IS NOT NULL AS readable",
        "record_count",
        "coalesce(lower_written > modified_at, false) AS stale",
        "page_offset - coalesce(expected_offset, 0) AS offset_gap",
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Per folder day and field: how often it is filled, and whether it is 'ok', 'missing' or 'unknown'."""
    declared = f"array{RECORD_FIELDS}"
    # A day's total becomes one row per declared field, so that fields which never came are listed too.
    counts = count_populated_fields(pages).selectExpr(
        "date_reference",
        f"explode(if(field_name IS NULL, {declared}, array(field_name))) AS name",
        "if(field_name IS NULL, 0, filled) AS filled",
        "if(field_name IS NULL, filled, 0) AS records",
    )
    fields = counts.groupBy("date_reference", "name").agg(
        F.sum("filled").alias("filled"), F.max("records").alias("records")
    )
    return fields.select(
        "date_reference",
        F.col("name").alias("field_name"),
        F.expr(f"array_contains({declared}, name) AS declared"),
        F.max("records").over(Window.partitionBy("date_reference")).alias("records"),
        "filled",
    ).selectExpr(
        "*",
        "CASE WHEN NOT declared THEN 'unknown' WHEN filled = 0 THEN 'missing' ELSE 'ok' END AS state",
    )


def load_preview(pages: DataFrame) -> DataFrame:
    """A dry run of the load: per folder day, how many entries would be 'loaded', or refused for each reason.

    An entry is a record or an unreadable page. `first_offset` names a page on which to look at one.
    """
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    counts = (
        validate_pages(pages)
        .select("date_reference", "page_offset", outcome)
        .groupBy("date_reference", "outcome")
        .agg(F.count("*").alias("entries"), F.min("page_offset").alias("first_offset"))
    )
    return counts.withColumn("share", share_within("entries", "date_reference"))


def page_overlap(pages: DataFrame) -> DataFrame:
    """The keys that were landed more than once, with the pages, folders and statuses they came in."""
    records = materialize(
        parse_page_records(pages, "unique_key", "status").filter(
            "unique_key IS NOT NULL"
        )
    )
    # Three distinct counts multiply the rows, so they are taken only of the few keys that repeat.
    repeated = records.groupBy("unique_key").count().filter("count > 1")
    return (
        null_safe_join(records, repeated, ["unique_key"], "left_semi")
        .groupBy("unique_key")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("page_path").alias("page_count"),
            F.count_distinct("date_reference").alias("folder_count"),
            F.min("date_reference").alias("first_folder"),
            F.max("date_reference").alias("last_folder"),
            F.count_distinct("status").alias("status_count"),
        )
    )
