"""Trial runs of the batch jobs. Each runs on a temporary copy of a dataset and returns the stored output."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.days import DaySet
from civiclake.layers.pages import parse_page_records, summarize_pages, record_count
from civiclake.layers.silver import ID
from civiclake.operators.key_tests import run_key_tests
from civiclake.operators.tally import sum_by_key
from civiclake.plans import checks, extract, load, publish, refine, runs, star
from civiclake.schema import RECORD_FIELDS, REQUEST_COUNT
from civiclake.sources.dataset import Dataset
from civiclake.sources.paging import Paging, TableSource

# Default date for single-day trial runs, and the start date of the daily schedule.
TRIAL_DAY = date(2025, 4, 16)
FIRST_SCHEDULED_DAY = date(2025, 3, 26)


def daily_run(spark: SparkSession, data_dir: str, day: date = TRIAL_DAY) -> DataFrame:
    """Run the pipeline for one day, from extract through the key tests, and return that day's gold rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(bronze=True, silver=True)
    runs.PipelineRunner(
        TableSource(dataset.source), warehouse, retry_wait_seconds=1
    ).run_day(day)
    return warehouse.gold.read(DaySet.only(day))


def catchup_run(
    spark: SparkSession, data_dir: str, first: date = FIRST_SCHEDULED_DAY
) -> DataFrame:
    """Backfill empty tables with every day from `first` onward and return the gold table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    runs.PipelineRunner(
        TableSource(dataset.source), warehouse, retry_wait_seconds=1
    ).catch_up(first)
    return warehouse.gold.read()


def models_run(spark: SparkSession, data_dir: str, day: date = TRIAL_DAY) -> DataFrame:
    """Publish all of silver, then merge, republish and test one day. Returns the full gold table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True, silver=True)
    publish.publish_gold(warehouse)
    runs.run_models(warehouse, DaySet.only(day))
    return warehouse.gold.read()


def rebuild_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the landed pages and return the gold table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    runs.rebuild_from_pages(warehouse, dataset.pages)
    return warehouse.gold.read()


def raw_ingest(
    spark: SparkSession,
    data_dir: str,
    day: date = TRIAL_DAY,
    limit: int = Paging.limit,
    first_offset: int = 0,
) -> DataFrame:
    """Extract one day to the landing area and return the records read back from its page files."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.trial_warehouse().landing
    extract.extract_days(
        TableSource(dataset.source), landing, [day], Paging(limit, first_offset)
    )
    return parse_page_records(landing.read()).selectExpr(
        "date_reference", "page_offset", *RECORD_FIELDS
    )


def raw_ingest_resume(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY, limit: int = 100
) -> DataFrame:
    """Extract a day's first page, then resume from the next offset. Returns one row per landed page."""
    dataset = Dataset(spark, data_dir)
    source = TableSource(dataset.source)
    landing = dataset.trial_warehouse().landing
    extract.extract_days(source, landing, [day], Paging(limit, stop_offset=limit))
    extract.extract_days(source, landing, [day], Paging(limit, first_offset=limit))
    pages = summarize_pages(parse_page_records(landing.read(), "created_date"))
    return pages.drop("date_reference").withColumn(
        "resumed", F.col("page_offset") >= limit
    )


def raw_reland_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract all landed days and return each day's old and new page counts and new record count."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.trial_warehouse().landing
    extract.restore_pages(landing, dataset.pages)
    extract.reland_days(TableSource(dataset.source), landing)
    counts_before = dataset.pages.selectExpr("date_reference", "1 AS old_pages")
    counts_after = landing.read().select(
        "date_reference",
        F.lit(1).alias("new_pages"),
        record_count(F.col("body")).alias("record_count"),
    )
    return sum_by_key(["date_reference"], counts_before, counts_after)


def bronze_ingest(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY
) -> DataFrame:
    """Append one day's landed pages to bronze and return the full table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(bronze=True)
    load.append_pages(warehouse, dataset.pages, DaySet.only(day))
    return warehouse.bronze.read()


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bronze, load all landed days in a single job, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    load.append_pages(warehouse, dataset.pages)
    return warehouse.bronze.read()


def bronze_reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze partitions of landed days with no unreadable pages and return the full table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(bronze=True)
    load.reload_days(warehouse, dataset.pages)
    return warehouse.bronze.read()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from bronze and return the table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True)
    load.compact_bronze(warehouse)
    return warehouse.bronze.read()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pages' new fields to the bronze schema, append the pages, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(bronze=True)
    load.add_new_fields(warehouse.bronze, dataset.pages)
    load.append_pages(warehouse, dataset.pages)
    return warehouse.bronze.read()


def silver_merge(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY
) -> DataFrame:
    """Merge one day of bronze into silver and return the full table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True, silver=True)
    refine.merge_day(warehouse, day)
    return warehouse.silver.read()


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Merge a range of bronze days (all by default) into silver in a single job and return the full table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True, silver=True)
    refine.merge_silver(warehouse, DaySet.between(first, last))
    return warehouse.silver.read()


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze and return the table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True, silver=True)
    refine.rebuild_silver(warehouse)
    return warehouse.silver.read()


def silver_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair silver so that it passes the key tests and return the table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(silver=True)
    refine.repair_silver_keys(warehouse)
    return warehouse.silver.read()


def silver_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver rows that fail the key tests and return one row per test."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(silver=True)
    return run_key_tests(
        warehouse.silver.read(), ID, checks.store_test_failures(warehouse)
    )


def late_update_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving source updates to silver and return the gold rows for the affected days."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(silver=True)
    refine.apply_late_updates(warehouse, dataset.source_to_parse)
    return warehouse.gold.read()


def silver_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to silver and gold and return the silver table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(silver=True)
    refine.apply_withdrawals(warehouse, dataset.source)
    return warehouse.silver.read()


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY
) -> DataFrame:
    """Publish one day of silver to an empty gold table and return the table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(silver=True)
    publish.publish_day(warehouse, day)
    return warehouse.gold.read()


def gold_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Publish a range of silver days (all by default) in a single job and return the gold table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(silver=True)
    publish.publish_gold(warehouse, DaySet.between(first, last))
    return warehouse.gold.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY
) -> DataFrame:
    """Publish all of silver, merge one day, then republish every affected day. Returns the gold table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(bronze=True, silver=True)
    publish.refresh_gold(warehouse)
    refine.merge_day(warehouse, day)
    publish.refresh_gold(warehouse)
    return warehouse.gold.read()


def gated_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the days that pass the key tests and return each day's publish status."""
    return publish.publish_passing_days(
        Dataset(spark, data_dir).trial_warehouse(silver=True)
    )


def layer_catalog_tables(
    spark: SparkSession, data_dir: str, day: date = TRIAL_DAY
) -> DataFrame:
    """Register the layers in a new catalog database, run one day twice, and return SQL counts by layer and day."""
    database = f"civiclake_trial_{uuid.uuid4().hex[:12]}"
    warehouse = Dataset(spark, data_dir).trial_warehouse(
        bronze=True, silver=True, database=database
    )
    publish.publish_gold(warehouse)
    for _ in range(2):
        refine.merge_day(warehouse, day)
        publish.publish_day(warehouse, day)
    request_count_exprs = {
        "bronze": "count(DISTINCT unique_key)",
        "silver": f"count(DISTINCT {ID})",
        "gold": f"sum({REQUEST_COUNT})",
    }
    count_queries = (
        f"SELECT '{layer}' AS layer, _day AS dt_reference, count(*) AS row_count, {count_expr} AS requests "
        f"FROM {database}.{layer} GROUP BY _day"
        for layer, count_expr in request_count_exprs.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def request_star_schema(
    spark: SparkSession, data_dir: str, second_load_from: date = TRIAL_DAY
) -> DataFrame:
    """Load all of silver into an empty star schema in two batches and return the facts joined to their dimensions."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(silver=True)
    second_load_days = DaySet.between(first=second_load_from)
    star.load_star(warehouse, ~second_load_days)
    star.load_star(warehouse, second_load_days)
    return star.join_facts_to_dimensions(warehouse)
