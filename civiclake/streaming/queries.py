"""Queries that run each stream to completion over a dataset's files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.schema import BRONZE_COLUMNS
from civiclake.sources.dataset import Dataset
from civiclake.streaming import layers, overdue, volume


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of pages and return the bronze rows with their page path and record index."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    layers.ingest_pages(warehouse, dataset.page_stream()).awaitTermination()
    return warehouse.bronze.read().select("page_path", "record_index", *BRONZE_COLUMNS)


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of bronze rows into silver and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(silver=True)
    layers.maintain_silver(warehouse, dataset.bronze_stream()).awaitTermination()
    return warehouse.silver.read()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold incrementally from a stream of bronze rows, starting with empty tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    layers.maintain_gold(warehouse, dataset.bronze_stream()).awaitTermination()
    return warehouse.gold.read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests per hour, borough and agency from a stream of bronze rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    volume.maintain_hourly_volume(warehouse, dataset.bronze_stream()).awaitTermination()
    return warehouse.hourly_volume.read()


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests that missed their due date in a stream of bronze rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    overdue.maintain_overdue(warehouse, dataset.bronze_stream()).awaitTermination()
    return warehouse.overdue.read()
