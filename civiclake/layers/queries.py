"""Queries that apply the layer transformations to a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.layers import bronze, gold, pages, silver
from civiclake.sources.dataset import Dataset


def landed_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records as raw strings, each with its source file and position."""
    return pages.parse_page_records(Dataset(spark, data_dir).pages).drop("page_offset")


def location_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each source record's coordinates and address, whether the address is nested or JSON-encoded."""
    return bronze.decode_locations(Dataset(spark, data_dir).source_to_parse)


def bronze_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast valid source records to the bronze schema without landing them first."""
    return bronze.parse_valid_records(Dataset(spark, data_dir).source_to_parse)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed value that fails validation for its bronze column."""
    return bronze.rejected_values(Dataset(spark, data_dir).pages)


def null_marker_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with the 'N/A' marker replaced by null in every string column."""
    return silver.clear_null_markers(Dataset(spark, data_dir).bronze)


def request_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours from creation to closing for each silver row."""
    return gold.request_durations(Dataset(spark, data_dir).silver)
